"""Convoy detection: search all cars for groups that travel together.

A leg is a car's move between two different monitors. Two cars share a road if their legs on it both start and
end within seconds of each other, and they are linked if they share enough roads. Legs are self-joined on a grid
of road, departure time and arrival time, which is cheap as long as grid cells are small. A traffic jam, or one
trajectory duplicated across many plates, can skew a cell without bound. Legs in these hot cells ("jams") use a
separate plan that is exact but avoids comparing all pairs.

Links are never materialized: the task that finds them contracts them into star graphs and counts them per car.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.times import floor_div, periods_within
from tallyway.operators.graphs import contract_to_stars, merge_stars
from tallyway.operators.joins import lookup_join
from tallyway.operators.ranking import top_per_group
from tallyway.operators.summaries import checkpoint_and_count
from tallyway.plans.traffic.routes import moves
from tallyway.session import small_tasks
from tallyway.sources.storage import checkpointed, staged

_ENDS = ("departed", "arrived")
_CELL = ["road", "departed_cell", "arrived_cell"]
_PAIR = ["car", "other"]
# For a matched pair of legs, an upper bound on the number of jammed roads their cars have in common.
_MOST_JAMMED_ROADS = "coalesce(bit_count(road_bits & other_road_bits) + least(lost_bits, other_lost_bits), 0)"


@dataclass(frozen=True)
class ConvoySearch:
    """Convoy search criteria. ``crowd``, the leg count above which a cell is a jam, affects only the query plan."""

    within_seconds: int = 5
    least_roads: int = 3
    crowd: int = 300

    def groups(self, passages: DataFrame) -> DataFrame:
        """Return each linked car with its degree (``linked_cars``) and its group (connected component).

        The group ID is the smallest plate in the group.
        """
        with small_tasks(passages.sparkSession, passages.count()):
            return _stars_to_groups(self._all_stars(self._legs(passages)))

    def _all_stars(self, legs: DataFrame) -> DataFrame:
        cell_sizes = legs.groupBy(_CELL).agg(F.count("*").alias("crowd"))
        jams, jam_count = checkpoint_and_count(
            cell_sizes.filter(F.col("crowd") > self.crowd)
        )
        if not jam_count:
            return _links_to_stars(
                self._linked(self._meet(legs, legs).filter("car < other"))
            )
        cars = _build_jam_signatures(lookup_join(legs, jams, _CELL))
        legs = staged(
            lookup_join(
                lookup_join(legs, jams, _CELL, "left"),
                cars.drop("digest"),
                ["car"],
                "left",
            )
        )
        jam_legs = legs.filter("crowd IS NOT NULL")
        return self._stars_in_jams(jam_legs, cars).unionByName(
            _links_to_stars(self._other_links(legs, jam_legs))
        )

    @property
    def _cell_seconds(self) -> int:
        return 3 * self.within_seconds + 1

    def _legs(self, passages: DataFrame) -> DataFrame:
        """Return each car's distinct legs with their grid cells.

        A car's legs are sequential in time, so only zero-duration legs can be duplicates. Deduplicating just
        those avoids a hash aggregation over the vast majority of legs.
        """
        raw_legs = moves(passages).filter("from_monitor != to_monitor")
        raw_legs = checkpointed(
            raw_legs.selectExpr(
                "car", "struct(from_monitor, to_monitor) AS road", *_ENDS
            )
        )
        zero_duration_legs = checkpointed(
            raw_legs.filter("departed = arrived").distinct()
        )
        legs = raw_legs.filter("departed != arrived").unionByName(zero_duration_legs)
        return legs.withColumns(
            {f"{end}_cell": floor_div(end, self._cell_seconds) for end in _ENDS}
        )

    def _meet(self, probes: DataFrame, legs: DataFrame) -> DataFrame:
        """Range-join ``probes`` to ``legs`` by road and time. If a probe has an ``other`` car, match only that car."""
        renames = {
            name: f"other_{name}" for name in legs.columns if name not in _CELL
        } | {"car": "other"}
        for end in _ENDS:
            probes = probes.withColumn(
                f"{end}_cell",
                periods_within(end, self.within_seconds, self._cell_seconds),
            )
        # Avoid a broadcast: both sides grow with traffic volume, and checkpoint size estimates are unreliable.
        other_legs = legs.withColumnsRenamed(renames).hint("merge")
        joined = probes.join(
            other_legs, [*_CELL, "other"] if "other" in probes.columns else _CELL
        )
        return joined.filter(
            " AND ".join(
                f"abs({end} - other_{end}) <= {self.within_seconds}" for end in _ENDS
            )
        )

    def _linked(self, shared_roads: DataFrame) -> DataFrame:
        road_counts = shared_roads.groupBy(_PAIR).agg(
            F.count_distinct("road").alias("roads")
        )
        return road_counts.filter(F.col("roads") >= self.least_roads).select(_PAIR)

    def _stars_in_jams(self, jam_legs: DataFrame, cars: DataFrame) -> DataFrame:
        """Build star graphs for the cars that are linked by jammed legs alone.

        Cars with identical jammed legs form a cohort with a single representative. Each car is attached to
        its representative, and is linked to every car in the cohorts that the representative is linked to.
        """
        cohorts = checkpointed(
            cars.groupBy("digest").agg(
                F.min("car").alias("car"), F.count("*").alias("size")
            )
        )
        links = self._links_avoiding_crowds(jam_legs.join(cohorts, "car", "left_semi"))
        edges = lookup_join(
            _to_bidirectional_edges(links),
            cohorts.selectExpr("car AS dst", "size"),
            ["dst"],
        )
        stars = contract_to_stars(
            edges.selectExpr("src", "dst", "size - int(src = dst) AS linked").filter(
                "linked > 0"
            )
        )
        degrees = stars.groupBy(F.expr("node AS car")).agg(
            F.sum("linked").alias("linked")
        )
        linked_cohorts = cohorts.join(degrees, "car").selectExpr(
            "digest", "car AS root", "linked"
        )
        members = lookup_join(
            cars.selectExpr("car AS node", "digest"), linked_cohorts, ["digest"]
        ).drop("digest")
        return checkpointed(members).unionByName(stars.withColumn("linked", F.lit(0)))

    def _links_avoiding_crowds(self, legs: DataFrame) -> DataFrame:
        """Find the links (``car`` <= ``other``) among the given jammed legs using prefix filtering.

        A pair that shares three roads must share one outside a car's two most congested. Each car therefore
        generates candidates from its other roads, and only those candidates are checked on its most congested ones.
        """
        congestion = legs.groupBy("car", "road").agg(F.sum("crowd").alias("crowd"))
        hot_roads = staged(
            top_per_group(
                congestion, ["car"], [F.desc("crowd"), "road"], self.least_roads - 1
            )
        )
        joined = self._meet(legs.join(hot_roads, ["car", "road"], "left_anti"), legs)
        pairs = staged(
            joined.filter(
                f"car <= other AND {_MOST_JAMMED_ROADS} >= {self.least_roads}"
            ).select(*_PAIR, "road")
        )
        probes = legs.join(hot_roads, ["car", "road"], "left_semi").join(
            pairs.select(_PAIR).distinct(), "car"
        )
        return self._linked(
            pairs.unionByName(self._meet(probes, legs).select(pairs.columns))
        )

    def _other_links(self, legs: DataFrame, jam_legs: DataFrame) -> DataFrame:
        """Find links that require a leg outside jams. Search jams only for pairs that could reach ``least_roads``."""
        joined = self._meet(legs.filter("crowd IS NULL"), legs).filter(
            "car < other OR car > other AND other_crowd > 0"
        )
        pair_exprs = ["least(car, other) AS car", "greatest(car, other) AS other"]
        pairs = staged(
            joined.selectExpr(
                *pair_exprs, "road", f"{_MOST_JAMMED_ROADS} AS most_jammed"
            )
        )
        upper_bounds = pairs.groupBy(_PAIR).agg(
            F.expr("count(*) + max(most_jammed) AS most")
        )
        candidates = staged(
            upper_bounds.filter(F.col("most") >= self.least_roads).select(_PAIR)
        )
        jam_pairs = staged(
            self._meet(jam_legs.join(candidates, "car"), jam_legs).select(
                *_PAIR, "road"
            )
        )
        shared_roads = (
            pairs.join(candidates, _PAIR, "left_semi")
            .select(jam_pairs.columns)
            .unionByName(jam_pairs)
        )
        return self._linked(shared_roads).join(
            self._linked(jam_pairs), _PAIR, "left_anti"
        )


def _build_jam_signatures(jam_legs: DataFrame) -> DataFrame:
    """Compute a ``digest`` of each car's jammed legs and a hashed bitmap of its jammed roads.

    ``lost_bits`` counts hash collisions: roads that map to a bit that is already set.
    """
    digests = (
        F.expr(f"sum(CAST(xxhash64({seed}, road, departed, arrived) AS DECIMAL(38)))")
        for seed in (1, 2)
    )
    signatures = jam_legs.groupBy("car").agg(
        F.array(*digests).alias("digest"),
        F.expr("bit_or(shiftleft(1L, hash(road) & 63)) AS road_bits"),
        F.count_distinct("road").alias("roads"),
    )
    return staged(
        signatures.selectExpr(
            "car", "digest", "road_bits", "roads - bit_count(road_bits) AS lost_bits"
        )
    )


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Expand each link into one edge per direction. A self-loop produces a single edge."""
    edges = "array(struct(car AS src, other AS dst), struct(other AS src, car AS dst))"
    return links.selectExpr(f"inline(slice({edges}, 1, if(car = other, 1, 2)))")


def _links_to_stars(links: DataFrame) -> DataFrame:
    return contract_to_stars(
        _to_bidirectional_edges(links).withColumn("linked", F.lit(1))
    )


def _stars_to_groups(stars: DataFrame) -> DataFrame:
    """Merge stars into groups. Each input row maps a car (``node``) to a ``root`` and adds ``linked`` to its degree."""
    members = merge_stars(stars)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = stars.groupBy("node").agg(F.sum("linked").alias("linked_cars"))
    grouped = lookup_join(members, groups, ["component"]).drop("component")
    return grouped.join(degrees, "node").withColumnRenamed("node", "car")
