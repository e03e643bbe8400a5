"""Build the follow graph and derive influence scores and follow suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.graphs import page_rank
from tallyway.operators.joins import broadcast_if_small, lookup_join
from tallyway.operators.merging import latest_per_key
from tallyway.operators.ranking import top_per_group
from tallyway.operators.sequences import Sequences
from tallyway.operators.summaries import checkpoint_and_count
from tallyway.sources.storage import checkpointed

FOLLOW_KEY = ["follower", "followee"]

_SUGGESTION_KEY = ["user_id", "candidate"]


def follow_changes(actions: DataFrame) -> DataFrame:
    """Extract follow and unfollow events. ``following`` is true for a follow and false for an unfollow."""
    changes = actions.filter("verb IN ('follow', 'unfollow') AND followee IS NOT NULL")
    return changes.selectExpr(
        "actor AS follower",
        "followee",
        "ts",
        "action_id",
        "verb = 'follow' AS following",
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per pair, keeping unfollows as tombstones so late-arriving follows cannot undo them."""
    return latest_per_key(changes, FOLLOW_KEY, ["ts", "action_id"])


def current_follows(actions: DataFrame) -> DataFrame:
    """Return the (follower, followee) pairs whose latest change is a follow."""
    return last_changes(follow_changes(actions)).filter("following").select(FOLLOW_KEY)


def to_bidirectional_relations(relations: DataFrame) -> DataFrame:
    """Expand each active follow from ``last_changes`` into a follower (``attends``) and a followee (``fans``) row."""
    stack_expr = "stack(2, follower, 'attends', followee, followee, 'fans', follower) AS (user_id, relation, other_id)"
    return relations.filter("following").selectExpr(stack_expr, "ts")


def compute_influence(follows: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's follower count (``fans``) and PageRank ``score``, ignoring self-follows."""
    edges = follows.filter("follower != followee").selectExpr(
        "follower AS src", "followee AS dst"
    )
    return page_rank(edges, iterations).selectExpr(
        "node AS user_id", "in_degree AS fans", "score"
    )


def suggest_follows(
    follows: DataFrame, count: int = 5, hub_paths: int = 1_000_000
) -> DataFrame:
    """Suggest the top ``count`` accounts each user does not follow, ranked by how many of their followees do.

    An account has in-degree times out-degree two-hop paths through it. For hubs (more than ``hub_paths`` paths),
    ``_with_hub_paths`` counts the paths without enumerating them. The result is exact either way.
    """
    follows = checkpointed(follows.filter("follower != followee").select(FOLLOW_KEY))
    hubs, hub_count = checkpoint_and_count(_find_hubs(follows, hub_paths))
    tagged_follows = follows.join(
        broadcast_if_small(hubs, hub_count), "followee", "left"
    )
    non_hub_follows = tagged_follows.filter("hub IS NULL").selectExpr(
        "follower AS user_id", "followee AS via"
    )
    paths = (
        non_hub_follows.join(follows.toDF("via", "candidate"), "via")
        .groupBy(_SUGGESTION_KEY)
        .agg(F.count("*").alias("paths"))
    )
    if hub_count:
        paths = _with_hub_paths(paths, follows, tagged_follows, count)
    eligible = paths.filter("user_id != candidate").join(
        follows.toDF(*_SUGGESTION_KEY), _SUGGESTION_KEY, "left_anti"
    )
    top_candidates = top_per_group(
        eligible, ["user_id"], [F.desc("paths"), "candidate"], count
    )
    return top_candidates.select(
        *_SUGGESTION_KEY, F.col("paths").alias("shared_followees"), "rank_no"
    )


def _find_hubs(follows: DataFrame, hub_paths: int) -> DataFrame:
    """Return accounts with more than ``hub_paths`` two-hop paths through them, as both ``followee`` and ``hub``."""
    endpoints = follows.selectExpr(
        "stack(2, followee, 1, 0, follower, 0, 1) AS (account, fan, followed)"
    )
    path_counts = endpoints.groupBy("account").agg(
        F.expr("double(sum(fan)) * sum(followed) AS paths")
    )
    return path_counts.filter(F.col("paths") > hub_paths).selectExpr(
        "account AS followee", "account AS hub"
    )


def _with_hub_paths(
    paths: DataFrame, follows: DataFrame, tagged_follows: DataFrame, count: int
) -> DataFrame:
    """Add hub path counts for every candidate that could rank in a user's top ``count``.

    Users who follow the same hubs share a ``circle``, whose candidates are counted and ranked once. A candidate
    reachable only through hubs takes the circle's path count, so it can qualify only if its rank in the circle
    is at most ``depth``: ``count``, plus one for the user and one for each account they already follow.
    """
    members = checkpointed(
        tagged_follows.groupBy(F.col("follower").alias("user_id"))
        .agg(
            F.sort_array(F.collect_list("hub")).alias("hubs"),
            (F.count("*") + count + 1).alias("depth"),
        )
        .filter("size(hubs) > 0")
        .withColumn("circle", F.sha2(F.to_json("hubs"), 256))
    )
    circle_hubs = (
        members.select("circle", "hubs")
        .distinct()
        .selectExpr("circle", "explode(hubs) AS via")
    )
    hub_path_counts = checkpointed(
        circle_hubs.join(follows.toDF("via", "candidate"), "via")
        .groupBy("circle", "candidate")
        .count()
    )
    ordered_candidates = Sequences.of(
        hub_path_counts, ["circle"], [F.desc("count"), "candidate"]
    )
    ranked = ordered_candidates.with_running_sum("place", F.lit(1)).rows()

    # Bucket ranks by bit length to turn the range condition "place <= depth" into an equi-join.
    rank_buckets = members.selectExpr(
        "user_id", "circle", "explode(sequence(1, length(bin(depth)))) AS digits"
    )
    top_hub_candidates = rank_buckets.join(
        ranked.withColumn("digits", F.length(F.bin("place"))), ["circle", "digits"]
    )
    candidates = paths.unionByName(
        top_hub_candidates.selectExpr(*_SUGGESTION_KEY, "0L AS paths")
    )
    candidates = candidates.groupBy(_SUGGESTION_KEY).agg(F.sum("paths").alias("paths"))
    candidates_with_circle = lookup_join(
        candidates, members.select("user_id", "circle"), ["user_id"], "left"
    )
    return lookup_join(
        candidates_with_circle, hub_path_counts, ["circle", "candidate"], "left"
    ).selectExpr(*_SUGGESTION_KEY, "paths + coalesce(count, 0) AS paths")
