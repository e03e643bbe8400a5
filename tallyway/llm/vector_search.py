"""Exact top-k search by inner product, with a vector-approximation file (Weber, Schek and Blott, 1998).

The index is a table of pages. Each task takes one page and one block of queries, bounds every score using the
page's quantized cells, and reads exact vectors only until the top k are final. Pages and blocks are assigned
by hashing a unique row number, so heavily duplicated vectors do not cause skew.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import as_column
from tallyway.llm.kernels import approximations
from tallyway.operators.projection import with_computed
from tallyway.operators.ranking import top_per_group
from tallyway.sources.storage import staged, temporary_folder

BLOCK_COMPONENTS = 1 << 21

# Vectors with a squared norm below this limit cannot overflow a 64-bit score.
_MAX_SQUARED_NORM = 9.2e18


class VectorIndex(NamedTuple):
    """Index ``pages``, numbered in ``[0, page_count)``. They can be persisted like any other table."""

    pages: DataFrame
    page_count: int


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component x to the bigint ``floor(scale * x)``, or null if x is null, infinite or too large."""

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(as_column(vector), quantize)


def _assign_blocks(
    df: DataFrame, block_size: int, min_blocks: int, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Assign each valid vector a unique ``number`` and a ``block`` of about ``block_size`` components.

    Returns the vectors and the block count.
    """
    typed = with_computed(
        df.selectExpr("bigint(id) AS id", "vector"), "vector", F.col("vector")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    numbered = staged(
        valid.withColumn("number", F.monotonically_increasing_id()), folder
    )
    row_count, max_dim = numbered.agg(F.count("*"), F.max(F.size("vector"))).first()
    block_count = max(
        row_count * (max_dim or 1) // block_size + 1,
        min(min_blocks, row_count // 1_000),
    )
    return (
        numbered.withColumn(
            "block", F.pmod(F.xxhash64("number"), block_count).cast("int")
        ),
        block_count,
    )


def build_index(
    vectors: DataFrame, cell_bits: int = 6, page_components: int = BLOCK_COMPONENTS
) -> VectorIndex:
    """Build an index from rows of ``id`` and integer ``vector``, using up to 8 ``cell_bits`` per component.

    Rows are skipped if the id, the vector or any component is null, or if the norm is large enough to overflow
    a score. Vectors with fewer dimensions are treated as zero-padded. Rows are not deduplicated.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("a component's cell takes 1 to 8 bits")
    spark = vectors.sparkSession
    with temporary_folder(spark, "vectors") as folder:
        blocks, page_count = _assign_blocks(
            vectors, page_components, spark.sparkContext.defaultParallelism, folder
        )
        pages = (
            blocks.selectExpr("block AS page", "id", "vector")
            .groupBy("page")
            .applyInArrow(
                lambda page_rows: approximations.build_page(page_rows, cell_bits),
                "page int, ids array<bigint>, marks binary, cells binary, exact binary",
            )
        )
        return VectorIndex(staged(pages), page_count)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``id``, ``score``.

    Queries follow the schema and validation rules of ``build_index``, and duplicates each get their own results.
    Vectors with the same id as the query are excluded. Ties are broken by ascending id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, block_count = _assign_blocks(queries, block_components, 1)
    tile_key = ["page", "block"]

    def group_tiles(df: DataFrame, replica_col: str, replica_count: int):
        # Tiles are small but compute-heavy, so adaptive execution must not coalesce partitions by size.
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
        )
        return replicated.repartition(
            min(2 * index.page_count * block_count, 1 << 17), *tile_key
        ).groupBy(*tile_key)

    tiles = group_tiles(index.pages, "block", block_count).cogroup(
        group_tiles(query_blocks, "page", index.page_count)
    )
    candidates = tiles.applyInArrow(
        lambda page, query_block: approximations.search_page(page, query_block, k),
        "number long, query_id long, id long, score long",
    )
    top_k = top_per_group(candidates, ["number"], [F.desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", "id", "score")
