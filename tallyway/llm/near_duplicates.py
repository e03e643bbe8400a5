"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Only distinct fingerprints are bucketed and compared, so exact duplicates add no comparison cost.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm import golay
from tallyway.llm.frames import (
    deduplicate_by_key,
    scan_texts,
    unused_column_name,
    text_or_empty,
)
from tallyway.llm.kernels import fingerprints
from tallyway.operators.graphs import connected_components
from tallyway.operators.joins import lookup_join
from tallyway.sources.storage import staged, workspace

BLOCK_FINGERPRINTS = 4_096

_SAMPLES_PER_BLOCK = 32
_FINGERPRINTS_PER_TASK = 500_000


def simhash(text_col: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint, the bitwise majority of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive whitespace-delimited words with ASCII lowercased, or all words if
    there are fewer. Texts that are null or have no words get fingerprint 0.
    """
    return scan_texts(
        text_or_empty(text_col),
        partial(fingerprints.simhash, shingle_words=shingle_words),
        "bigint",
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, block_size: int = BLOCK_FINGERPRINTS
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance`` bits. Hot keys
    with more than ``block_size`` fingerprints are split into blocks, and each pair of blocks is compared
    separately. Hot keys are detected by sampling, which affects only partitioning, never which pairs are compared.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {golay.MAX_DISTANCE} bits"
        )

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.select(
            "fingerprint",
            F.explode(golay.fuzzy_keys(F.col("fingerprint"))).alias("key"),
        )

    sample_modulus = max(block_size // _SAMPLES_PER_BLOCK, 1)
    sample_counts_df = (
        explode_keys(
            distinct_df.filter(f"pmod(xxhash64(fingerprint, 1), {sample_modulus}) = 0")
        )
        .groupBy("key")
        .count()
    )
    hot_keys_df = staged(
        sample_counts_df.selectExpr(
            "key", f"ceil(count * {sample_modulus} / {block_size}) AS blocks"
        ).filter("blocks > 1")
    )
    # Each row explodes into about fifty, so size partitions by row count rather than by bytes.
    num_partitions = max(
        distinct_df.count() // _FINGERPRINTS_PER_TASK,
        distinct_df.sparkSession.sparkContext.defaultParallelism,
    )
    keyed_df = explode_keys(distinct_df.repartition(num_partitions))
    if not hot_keys_df.isEmpty():
        keyed_df = (
            keyed_df.join(hot_keys_df, "key", "left")
            .fillna(1, "blocks")
            .selectExpr(
                "*",
                "pmod(xxhash64(fingerprint), blocks) AS own",
                "explode(sequence(0, blocks - 1)) AS other",
            )
            .selectExpr(
                "fingerprint",
                "xxhash64(key, least(own, other), greatest(own, other)) AS key",
            )
        )
    verify_candidates = partial(fingerprints.spanning_links, max_distance=max_distance)
    return (
        keyed_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(verify_candidates, "src long, dst long")
        .distinct()
    )


def _with_component_min(
    fingerprints_df: DataFrame, value_col: str, max_distance: int, block_size: int
) -> DataFrame:
    """Add ``least``, the minimum of ``value_col`` over the connected component of each row's ``fingerprint``."""
    spark = fingerprints_df.sparkSession
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min(value_col).alias("least"))
    )
    with workspace(spark, "links") as staging_dir:
        edges_df = staged(
            link_fingerprints(
                distinct_df.select("fingerprint"), max_distance, block_size
            ),
            staging_dir,
        )
        components_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
    assigned_df = distinct_df.join(components_df, "fingerprint", "left")
    assigned_df = staged(
        assigned_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_min_df = assigned_df.groupBy("component").agg(
        F.min("least").alias("least")
    )
    lookup_df = lookup_join(
        assigned_df.drop("least"), component_min_df, ["component"]
    ).drop("component")
    return lookup_join(fingerprints_df, lookup_df, ["fingerprint"])


def group_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_FINGERPRINTS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``key_col``, ``fingerprint`` and its group's minimum key as ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each group is a
    connected component. Texts without words share fingerprint 0 and therefore a group. Rows with duplicate or
    null keys are grouped like any other; a group with only null keys has a null id.
    """
    fingerprints_df = staged(
        documents_df.select(
            F.col(key_col).alias("id"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    grouped_df = _with_component_min(fingerprints_df, "id", max_distance, block_size)
    return grouped_df.select(
        F.col("id").alias(key_col), "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_FINGERPRINTS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``group_near_duplicates``.

    The row with the minimum key is kept. Null keys sort last, and ties are broken by text and row hashes.
    """
    identity = F.struct(
        F.col(key_col).isNull().alias("unnamed"),
        F.col(key_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text"),
    )
    fingerprints_df = staged(
        documents_df.select(
            identity.alias("identity"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    identity_col = unused_column_name(documents_df, "identity")
    grouped_df = _with_component_min(
        fingerprints_df, "identity", max_distance, block_size
    )
    canonical_df = staged(
        grouped_df.filter("identity <=> least")
        .select(F.col("identity").alias(identity_col))
        .distinct()
    )
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return (
        deduplicate_by_key(
            documents_df.withColumn(identity_col, identity), identity_col, row_hash
        )
        .join(canonical_df, identity_col, "left_semi")
        .drop(identity_col)
    )
