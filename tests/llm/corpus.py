"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Covers null, empty, whitespace-only and non-ASCII text, duplicate rows, duplicate IDs and null IDs.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "?!"),
    (-5, "﻿Été \x00 字字 😀 İß"),
    (-6, "the same row twice"),
    (-6, "the same row twice"),
    (-7, "one id"),
    (-7, "with two texts"),
    (None, "no id at all"),
    (None, None),
]


def random_text(rng: Random, num_words: int, alphabet: str = "abcdeéfgHIJ") -> str:
    """Generate a string of random space-separated words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators use internally."""
    internal_names = (
        "key",
        "row",
        "value",
        "count",
        "_key",
        "_result0",
        "_place0",
        "_found0",
        "_identity0",
        "_run0",
        "a.b",
    )
    return df.withColumns(dict.fromkeys((*names, *internal_names), F.lit("mine")))


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the columns that ``with_conflicting_columns`` added under internal names are unchanged."""
    rows = df.select(
        "key",
        "row",
        "_key",
        "_result0",
        "_place0",
        "_found0",
        "_identity0",
        "_run0",
        "`a.b`",
    ).collect()
    return {value for row in rows for value in row} == {"mine"}


def write_table(data_dir: Path, name: str, **columns: pa.Array | list) -> str:
    """Write a Parquet table to ``data_dir`` and return the directory path."""
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    """Write (doc_id, text) rows as the documents table, with partly null ``lang`` and ``source`` columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return write_table(
        data_dir,
        "documents",
        doc_id=pa.array(ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        lang=pa.array(
            [("xx", "yy", None)[i % 3] for i in range(len(rows))], pa.string()
        ),
        source=pa.array(
            [("hot", None)[i % 5 == 0] for i in range(len(rows))], pa.string()
        ),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )


def sample_rows(
    data_root: Path, name: str, *columns: str, size: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(data_root / size / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
