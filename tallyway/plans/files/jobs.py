"""Job entry points that read a folder of text files and write a new output folder, plus readers for their outputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.ranking import number_rows
from tallyway.operators.summaries import run_with_metrics
from tallyway.plans.files import lines
from tallyway.sources.textfiles import (
    parse_delimited,
    read_delimited,
    read_lines,
    read_ordered_lines,
    write_delimited,
    write_lines,
)

log = logging.getLogger(__name__)

PHONE_TOTALS_SCHEMA = (
    "phone string, up_bytes bigint, down_bytes bigint, total_bytes bigint"
)


def run_word_count(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Write every word and its count as tab-separated text."""
    write_delimited(lines.count_words(read_lines(spark, input_folder)), output_folder)


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``run_word_count``. Words may contain tabs, so only the last tab is a delimiter."""
    lines_with_count = read_lines(spark, folder).selectExpr(
        "line", r"substring_index(line, '\t', -1) AS n"
    )
    return lines_with_count.selectExpr(
        "left(line, length(line) - length(n) - 1) AS word", "bigint(n) AS n"
    )


def run_web_log_clean(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, int]:
    """Write complete web server log lines unchanged and return the ``input``, ``kept`` and ``dropped`` counts."""
    _, counts = run_with_metrics(
        read_lines(spark, input_folder).withColumn(
            "complete", lines.is_complete_request()
        ),
        lambda df: write_lines(df.filter("complete"), F.col("line"), output_folder),
        input="count(*)",
        kept="count_if(complete)",
        dropped="count_if(NOT complete)",
    )
    log.info("cleaned %s: %s", input_folder, counts)
    return counts


def run_phone_totals(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Write each phone's uploaded, downloaded and total bytes as tab-separated text."""
    write_delimited(lines.phone_totals(read_lines(spark, input_folder)), output_folder)


def read_phone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``run_phone_totals`` or ``run_phone_ranking``."""
    return read_delimited(spark, folder, PHONE_TOTALS_SCHEMA)


def run_phone_totals_by_prefix(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    prefixes: Sequence[str] = lines.PHONE_PREFIXES,
) -> None:
    """Write phone totals to ``bucket_no=N`` partitions based on the phone number prefix."""
    totals = lines.phone_totals(read_lines(spark, input_folder))
    bucketed_totals = totals.withColumn(
        "bucket_no", lines.prefix_bucket("phone", prefixes)
    )
    write_delimited(bucketed_totals, output_folder, partition_by=["bucket_no"])


def read_phone_totals_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``run_phone_totals_by_prefix``, including the ``bucket_no`` partition column."""
    bucketed_lines = read_ordered_lines(spark, folder).selectExpr(
        "line", "int(substring_index(folder, '=', -1)) AS bucket_no"
    )
    return parse_delimited(bucketed_lines, PHONE_TOTALS_SCHEMA)


def run_phone_ranking(
    spark: SparkSession, totals_folder: str, output_folder: str
) -> DataFrame:
    """Write the ``run_phone_totals`` output globally sorted by descending total bytes, and return it with ranks."""
    ranked = number_rows(
        read_phone_totals(spark, totals_folder),
        [F.desc("total_bytes"), "phone"],
        "rank_no",
    )
    write_delimited(ranked.drop("rank_no"), output_folder)
    return ranked
