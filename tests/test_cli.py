"""Tests for the CLI, using the shared test SparkSession."""

from __future__ import annotations

import logging

import pytest

from tallyway.cli import main
from tallyway.plans.feed.jobs import read_inbox
from tallyway.plans.feed.sql import FEED_INBOX
from tallyway.plans.files import jobs as files
from tallyway.plans.keyed.jobs import VersionedTable
from tallyway.plans.keyed.sql import CELL_VERSION_MERGE
from tallyway.session import overridden
from tallyway.sources.jdbc import URL_SETTING, Database
from tallyway.streaming.counts import RunningWordCount
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def read_output_lines(output_dir):
    return [
        line
        for path in sorted(output_dir.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def test_query_writes_result(spark, odd, tmp_path):
    run("query", "event_field_audit", "--data", odd, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_clean_web_log_reports_counts_and_is_idempotent(spark, tmp_path, caplog):
    valid_line = " ".join("abcdefghijkl") + "  "
    (tmp_path / "log").write_text(
        "\n".join([valid_line, " ".join("abcdefghijk") + "   ", "", valid_line])
    )
    with caplog.at_level(logging.INFO, "tallyway"):
        run("text", "clean-web-log", tmp_path / "log", tmp_path / "once")
    assert "'kept': 2" in caplog.text and "'dropped': 2" in caplog.text
    counts = files.run_web_log_clean(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert counts == {"input": 2, "kept": 2, "dropped": 0}
    assert read_output_lines(tmp_path / "twice") == [valid_line, valid_line]


def test_phone_ranking_is_globally_sorted_across_part_files(spark, tmp_path):
    (tmp_path / "usage").write_text(
        "".join(f"1\tp{n:03}\tip\t{n // 2}\t0\t200\n" for n in range(200))
    )
    run("text", "phone-totals", tmp_path / "usage", tmp_path / "totals")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run("text", "phone-ranking", tmp_path / "totals", tmp_path / "ranking")
    assert len(list((tmp_path / "ranking").glob("part-*"))) > 1
    expected = sorted(range(200), key=lambda n: -(n // 2))
    assert read_output_lines(tmp_path / "ranking") == [
        f"p{n:03}\t{n // 2}\t0\t{n // 2}" for n in expected
    ]


def test_stream_resumes_from_previous_run(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("monday", "tuesday"):
        (input_dir / name).write_text(f"hello {name}")
        options = [
            "--database",
            warehouse.database,
            "--once",
            "--output",
            tmp_path / name,
        ]
        run("stream", "running-word-count", f"text:{input_dir}", *options)
    totals_df = RunningWordCount(warehouse, "running_word_count").result()
    assert collect_sorted_rows(totals_df) == [
        ("hello", 2),
        ("monday", 1),
        ("tuesday", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "tuesday"))
    ) == collect_sorted_rows(totals_df)


def test_merge_cells_and_feed_write_batches_to_warehouse(odd, warehouse):
    run(
        "merge-cells",
        odd / "cell_calls.parquet",
        "cells",
        "--database",
        warehouse.database,
    )
    assert_same_table(
        VersionedTable(warehouse, "cells", 2).read(), run_sql(odd, CELL_VERSION_MERGE)
    )
    run("feed", odd / "feed_actions.parquet", "--database", warehouse.database)
    assert_same_table(read_inbox(warehouse), run_sql(odd, FEED_INBOX))


def test_export_of_published_records_is_idempotent(spark, warehouse, tmp_path, capsys):
    spark.range(3).selectExpr("id", "'a' || id AS text").write.parquet(
        str(tmp_path / "rows")
    )
    run(
        "publish",
        tmp_path / "rows",
        "news",
        "--id",
        "id",
        "--partition",
        2,
        "--database",
        warehouse.database,
    )
    assert "{2: 3}" in capsys.readouterr().out
    database = Database.of_session(spark)
    with overridden(spark, {URL_SETTING: database.url}):
        for options in ([], [], ["--where", "record_offset > 0", "--key", "source_id"]):
            run("export", "topic_news", *options, "--database", warehouse.database)
            assert collect_sorted_rows(
                database.read(spark, "topic_news").select("record_value")
            ) == [("a0",), ("a1",), ("a2",)]


def test_superseded_folders_are_listed(spark, warehouse, capsys):
    table = warehouse.publish("numbers", spark.range(3))
    run("superseded", "numbers", "--database", warehouse.database)
    assert capsys.readouterr().out.split() == table.superseded_folders() != []


def test_unknown_task_id_exits_with_error(odd, warehouse):
    with pytest.raises(SystemExit, match="nothing was written"):
        run(
            "task",
            "route",
            "--task-id",
            12345,
            "--data",
            odd,
            "--database",
            warehouse.database,
        )


def test_invalid_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        run("statistic", "sessions", "--database", "x", "--first-day", "2024-1-1")
    assert "yyyy-MM-dd" in capsys.readouterr().err
