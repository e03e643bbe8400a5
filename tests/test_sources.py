"""Test catalog tables, text directories, JDBC and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from tallyway.sources import storage
from tallyway.sources.jdbc import Database
from tallyway.sources.warehouse import Warehouse
from tests.support import create_df, collect_sorted_rows

SCHEMA = "k string, v int, part int"


@pytest.fixture(params=[None, "part"], ids=["unpartitioned", "partitioned"])
def table(request, spark, warehouse):
    catalog_table = warehouse.table("t", SCHEMA, partition=request.param)
    catalog_table.replace(create_df(spark, SCHEMA, [("a", 1, 1), ("b", 2, 2)]))
    return catalog_table


def test_replace_overwrites_all_existing_rows(spark, table):
    table.replace(table.read().filter("k = 'b'"))
    assert collect_sorted_rows(table.read()) == [("b", 2, 2)]
    table.replace(create_df(spark, SCHEMA, []))
    assert collect_sorted_rows(table.read()) == []


def test_failed_upsert_preserves_data_and_retries_are_idempotent(spark, table):
    updates_df = create_df(spark, SCHEMA, [("b", 5, 2), ("c", 6, 3)]).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            updates_df,
            lambda target_df, source_df: source_df.withColumn(
                "v", F.expr("if(v = 6, raise_error('disk full'), v)")
            ),
        )
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("b", 2, 2)]
    for _ in range(2):
        table.upsert(updates_df, ["k"])
        assert collect_sorted_rows(table.read()) == [
            ("a", 1, 1),
            ("b", 5, 2),
            ("c", 6, 3),
        ]


def test_old_files_are_retained_and_listed_as_superseded(spark, table):
    original_files = set(table.read().inputFiles())
    table.upsert(create_df(spark, SCHEMA, [("b", 5, 2)]), ["k"])
    current_files = set(table.read().inputFiles())
    superseded_dirs = {
        Path(urlsplit(dir_uri).path) for dir_uri in table.superseded_folders()
    }
    for file_uri in original_files | current_files:
        path = Path(urlsplit(file_uri).path)
        assert path.exists()
        assert (path.parent in superseded_dirs) == (file_uri not in current_files)
    assert bool(original_files & current_files) == bool(
        table.partition
    ), "only the touched partition should be rewritten"


def test_merge_rejects_overwrite_of_unread_partition(spark, warehouse):
    table = warehouse.table("t", SCHEMA, partition="part")
    table.append(create_df(spark, SCHEMA, [("a", 1, 1)]))
    with pytest.raises(ValueError, match="displace"):
        table.merge(
            create_df(spark, SCHEMA, [("b", 2, 1)]),
            lambda target_df, source_df: target_df.union(source_df),
            touched=[2],
        )
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]


def test_merge_reads_latest_writes_from_another_session(spark, warehouse, table):
    table.read()
    other_warehouse = Warehouse(spark.newSession(), warehouse.database)
    other_warehouse.table("t", SCHEMA, table.partition).replace(
        create_df(other_warehouse.spark, SCHEMA, [("x", 0, 1)])
    )
    table.upsert(create_df(spark, SCHEMA, [("y", 0, 1)]), ["k"])
    assert collect_sorted_rows(table.read().select("k")) == [("x",), ("y",)]


def test_replace_rejects_mismatched_columns(spark, table):
    with pytest.raises(ValueError, match="columns"):
        table.replace(spark.range(1))


def test_table_properties_persist_until_table_is_dropped(warehouse):
    warehouse.table("t", SCHEMA, properties={"size": "2"})
    assert (
        warehouse.table("t", SCHEMA, properties={"size": "3"}).properties()["size"]
        == "2"
    )
    warehouse.drop_table("t")
    assert not warehouse.has_table("t")


def test_warehouse_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="valid"):
        Warehouse(spark, "a; DROP TABLE b")


def test_jdbc_range_reads_are_complete_for_any_partition_count(spark):
    rows = [(None, "no key"), (-5, None), (0, ""), (1, " 甲 "), (7, "b"), (8, "c")]
    database = Database.of_session(spark)
    database.append(create_df(spark, "id bigint, name string", rows), "ranges")
    assert collect_sorted_rows(database.read(spark, "ranges")) == rows
    for num_partitions in (1, 3, 20):
        assert (
            collect_sorted_rows(
                database.read(spark, "ranges", "id", readers=num_partitions)
            )
            == rows
        )
        assert (
            collect_sorted_rows(
                database.read(spark, "ranges", "id", 0, 7, num_partitions)
            )
            == rows[2:5]
        )
        assert (
            collect_sorted_rows(
                database.read(spark, "ranges", "id", lower=7, readers=num_partitions)
            )
            == rows[4:]
        )
        assert (
            collect_sorted_rows(
                database.read(spark, "ranges", "id", 7, 0, num_partitions)
            )
            == []
        )


def test_cluster_session_never_falls_back_to_local_storage():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(cluster_session)
    with pytest.raises(RuntimeError, match="jdbcUrl"):
        Database.of_session(cluster_session)
