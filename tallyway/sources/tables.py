"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "passages": (
        "passage_id bigint, pass_date string, monitor_id string, camera_id string, car string, "
        "action_time string, speed string, road_id string, area_id string"
    ),
    "cameras": "monitor_id string, camera_id string",
    "areas": "area_id string, area_name string",
    "tasks": (
        "task_id bigint, task_name string, create_time string, start_time string, finish_time string, "
        "task_type string, task_status string, task_param string"
    ),
    "access_log": "line_id bigint, log_day string, line string",
    "eventlog": (
        "row_key string, s_time bigint, ip string, en string, ver string, pl string, sdk string, "
        "u_ud string, u_mid string, u_sd string, c_time string, l string, b_rst string, p_url string, "
        "p_ref string, tt string, oid string, o_name string, cua string, cut string, pt string, "
        "ca string, ac string, du string, kv array<struct<k: string, v: string>>, os string, "
        "os_v string, browser string, browser_v string, country string, province string, city string"
    ),
    "ip_ranges": "ip_start bigint, ip_end bigint, place string, area string",
    "ua_rules": (
        "rule_id bigint, kind string, priority int, match_regex string, family_name string, "
        "version_regex string, full_name string"
    ),
    "text_lines": "line_id bigint, folder string, line string",
    "documents": "doc_id bigint, text string",
    "topic_records": (
        "topic string, partition_no bigint, record_offset bigint, record_key string, "
        "record_value string, arrived_at timestamp"
    ),
    "cell_calls": (
        "call_id bigint, op string, row_key string, col_family string, qualifier string, ts bigint, "
        "cell_value string"
    ),
    "feed_actions": "action_id bigint, ts bigint, verb string, actor string, followee string, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    The explicit schema avoids a schema inference job and makes Spark read timestamps without a time zone as UTC.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
