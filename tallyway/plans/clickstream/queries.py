"""Clickstream queries over a directory of Parquet tables. Queries that write tables use a temporary warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from ipaddress import IPv4Network

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.times import DAY_MS
from tallyway.operators.summaries import run_with_metrics
from tallyway.plans.clickstream import (
    behaviour,
    dimensions,
    journeys,
    kpis,
    purchases,
)
from tallyway.plans.clickstream.events import ALL_DAYS, start_millis
from tallyway.sources.jdbc import Database
from tallyway.sources.storage import checkpointed, staged
from tallyway.sources.tables import read_table, read_tables
from tallyway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default cutoff date for queries that split the event table into historical and recent events.
CUT_DAY = date(2024, 1, 1)


def _split_by_day(rows: DataFrame, cut_day: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("s_time") < start_millis(cut_day)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def database_range_read(
    spark: SparkSession, data_dir: str, network: str = "10.0.0.0/8", readers: int = 4
) -> DataFrame:
    """Load the IP ranges into a database and fetch those starting within ``network`` with a parallel JDBC read."""
    database = Database.scratch(spark)
    table = "ip_ranges"
    database.append(read_table(spark, data_dir, "ip_ranges"), table)
    addresses = IPv4Network(network)
    return database.read(
        spark, table, "ip_start", int(addresses[0]), int(addresses[-1]), readers
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension at every grain for the periods that have events."""
    return dimensions.calendar_periods(read_table(spark, data_dir, "eventlog"))


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of active visitors and members per day, week, month, quarter and year."""
    return kpis.active_by_period(read_table(spark, data_dir, "eventlog"))


def event_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that violate each of the tracker's required-field rules."""
    return behaviour.audit_fields(read_table(spark, data_dir, "eventlog"))


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, payments and refunds per day, currency and payment type."""
    return behaviour.order_revenue(read_table(spark, data_dir, "eventlog"))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute paid orders to external referral sources using a seven-day lookback window."""
    return journeys.revenue_attribution(read_table(spark, data_dir, "eventlog"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new-visitor conversion from launch to page view, order and payment."""
    return journeys.purchase_funnel(read_table(spark, data_dir, "eventlog"))


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, visitors, entrances, exits, bounces and average dwell time per page."""
    return journeys.page_stats(read_table(spark, data_dir, "eventlog"))


def custom_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate custom events by category, action and free-form attributes."""
    return behaviour.custom_event_stats(read_table(spark, data_dir, "eventlog"))


def session_purchase_model(
    spark: SparkSession, data_dir: str, cut_day: date = CUT_DAY
) -> DataFrame:
    """Train on sessions before ``cut_day`` and predict the order probability of each remaining session."""
    sessions = checkpointed(
        purchases.extract_session_features(read_table(spark, data_dir, "eventlog"))
    )
    return purchases.score_sessions(*_split_by_day(sessions, cut_day)).select(
        "u_sd", "ordered", "score"
    )
