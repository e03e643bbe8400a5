"""Order metrics, custom event statistics and field validation for clickstream events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import full_match, parse_number
from tallyway.functions.times import millis_to_date
from tallyway.plans.clickstream.events import (
    CHARGE_REQUEST,
    CHARGE_SUCCESS,
    CUSTOM,
    REFUND,
    filter_by_event_type,
)

# The tracker's required fields for each event type, and the patterns that some of them must match.
REQUIRED_FIELDS = {
    CHARGE_REQUEST: ("oid", "cut", "pt", "cua"),
    CUSTOM: ("ca", "ac"),
    CHARGE_SUCCESS: ("oid", "u_mid"),
    REFUND: ("oid", "u_mid"),
}
FIELD_PATTERNS = {"cua": "-?[0-9]+([.][0-9]+)?"}


def audit_fields(events: DataFrame) -> DataFrame:
    """Count the events ``checked`` and the ``violations`` for each rule in ``REQUIRED_FIELDS``, in one scan."""

    def build_check(event_type: str, field: str) -> Column:
        is_valid = (
            full_match(field, FIELD_PATTERNS[field])
            if field in FIELD_PATTERNS
            else F.col(field).isNotNull()
        )
        matches_type = F.col("en") == event_type
        checked = F.count_if(matches_type)
        return F.struct(
            F.lit(event_type),
            F.lit(field),
            checked,
            checked - F.count_if(matches_type & is_valid),
        )

    checks = [
        build_check(event_type, field)
        for event_type, fields in REQUIRED_FIELDS.items()
        for field in fields
    ]
    totals = filter_by_event_type(events, *REQUIRED_FIELDS).agg(
        F.array(*checks).alias("rules")
    )
    return totals.select(F.inline("rules")).toDF(
        "en", "field_name", "checked", "violations"
    )


def build_orders(events: DataFrame) -> DataFrame:
    """Return one row per ``oid`` with its first ``request``, ``stat_day``, ``amount``, ``paid`` and ``refunded``.

    Order attributes come from the first charge request, and an unparseable amount defaults to 0. A single
    aggregation by order id replaces joins between requests, payments and refunds, so duplicates cannot fan out.
    """
    first_request = f"min(if(en = '{CHARGE_REQUEST}', struct(s_time, row_key, cut, pt, cua, u_ud), NULL)) AS request"
    amount = parse_number("request.cua", "-?[0-9]{1,9}([.][0-9]+)?", "decimal(18, 2)")
    return (
        filter_by_event_type(events, CHARGE_REQUEST, CHARGE_SUCCESS, REFUND)
        .filter("oid IS NOT NULL")
        .groupBy("oid")
        .agg(
            F.expr(first_request),
            F.expr(f"any(en = '{CHARGE_SUCCESS}') AS paid"),
            F.expr(f"any(en = '{REFUND}') AS refunded"),
        )
        .filter("request IS NOT NULL")
        .withColumns(
            {
                "stat_day": millis_to_date("request.s_time"),
                "amount": F.coalesce(amount, F.lit(0)),
            }
        )
    )


def order_revenue(events: DataFrame) -> DataFrame:
    """Aggregate the count and amount of all, paid and refunded orders by day, currency and payment type."""
    agg_exprs = []
    for name, condition in {
        "order": "true",
        "paid": "paid",
        "refund": "refunded",
    }.items():
        agg_exprs.append(F.expr(f"count_if({condition}) AS {name}_count"))
        agg_exprs.append(
            F.expr(
                f"CAST(sum(if({condition}, amount, 0)) AS DECIMAL(18, 2)) AS {name}_amount"
            )
        )
    group_exprs = (
        "coalesce(request.cut, 'unknown') AS currency",
        "coalesce(request.pt, 'unknown') AS payment_type",
    )
    return (
        build_orders(events)
        .groupBy("stat_day", *map(F.expr, group_exprs))
        .agg(*agg_exprs)
    )


def custom_event_stats(events: DataFrame) -> DataFrame:
    """Compute event count, unique visitors and mean duration by category (``ca``), action (``ac``) and attribute.

    The ``all`` attribute is the rollup for each category and action.
    """
    attributes = "array_union(array(named_struct('k', 'all', 'v', 'all')), coalesce(kv, array()))"
    return (
        filter_by_event_type(events, CUSTOM)
        .withColumn("duration", parse_number("du", "[0-9]{1,9}", "bigint"))
        .selectExpr(
            "ca",
            "ac",
            "u_ud",
            "duration",
            f"inline({attributes}) AS (attribute_name, attribute_value)",
        )
        .filter(
            "ca IS NOT NULL AND ac IS NOT NULL AND attribute_name IS NOT NULL AND attribute_value IS NOT NULL"
        )
        .groupBy("ca", "ac", "attribute_name", "attribute_value")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("u_ud").alias("visitors"),
            F.avg("duration").alias("avg_duration"),
        )
    )
