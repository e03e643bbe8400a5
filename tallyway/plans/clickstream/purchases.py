"""Predict whether a session will place an order based on its first page view."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.web import url_host
from tallyway.operators.projection import constant_array
from tallyway.operators.summaries import run_with_metrics
from tallyway.plans.clickstream.events import (
    CHARGE_REQUEST,
    PAGE_VIEW,
    filter_by_event_type,
)
from tallyway.sources.storage import checkpointed

FEATURES = ["platform", "source_host", "signed_in"]


def extract_session_features(events: DataFrame) -> DataFrame:
    """Return the first view's timestamp and ``FEATURES`` plus the ``ordered`` label per session with a page view."""
    landing_expr = "struct(s_time, row_key, pl, p_ref, u_mid IS NOT NULL AS signed_in)"
    return (
        filter_by_event_type(events, PAGE_VIEW, CHARGE_REQUEST)
        .filter("u_sd IS NOT NULL")
        .groupBy("u_sd")
        .agg(
            F.expr(f"min(if(en = '{PAGE_VIEW}', {landing_expr}, NULL)) AS landing"),
            F.expr(f"any(en = '{CHARGE_REQUEST}') AS ordered"),
        )
        .filter("landing IS NOT NULL")
        .select(
            "u_sd",
            "ordered",
            "landing.s_time",
            "landing.signed_in",
            F.expr("coalesce(lower(landing.pl), 'unknown') AS platform"),
            F.coalesce(url_host("landing.p_ref"), F.lit("direct")).alias("source_host"),
        )
    )


def score_sessions(
    training: DataFrame, sessions: DataFrame, l2_penalty: float = 2.0
) -> DataFrame:
    """Fit a logistic regression on ``training`` and add each session's order probability as ``score``.

    Feature hashing handles unseen values without a vocabulary. Identical training rows are aggregated into one
    weighted row to reduce the optimizer's input. ``l2_penalty`` shrinks the coefficients of rare values toward 0
    and has less effect as the data grows. With only one class in ``training``, every score is the smoothed base rate.
    """
    weighted_examples, metrics = run_with_metrics(
        training.groupBy(
            *FEATURES, F.col("ordered").cast("double").alias("label")
        ).count(),
        checkpointed,
        sessions="coalesce(sum(count), 0)",
        orders="coalesce(sum(count * label), 0)",
    )
    if metrics["orders"] in (0, metrics["sessions"]):
        return sessions.withColumn(
            "score", F.lit((metrics["orders"] + 1) / (metrics["sessions"] + 2))
        )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 14
    )
    reg_param = l2_penalty / metrics["sessions"]
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, maxIter=25
    )
    model = estimator.fit(hasher.transform(weighted_examples))
    # Spark 4.1 cannot serialize a newly fitted model for tasks once the SparkSession has observed metrics, so the
    # coefficients are applied as a column expression.
    weights = constant_array(model.coefficients.toArray().tolist(), "double")
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda index, value: weights[index] * value
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return hasher.transform(sessions).select(
        *sessions.columns, (1 / (1 + F.exp(-margin))).alias("score")
    )
