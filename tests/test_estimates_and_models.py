"""Test approximate aggregations against exact results and models against held-out data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from tallyway.plans.clickstream import purchases
from tallyway.plans.clickstream import queries as clickstream
from tallyway.plans.traffic import areas, models
from tallyway.plans.traffic import queries as traffic
from tallyway.plans.traffic.sql import NORMALIZE_PASSAGES
from tallyway.sources.tables import read_tables
from tests.support import create_df, collect_sorted_rows, run_sql

TIMESTAMPED_PASSAGES_SQL = f"""
    SELECT passages.car, passages.area_id, typed.action_time AS moment
    FROM passages JOIN ({NORMALIZE_PASSAGES}) typed USING (passage_id)
    WHERE moment IS NOT NULL AND passages.area_id IN (SELECT area_id FROM areas)"""
VALID_SPEED_PASSAGES_SQL = "SELECT * REPLACE (speed::INT AS speed) FROM passages WHERE regexp_full_match(speed, '[0-9]{1,9}')"


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd, data_root):
    return str(odd if request.param == "odd" else data_root / "sf0.01")


def assert_close(estimated_rows, exact_rows, scale):
    """Assert that keys match and the two trailing counts are within 2, or 5% of ``scale(exact_row, count)``."""
    assert exact_rows and [row[:-2] for row in estimated_rows] == [
        row[:-2] for row in exact_rows
    ]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        for estimate, count in zip(estimated_row[-2:], exact_row[-2:]):
            assert estimate >= 0 and abs(estimate - count) <= max(
                2, 0.05 * scale(exact_row, count)
            ), (estimated_row, exact_row)


def test_area_overlap_estimates(spark, tables):
    exact_sql = f"""
        WITH seen AS (
            SELECT moment::DATE AS day, area_id, list(car) AS cars FROM ({TIMESTAMPED_PASSAGES_SQL}) WHERE car NOT NULL GROUP BY ALL)
        SELECT day, a.area_id, b.area_id, list_unique(a.cars || b.cars), len(list_intersect(a.cars, b.cars))
        FROM seen a JOIN seen b USING (day) WHERE a.area_id < b.area_id"""
    estimates = collect_sorted_rows(traffic.approx_area_overlap(spark, tables))
    assert_close(
        estimates,
        collect_sorted_rows(run_sql(tables, exact_sql)),
        lambda row, count: row[-2],
    )


def test_area_overlap_estimates_beyond_sketch_capacity(spark):
    passages_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS car",
        "if(id < 150000, 'a', 'b') AS area_id",
        "'2024-01-01 10:00:00' AS action_time",
    )
    estimates = collect_sorted_rows(
        areas.estimate_area_overlap(
            passages_df, create_df(spark, "areas", [("a", None), ("b", None)])
        )
    )
    assert_close(
        estimates,
        [(date(2024, 1, 1), "a", "b", 200_000, 100_000)],
        lambda row, count: row[-2],
    )


def test_speed_percentile_rank_error_is_within_one_percent(spark, tables):
    exact_sql = f"SELECT monitor_id, list(speed ORDER BY speed) FROM ({VALID_SPEED_PASSAGES_SQL}) WHERE monitor_id NOT NULL GROUP BY ALL"
    speeds = dict(collect_sorted_rows(run_sql(tables, exact_sql)))
    estimates = collect_sorted_rows(traffic.approx_speed_percentiles(spark, tables))
    assert [row[:2] for row in estimates] == [
        (monitor, len(values)) for monitor, values in speeds.items()
    ]
    for monitor, n, *percentiles in estimates:
        for q, estimate in zip((0.5, 0.85, 0.99), percentiles):
            assert (
                estimate
                in speeds[monitor][
                    max(math.floor((q - 0.01) * n), 1) - 1 : math.ceil((q + 0.01) * n)
                ]
            )


@pytest.mark.parametrize(("size", "most_error"), [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_forecast_outperforms_area_mean_baseline(spark, data_root, size, most_error):
    means_sql = f"SELECT area_id, count(*) / 264 FROM ({TIMESTAMPED_PASSAGES_SQL}) WHERE moment::DATE BETWEEN '2024-01-01' AND '2024-01-11'"
    mean_by_area = dict(
        collect_sorted_rows(run_sql(data_root / size, f"{means_sql} GROUP BY ALL"))
    )
    rows = collect_sorted_rows(
        traffic.traffic_volume_forecast(spark, str(data_root / size))
    )
    errors = np.array(
        [
            (predicted - actual, mean_by_area.get(area, 0) - actual)
            for area, _, actual, predicted in rows
        ]
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
    assert model_rmse <= most_error * baseline_rmse


def test_forecast_is_complete_and_has_no_data_leakage(spark, odd):
    passages_df, areas_df = read_tables(spark, str(odd), "passages", "areas")
    forecast, train_only_forecast = (
        collect_sorted_rows(
            models.forecast_volume(
                df, areas_df, date(2024, 1, 1), training_days=1, forecast_days=4
            )
        )
        for df in (passages_df, passages_df.filter("action_time < '2024-01-02'"))
    )
    assert len(forecast) == areas_df.count() * 96
    assert [row[3] for row in forecast] == pytest.approx(
        [row[3] for row in train_only_forecast], rel=1e-12
    )
    assert all(0 <= row[3] < math.inf for row in forecast)
    actuals_sql = f"SELECT area_id, date_trunc('hour', moment), count(*) FROM ({TIMESTAMPED_PASSAGES_SQL}) WHERE moment >= '2024-01-02'"
    assert [row[:3] for row in forecast if row[2]] == collect_sorted_rows(
        run_sql(odd, f"{actuals_sql} GROUP BY ALL")
    )


def test_speed_clusters_explain_most_of_the_variance(spark, tables):
    bands = (
        "speed < 60",
        "speed BETWEEN 60 AND 89",
        "speed BETWEEN 90 AND 119",
        "speed >= 120",
    )
    shares_sql = ", ".join(f"avg(({band})::INT)" for band in bands)
    exact_sql = f"SELECT car, {shares_sql} FROM ({VALID_SPEED_PASSAGES_SQL}) WHERE car <> '无牌' GROUP BY car HAVING count(*) >= 10"
    rows = collect_sorted_rows(traffic.driver_speed_clusters(spark, tables))
    assert [row[:5] for row in rows] == collect_sorted_rows(run_sql(tables, exact_sql))
    points = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    within_cluster_variance = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in range(4)
    )
    assert within_cluster_variance <= 0.5 * points.var(axis=0).sum()


def test_speed_clusters_are_independent_of_partitioning(spark, data_root):
    profiles_df = models.build_speed_profiles(
        *read_tables(spark, str(data_root / "sf0.001"), "passages")
    )
    assert collect_sorted_rows(
        models.cluster_speed_profiles(profiles_df, seed=3)
    ) == collect_sorted_rows(
        models.cluster_speed_profiles(profiles_df.repartition(5), seed=3)
    )


@pytest.mark.parametrize("cars", [0, 1, 2])
def test_speed_clustering_handles_fewer_cars_than_clusters(spark, cars):
    passages_df = spark.range(10 * cars).selectExpr(
        "string(id div 10) AS car", "string(id div 10 * 100) AS speed"
    )
    assert (
        len(
            {
                row[-1]
                for row in collect_sorted_rows(
                    models.cluster_speed_profiles(
                        models.build_speed_profiles(passages_df)
                    )
                )
            }
        )
        == cars
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_purchase_model_meets_minimum_holdout_auc(spark, data_root, size, least_area):
    rows = collect_sorted_rows(
        clickstream.session_purchase_model(spark, str(data_root / size))
    )
    positive_scores, negative_scores = (
        np.array([score for _, ordered, score in rows if ordered == label])
        for label in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2 >= least_area


def test_new_sessions_are_scored_without_label_leakage(spark):
    def make_session_events(session_id, time, ordered, **landing_fields):
        page_view = {
            "row_key": session_id,
            "u_sd": session_id,
            "s_time": time,
            "en": "e_pv",
        } | landing_fields
        return [
            page_view,
            page_view
            | {
                "row_key": f"{session_id}+",
                "en": "e_crt" if ordered else "e_pv",
                "pl": "later",
            },
        ]

    rows = [
        row
        for n in range(20)
        for row in make_session_events(
            f"old{n}", 0, n % 2, u_mid="m" if n % 2 else None
        )
    ]
    rows += make_session_events("buyer", 1, True, u_mid="m") + make_session_events(
        "browser", 1, False, u_mid="m"
    )
    rows += (
        make_session_events("stranger", 1, True, pl="never seen", p_ref="not a url")
        + make_session_events("no view", 1, True)[1:]
    )
    features_df = purchases.extract_session_features(create_df(spark, "eventlog", rows))
    train_df = features_df.filter("s_time = 0")
    test_df = features_df.filter("s_time = 1")
    scores = dict(
        collect_sorted_rows(
            purchases.score_sessions(train_df, test_df).select("u_sd", "score")
        )
    )
    assert (
        len(scores) == 3
        and 0 < scores["stranger"] < scores["browser"] == scores["buyer"] < 1
    )
    assert (
        collect_sorted_rows(
            purchases.score_sessions(train_df.limit(0), test_df).select("score")
        )
        == [(0.5,)] * 3
    )
