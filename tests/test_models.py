"""Test model accuracy on the holdout period and check for data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.building import action, make_events, make_df, collect_sorted_rows
from tests.comparing import assert_matches_sql, connect
from tidegauge.models.churn import predict_churn
from tidegauge.models.clusters import fill_empty_clusters, cluster_users
from tidegauge.models.incidents import score_incidents
from tidegauge.models.propensity import estimate_like_propensity
from tidegauge.models.rhythm import forecast_traffic
from tidegauge.operators.users import VOLUME_COLUMNS
from tidegauge.plans import predictions
from tidegauge.plans.audience import ACTIVITY_SQL
from tidegauge.plans.monitoring import series_sql
from tidegauge.sources.folder import load_events, load_feed, load_table

pytestmark = pytest.mark.usefixtures("concurrently")

HOLDOUT_DATE = date(2024, 1, 23)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


@pytest.mark.parametrize("dataset", ["tiny", "small", "medium"])
def test_forecast_beats_seasonal_naive_baseline(spark, folders, dataset):
    data_dir = folders[dataset]
    result = predictions.traffic_forecast(spark, data_dir).toPandas()
    with connect(data_dir) as connection:
        rows = connection.sql(
            f"SELECT metric, ts, value FROM ({series_sql()})"
        ).fetchall()
    actuals = {(metric, ts): value for metric, ts, value in rows}

    def get_lagged_values(lag_days: int) -> list[float]:
        timestamps = result["ts"] - pd.Timedelta(days=lag_days)
        return [
            actuals.get(key, 0)
            for key in zip(result["metric"], timestamps, strict=True)
        ]

    assert len(result) == len(result.drop_duplicates(["metric", "ts"])) == 5 * 7 * 96
    assert result["actual"].tolist() == get_lagged_values(0)
    assert np.isfinite(result["forecast"]).all() and (result["forecast"] >= 0).all()
    errors = (
        result[["forecast"]]
        .assign(naive=get_lagged_values(7))
        .sub(result["actual"], axis=0)
        .abs()
    )
    mean_errors = errors.groupby(result["metric"]).mean()
    assert (mean_errors["forecast"] < mean_errors["naive"]).all(), mean_errors


def test_forecast_has_no_holdout_leakage(spark, small):
    events = load_events(spark, small)
    columns = ("metric", "ts", "forecast")
    without_holdout = forecast_traffic(events.before(HOLDOUT_DATE), HOLDOUT_DATE)
    assert collect_sorted_rows(without_holdout, *columns) == collect_sorted_rows(
        forecast_traffic(events, HOLDOUT_DATE), *columns
    )


def test_incident_scores_rank_labeled_incidents_first(spark, medium):
    result = predictions.incident_scores(spark, medium).toPandas()
    assert compute_roc_auc(result["score"], result["is_incident"]) >= 0.85


def test_incident_labels_use_bucket_midpoint(spark, awkward):
    result = predictions.incident_scores(spark, awkward)
    assert result.where("score BETWEEN 0 AND 1").count() == 2 * 8 * 96
    expected = """
    SELECT source, ts, EXISTS (
        FROM incident_labels i WHERE i.source = s.source
            AND started_at <= ts + INTERVAL 450 SECOND AND ts + INTERVAL 450 SECOND < ended_at
    ) AS is_incident
    FROM (VALUES ('feed'), ('message')) s(source),
         range(TIMESTAMP '2024-01-22', TIMESTAMP '2024-01-30', INTERVAL 15 MINUTE) t(ts)
    """
    assert_matches_sql(result.drop("score"), expected, awkward)


def test_incident_scores_ignore_future_events_and_labels(spark, small):
    events = load_events(spark, small)
    labels = load_table(spark, small, "incident_labels")
    start = date(2024, 1, 22)
    cutoff_filter = "ts < '2024-01-25'"
    with_future_data = score_incidents(events, labels, start).where(cutoff_filter)
    without_future_data = score_incidents(
        events.before(date(2024, 1, 25)),
        labels.where("started_at < '2024-01-22'"),
        start,
    ).where(cutoff_filter)
    assert collect_sorted_rows(
        without_future_data, "source", "ts", "score"
    ) == collect_sorted_rows(with_future_data, "source", "ts", "score")


@pytest.mark.parametrize("dataset", ["small", "medium"])
def test_churn_scores_meet_auc_and_calibration_thresholds(spark, folders, dataset):
    result = predictions.churn_scores(spark, folders[dataset]).toPandas()
    assert compute_roc_auc(result["score"], result["churned"]) >= 0.8
    assert result["score"].mean() == pytest.approx(result["churned"].mean(), abs=0.1)


def test_churn_outcomes(spark, awkward):
    result = predictions.churn_scores(spark, awkward).where("score BETWEEN 0 AND 1")
    expected = f"""
    SELECT user_id,
           count(DISTINCT date) FILTER (date BETWEEN '2024-01-09' AND '2024-01-22') AS active_days,
           NOT bool_or(date BETWEEN '2024-01-23' AND '2024-01-29') AS churned
    FROM ({ACTIVITY_SQL}) GROUP BY user_id HAVING active_days > 0
    """
    assert_matches_sql(result.drop("score"), expected, awkward)


def test_churn_scores_have_no_holdout_leakage(spark, small):
    events = load_events(spark, small)
    without_holdout = predict_churn(events.before(HOLDOUT_DATE), HOLDOUT_DATE)
    with_holdout = predict_churn(events, HOLDOUT_DATE)
    assert collect_sorted_rows(
        without_holdout, "user_id", "score"
    ) == collect_sorted_rows(with_holdout, "user_id", "score")


@pytest.mark.parametrize("dataset", ["tiny", "small", "medium"])
def test_propensity_beats_global_rate_baseline(spark, folders, dataset):
    data_dir = folders[dataset]
    result = predictions.like_propensity(spark, data_dir).toPandas()
    with connect(data_dir) as connection:
        [(global_rate,)] = connection.sql(f"""
            SELECT avg((action = 'like')::INTEGER) FROM ({ACTIVITY_SQL})
            WHERE action IN ('view', 'like') AND date < '2024-01-23'
        """).fetchall()

    def log_loss(prob) -> float:
        return -(
            result["likes"] * np.log(prob) + result["views"] * np.log(1 - prob)
        ).sum()

    assert log_loss(result["propensity"]) <= 0.98 * log_loss(global_rate)


def test_propensity_counts(spark, awkward):
    result = predictions.like_propensity(spark, awkward).where(
        "propensity > 0 AND propensity < 1"
    )
    expected = f"""
    SELECT user_id, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM ({ACTIVITY_SQL})
    WHERE action IN ('view', 'like') AND date BETWEEN '2024-01-23' AND '2024-01-29' GROUP BY ALL
    """
    assert_matches_sql(result.drop("propensity"), expected, awkward)


def test_propensity_has_no_holdout_leakage(spark, small):
    feed = load_feed(spark, small)
    swapped = feed.where("time >= '2024-01-23'").replace(
        {"view": "like", "like": "view"}
    )
    swapped_result = estimate_like_propensity(
        feed.where("time < '2024-01-23'").union(swapped), HOLDOUT_DATE
    )
    columns = ("user_id", "propensity")
    assert collect_sorted_rows(swapped_result, *columns) == collect_sorted_rows(
        estimate_like_propensity(feed, HOLDOUT_DATE), *columns
    )


@pytest.mark.parametrize(
    "past", [[], [1], [1, 2, 2]], ids=["nobody", "one user", "only likes"]
)
def test_propensity_is_strictly_between_zero_and_one(spark, past):
    feed = [*(action("10 00:00", user, "like") for user in past), action("25 00:00", 1)]
    (row,) = estimate_like_propensity(
        make_events(spark, feed).feed, HOLDOUT_DATE
    ).collect()
    assert 0 < row.propensity < 1


@pytest.mark.parametrize("dataset", ["tiny", "small", "medium", "awkward"])
def test_clusters_are_compact_and_converged(spark, folders, dataset):
    result = predictions.user_clusters(spark, folders[dataset]).toPandas()
    points = np.log1p(result[list(VOLUME_COLUMNS)].to_numpy())
    labels = result["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    assert (result.groupby(list(VOLUME_COLUMNS))["cluster"].nunique() == 1).all()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    inertia = distances[np.arange(len(points)), labels].sum()
    assert inertia <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, n_points):
    feed = [
        action(None, user) for user in range(2 * n_points) for _ in range(user // 2 + 1)
    ]
    result = cluster_users(make_events(spark, feed))
    assert {row.cluster for row in result.collect()} == set(range(n_points))


def test_centroids_are_reseeded_until_no_cluster_is_empty(spark):
    views = [0, 0, 1, 30, 31, 1000, 50_000]
    schema = ", ".join(f"{name} bigint" for name in (*VOLUME_COLUMNS, "users"))
    points = make_df(spark, [(count, 0, 0, 0, 1) for count in views], schema)
    centroids = fill_empty_clusters(
        points, [[0.0] * 4, [0.0] * 4, [99.0] * 4, [-9.0] * 4]
    )
    expected_clusters = [views[:3], views[3:5], views[5:6], views[6:]]
    assert sorted(x[0] for x in centroids) == pytest.approx(
        [np.log1p(x).mean() for x in expected_clusters]
    )


@pytest.mark.parametrize(
    ("plan", "n_rows"),
    [
        (predictions.traffic_forecast, 5 * 7 * 96),
        (predictions.incident_scores, 2 * 8 * 96),
        (predictions.churn_scores, 0),
        (predictions.like_propensity, 0),
        (predictions.user_clusters, 0),
    ],
)
def test_models_handle_empty_input(spark, empty, plan, n_rows):
    assert plan(spark, empty).dropna().count() == n_rows
