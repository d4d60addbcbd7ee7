"""Plans that train models on history and compare them with actuals for the last complete days."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.clock import DAY, yesterday
from tidegauge.models import churn, clusters, incidents, propensity, rhythm
from tidegauge.plans.defaults import AS_OF
from tidegauge.sources.folder import load_events, load_feed, load_table

_HELD_OUT_DAYS = 7
_SCORED_DAYS = 8


def _lookback_start_date(days: int, as_of: datetime) -> date:
    return yesterday(as_of) - (days - 1) * DAY


def traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast a week of 15-minute buckets for the five count metrics from their seasonality."""
    start_date = _lookback_start_date(_HELD_OUT_DAYS, as_of)
    return rhythm.forecast_traffic(
        load_events(spark, data_dir), start_date, _HELD_OUT_DAYS
    )


def incident_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the last eight days' 15-minute buckets with a model trained on labelled incidents."""
    labels_df = load_table(spark, data_dir, "incident_labels")
    start_date = _lookback_start_date(_SCORED_DAYS, as_of)
    return incidents.score_incidents(
        load_events(spark, data_dir), labels_df, start_date, _SCORED_DAYS
    )


def churn_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict each recently active user's probability of churn (a week of inactivity)."""
    start_date = _lookback_start_date(churn.HORIZON_DAYS, as_of)
    return churn.predict_churn(load_events(spark, data_dir), start_date)


def like_propensity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each user's like propensity, smoothed to stay stable for users with few events."""
    start_date = _lookback_start_date(_HELD_OUT_DAYS, as_of)
    return propensity.estimate_like_propensity(
        load_feed(spark, data_dir), start_date, _HELD_OUT_DAYS
    )


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to five behavioural clusters by views, likes and messages sent and received."""
    return clusters.cluster_users(load_events(spark, data_dir))
