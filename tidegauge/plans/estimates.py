"""Plans for low-cost approximate metrics based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.jobs.summaries import sample_user_panel, store_user_sketches
from tidegauge.operators import sketches
from tidegauge.operators.traffic import count_user_events
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.folder import load_events


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users using only stored daily sketches."""
    sketch_table = store_user_sketches(
        load_events(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return sketches.estimate_active_users(sketch_table.read())


def approx_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly users of the feed, the messenger, either and both, per segment."""
    return sketches.estimate_segment_overlap(load_events(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of arrival delay, for tuning the monitor's allowed lateness."""
    return sketches.estimate_delay_quantiles(load_events(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose share of traffic is large enough to distort the KPIs."""
    return sketches.find_heavy_hitters(load_events(spark, data_dir))


def sampled_user_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of users and count the events copied to the panel for each."""
    panel = sample_user_panel(
        load_events(spark, data_dir), new_scratch_path(spark, "panel")
    )
    user_counts_df = count_user_events(panel.combined(), by=[])
    return user_counts_df.select(
        "user_id", "feed_rows", F.col("messages").alias("messages_sent")
    )
