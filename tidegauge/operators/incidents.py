"""Estimate the impact of recorded incidents against the same incident-free hours on prior days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY
from tidegauge.operators.ordered import cumulative_frame
from tidegauge.operators.skew import Lookup
from tidegauge.schemas import FEED, MESSAGE
from tidegauge.scratch import stored
from tidegauge.sources.events import Events

_WINDOW_KEY = ["incident_id", "days_back"]


def estimate_incident_impact(
    events: Events, incidents: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Return the actual, baseline and lost event and user counts for each ended incident.

    Baselines are medians over the same hours on the preceding ``baseline_days`` days, excluding
    windows that overlap an incident on the same source or start before the source's first event.
    They are null if no window qualifies. A traffic spike shows as a negative loss.
    """
    valid_incidents = incidents.where(F.col("source").isin(FEED, MESSAGE)).where(
        "started_at < ended_at"
    )
    windows = stored(_build_incident_windows(events, valid_incidents, baseline_days))
    counts = windows.join(
        _aggregate_window_traffic(events, windows), _WINDOW_KEY, "left"
    ).fillna(0, ["events", "users"])
    measures = ("events", "users")
    return (
        counts.groupBy("incident_id", "source")
        .agg(
            *(F.expr(f"max(if(days_back = 0, {x}, NULL)) AS n_{x}") for x in measures),
            F.expr("int(count_if(days_back > 0)) AS n_baselines"),
            *(
                F.expr(f"median(if(days_back > 0, {x}, NULL)) AS usual_{x}")
                for x in measures
            ),
        )
        .withColumns({f"{x}_lost": F.expr(f"usual_{x} - n_{x}") for x in measures})
    )


def _build_incident_windows(
    events: Events, incidents: DataFrame, baseline_days: int
) -> DataFrame:
    """Build each incident's window and valid baseline windows, with the source's time range."""
    time_ranges = events.combined().groupBy("source")
    time_ranges = time_ranges.agg(
        F.min("time").alias("first_event"), F.max("time").alias("last_event")
    )
    offset = F.col("days_back") * F.lit(DAY)
    is_incident = F.col("days_back") == 0
    # Sweep-line overlap check: order incidents by start and baselines by end. A baseline overlaps
    # an incident if any preceding incident ends after the baseline starts.
    sweep_time = F.when(is_incident, F.col("start")).otherwise(F.col("end"))
    sweep_window = cumulative_frame(
        Window.partitionBy("source").orderBy(sweep_time, is_incident)
    )
    return (
        incidents.withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .withColumns(
            {"start": F.col("started_at") - offset, "end": F.col("ended_at") - offset}
        )
        .withColumn(
            "calm_from", F.max(F.when(is_incident, F.col("end"))).over(sweep_window)
        )
        .join(time_ranges, "source", "left")
        .where(
            is_incident
            | F.expr("start >= first_event AND start >= coalesce(calm_from, start)")
        )
        .select(*_WINDOW_KEY, "source", "start", "end", "first_event", "last_event")
    )


def _aggregate_window_traffic(events: Events, windows: DataFrame) -> DataFrame:
    """Count the ``events`` and distinct ``users`` in each non-empty window."""
    days = F.sequence(
        F.to_date(F.greatest("start", "first_event")),
        F.to_date(F.least("end", "last_event")),
    )
    join_key = F.struct("source", "event_date").alias("source_day")
    window_lookup = Lookup(
        windows.where("start <= last_event AND end > first_event")
        .withColumn("event_date", F.explode(days))
        .select(join_key, *_WINDOW_KEY, "start", "end")
    )
    keyed_events = events.identified().combined().select(join_key, "time", "user_id")
    return (
        window_lookup.attach(keyed_events, "source_day")
        .where("time >= start AND time < end")
        .groupBy(*_WINDOW_KEY)
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )
