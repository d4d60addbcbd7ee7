"""Job that runs a single poll of the anomaly monitor."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidegauge.functions.clock import to_naive_utc
from tidegauge.operators.alerts import (
    ALERT_TEMPLATE,
    alert_context,
    alert_records,
    evaluate_poll,
)
from tidegauge.operators.detector import MONITOR_RULES, VERDICT_COLUMNS, Rules, newest
from tidegauge.sources.events import Events
from tidegauge.sources.files import publish_result


def run_anomaly_monitor(
    events: Events,
    as_of: datetime,
    output_path: str,
    *,
    rules: Rules = MONITOR_RULES,
    template: str = ALERT_TEMPLATE,
) -> DataFrame:
    """Check the latest closed 15-minute bucket for anomalies and return one result per metric.

    Writes three outputs under ``<output_path>/poll=<time>``: ``series`` (all evaluated data),
    ``alerts`` (one record and message per breach) and ``context`` (the series and band to chart
    with each alert). During a total outage the latest bucket is stale, as its ``ts`` shows. The
    silence watchdog alerts on that case.
    """
    poll_dir = f"{output_path}/poll={to_naive_utc(as_of):%Y%m%dT%H%M%S}"
    series = publish_result(evaluate_poll(events, as_of, rules), poll_dir, "series")
    publish_result(alert_records(series, template), poll_dir, "alerts")
    publish_result(alert_context(series), poll_dir, "context")
    return newest(series).select("metric", "ts", *VERDICT_COLUMNS)
