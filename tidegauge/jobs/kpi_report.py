"""Daily KPI report job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import WEEK, yesterday
from tidegauge.operators import kpis
from tidegauge.sources.events import Events
from tidegauge.sources.files import publish_result
from tidegauge.sources.tsv import write_tsv


def run_kpi_report(
    events: Events,
    as_of: datetime,
    output_path: str,
    *,
    template: str = kpis.DIGEST_TEMPLATE,
) -> DataFrame:
    """Write yesterday's report and return its six KPIs with a week-over-week comparison.

    One pass over eight days of events writes ``daily`` under ``<output_path>/report_date=<date>``.
    Two outputs are derived from it: ``digest`` (the text to send) and ``trends`` (the last seven
    days of active users, events and likes per view, ready to chart). Rerunning a day overwrites
    only that day's report.
    """
    day = yesterday(as_of)
    report_dir = f"{output_path}/report_date={day}"
    trend_days = kpis.get_trend_days(day)
    daily = publish_result(
        kpis.daily_kpis(events.on_days([*trend_days, day - WEEK])), report_dir, "daily"
    )
    comparison = kpis.compare_week_over_week(daily, day)

    # Strip the trailing newline, since the text writer adds its own.
    text = kpis.digest(comparison, template).select(
        F.regexp_replace("digest", r"\n\z", "")
    )
    text.write.mode("overwrite").text(f"{report_dir}/digest")
    write_tsv(
        kpis.select_trends(daily, trend_days).orderBy("date"),
        f"{report_dir}/trends",
        overwrite=True,
    )
    return kpis.unpivot_kpis(comparison)
