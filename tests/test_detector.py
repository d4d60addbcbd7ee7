from __future__ import annotations

import math
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import at, make_df, collect_sorted_rows
from tidegauge.functions.clock import QUARTER_HOUR
from tidegauge.operators import alerts
from tidegauge.operators.backtest import evaluate_rule_table
from tidegauge.operators.detector import Rule, detect_anomalies, newest
from tidegauge.schemas import ALERT_RULES

EXAMPLE_VALUES = [10, 12, 14, 16, 12, 14, 10, 16, 40, 12]
RATIOS = [0.125, 0.25, 0.25, 0.125, 0.25, 0.125, 0.25]

# Each case holds the metric, its values, and the expected low, up and is_alert of the last row.
LAST_ROW_CASES = {
    "too little history": ("views", [5, 5, 5, 100], None, None, False),
    "flat": ("views", [5, 5, 5, 5, 5], 5, 5, False),
    "flat, then a change": ("views", [5, 5, 5, 5, 6], 5, 5, True),
    "flat, then noise": ("views", [5, 5, 5, 5, 5 + 1e-12], 5, 5, False),
    "on the fence": ("views", [10, 12, 14, 16, 26.5], -0.5, 26.5, False),
    "zero above a negative fence": ("views", [10, 12, 14, 16, 0], -0.5, 26.5, False),
    "below the lower fence": ("views", [110, 112, 114, 116, 99], 99.5, 126.5, True),
    "a hole in the history": ("views", [10, None, 14, 16, 100], None, None, False),
    "infinity in the history": (
        "views",
        [10, math.inf, 14, 16, 100],
        None,
        None,
        False,
    ),
    "no value": ("views", [10, 12, 14, 16, None], -0.5, 26.5, False),
    "not a number": ("views", [10, 12, 14, 16, math.nan], -0.5, 26.5, False),
    "a ratio spike": ("cr", [*RATIOS, 0.75], -0.25, 0.625, True),
    "likes without views": ("cr", [*RATIOS, math.inf], -0.25, 0.625, True),
    "no rule": ("other", [5, 5, 5, 5, 6], None, None, False),
}


def make_points(values, metric: str = "views") -> list[tuple]:
    return [
        (metric, at("29 00:00") + i * QUARTER_HOUR, value)
        for i, value in enumerate(values)
    ]


def make_series_df(spark, *point_lists: list[tuple]):
    return make_df(
        spark, sum(point_lists, []), "metric string, ts timestamp_ntz, value double"
    )


def column(df, name: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "ts", name)]


def reference_bounds(values, rule: Rule, rows_after: int) -> tuple[list, list]:
    iqr_bounds = {}
    for row in range(rule.history_rows, len(values)):
        history = values[row - rule.history_rows : row]
        if None not in history and math.inf not in history:
            q25, q75 = np.percentile(history, [25, 75])
            margin = rule.fence_factor * (q75 - q25)
            iqr_bounds[row] = (q25 - margin, q75 + margin)

    def smooth_bound(row: int, side: int) -> float | None:
        window_bounds = [
            iqr_bounds[i][side]
            for i in iqr_bounds
            if -rule.rows_before <= i - row <= rows_after
        ]
        return fmean(window_bounds) if window_bounds else None

    return tuple(
        [smooth_bound(row, side) for row in range(len(values))] for side in (0, 1)
    )


@pytest.fixture(scope="module")
def last_rows(spark):
    rows = [
        (case, *point)
        for case, (metric, values, *_) in LAST_ROW_CASES.items()
        for point in make_points(values, metric)
    ]
    series_df = make_df(
        spark, rows, "case string, metric string, ts timestamp_ntz, value double"
    )
    return {
        row.case: row
        for row in newest(detect_anomalies(series_df, by=["case"]), ["case"]).collect()
    }


@pytest.mark.parametrize("case", LAST_ROW_CASES)
def test_last_row_bounds_and_alert_flag(last_rows, case):
    row = last_rows[case]
    assert (row.low, row.up, row.is_alert) == LAST_ROW_CASES[case][2:]
    assert row.value is None or math.isfinite(row.value)


def test_trailing_and_centred_bounds_match_on_last_row(spark):
    series_df = make_series_df(spark, make_points(EXAMPLE_VALUES))
    expected_trailing = [*[None] * 4, 26.5, 25.5, 23.166667, 24, 24.5, 30.8]
    expected_centred = [None, 26.5, 25.5, 23.166667, 24, 24.5, *[30.083333] * 3, 30.8]
    assert column(detect_anomalies(series_df), "up") == pytest.approx(expected_trailing)
    assert column(detect_anomalies(series_df, centred=True), "up") == pytest.approx(
        expected_centred
    )
    assert column(detect_anomalies(series_df), "is_alert") == [
        value == 40 for value in EXAMPLE_VALUES
    ]


def test_later_rows_do_not_change_earlier_results(spark):
    original_rows, extended_rows = (
        collect_sorted_rows(detect_anomalies(make_series_df(spark, make_points(x))))
        for x in (EXAMPLE_VALUES, EXAMPLE_VALUES * 2)
    )
    assert extended_rows[: len(EXAMPLE_VALUES)] == original_rows


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*range(30), 0.1, 1e6, None, math.inf]),
        min_size=25,
        max_size=50,
    ),
    st.builds(
        Rule, st.sampled_from([0.5, 1.7, 4]), st.integers(1, 8), st.integers(1, 12)
    ),
)
def test_bounds_match_reference(spark, values, rule):
    series_df = make_series_df(spark, make_points(values))
    rule_row = (1, "views", rule.fence_factor, rule.history_rows, rule.smooth_rows)
    for result, rows_after in [
        (detect_anomalies(series_df, {"views": rule}), 0),
        (detect_anomalies(series_df, {"views": rule}, centred=True), rule.rows_after),
        (evaluate_rule_table(series_df, make_df(spark, [rule_row], ALERT_RULES)), 0),
    ]:
        _, low, up = zip(*collect_sorted_rows(result, "ts", "low", "up"), strict=True)
        expected_low, expected_up = reference_bounds(values, rule, rows_after)
        assert [*low, *up] == pytest.approx(expected_low + expected_up, abs=1e-6)


@pytest.mark.parametrize("values", [(0, 4, 8), (4, 0, 8), (4, 4, -1)])
def test_settings_must_be_positive(values):
    with pytest.raises(ValueError, match="positive"):
        Rule(*values)


def test_alert_records_and_context_include_only_currently_alerting_metrics(spark):
    series_df = make_series_df(
        spark,
        make_points([8, 8, 8, 8, 2]),
        make_points(EXAMPLE_VALUES, "likes"),
        make_points([*RATIOS, math.inf], "cr"),
    )
    result = detect_anomalies(series_df, centred=True)
    assert collect_sorted_rows(
        alerts.alert_records(result), "drop_vs_previous", "alert_text"
    ) == [
        (None, "Metric cr: current value n/a, drop from the previous value n/a"),
        (0.75, "Metric views: current value 2.00, drop from the previous value 75.00%"),
    ]
    context_counts_df = alerts.alert_context(result).groupBy("metric").count()
    assert collect_sorted_rows(context_counts_df) == [("cr", 8), ("views", 5)]


def test_consecutive_alerts_are_grouped_into_one_episode(spark):
    result = detect_anomalies(
        make_series_df(spark, make_points([*[500] * 8, 510, 0, 500, 9000]))
    )
    assert collect_sorted_rows(alerts.alert_episodes(result)) == [
        ("views", at("29 02:00"), at("29 02:15"), 2, 1),
        ("views", at("29 02:45"), at("29 02:45"), 1, 1),
    ]
