"""Windowed silver, gold rollup and the report, on small hand-made inputs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from eventide.operators.report import kpi_totals, ranking, top_users
from eventide.operators.rollup import user_rollup, user_rollup_with_revenue, user_revenue
from eventide.operators.windows import flat_windows, window_metrics, with_event_time
from eventide.schemas import GOLD_SCHEMA, SILVER_SCHEMA


def t(text):
    return dt.datetime.fromisoformat(f"2026-01-01 {text}")


def test_two_events_one_minute_window(spark):
    df = with_event_time(
        spark.createDataFrame(
            [("2026-01-01 10:00:00", 1, 10.0), ("2026-01-01 10:00:30", 1, 20.0), ("not a time", 1, 99.0)],
            "timestamp string, user_id bigint, value double",
        )
    )
    one = flat_windows(window_metrics(df, "1 minute")).collect()
    assert [(r.window_start, r.window_end, r.user_id, r.avg_value, r.event_count) for r in one] == [
        (t("10:00:00"), t("10:01:00"), 1, 15.0, 2)
    ]
    halves = flat_windows(window_metrics(df, "30 seconds")).orderBy("window_start").collect()
    assert [(r.avg_value, r.event_count) for r in halves] == [(10.0, 1), (20.0, 1)]


def test_nulls_nan_and_null_key(spark):
    rows = [
        (t("10:00:01"), 1, None),
        (t("10:00:02"), 1, 4.0),
        (t("10:00:03"), 2, math.nan),
        (t("10:00:04"), 2, 1.0),
        (t("10:00:05"), None, 3.0),
        (t("10:00:06"), 3, None),
        (None, 1, 100.0),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, user_id int, value double")
    got = {r.user_id: r for r in window_metrics(df, "1 minute", with_sums=True).collect()}
    assert got[1].avg_value == 4.0 and got[1].event_count == 2
    assert math.isnan(got[2].avg_value) and got[2].event_count == 2
    assert got[2].value_sum == 1.0 and got[2].value_count == 1
    assert got[None].avg_value == 3.0
    assert got[3].avg_value is None and got[3].value_sum == 0.0 and got[3].value_count == 0
    assert sum(r.event_count for r in got.values()) == 6


def _silver_f5(spark):
    def w(minute):
        return (t(f"10:0{minute}:00"), t(f"10:0{minute + 1}:00"))

    rows = [
        (w(0), 1, 15.0, 2),
        (w(1), 1, 60.0, 1),
        (w(0), 2, 37.5, 4),
        (w(0), 3, None, 1),
        (w(0), None, 5.0, 1),
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_rollup_is_a_mean_of_means_and_report_ranks(spark):
    gold = user_rollup(_silver_f5(spark))
    got = {r.user_id: (r.total_revenue, r.total_events) for r in gold.collect()}
    assert got == {1: (37.5, 3), 2: (37.5, 4), 3: (None, 1), None: (5.0, 1)}
    ranked = [(r.position, r.user_id, r.total_revenue) for r in ranking(gold).orderBy("position").collect()]
    assert ranked == [(1, 1, 37.5), (2, 2, 37.5), (3, None, 5.0), (4, 3, None)]
    totals = kpi_totals(gold).collect()
    assert [(r.total_revenue, r.revenue_text, r.total_events) for r in totals] == [(80.0, "$80.00", 9)]


def test_totals_skip_nan_and_empty_gold_gives_no_row(spark):
    gold = spark.createDataFrame(
        [(1, 2.675, 1), (2, math.nan, 2), (None, None, 3), (3, 1234567.0, 4)], GOLD_SCHEMA
    )
    row = kpi_totals(gold).collect()[0]
    assert row.total_events == 10
    assert row.revenue_text == f"${2.675 + 1234567.0:.2f}"
    assert kpi_totals(spark.createDataFrame([], GOLD_SCHEMA)).count() == 0
    only_nan = spark.createDataFrame([(1, math.nan, 1)], GOLD_SCHEMA)
    assert kpi_totals(only_nan).collect()[0].revenue_text == "$0.00"
    assert kpi_totals(spark.createDataFrame([(1, 2.675, 1)], GOLD_SCHEMA)).collect()[0].revenue_text == "$2.67"


def test_ranking_puts_nan_with_null_and_keeps_copies(spark):
    gold = spark.createDataFrame(
        [(5, math.nan, 1), (4, None, 1), (None, None, 1), (1, 9.0, 1), (1, 9.0, 1), (0, 9.0, 1)], GOLD_SCHEMA
    )
    ranked = ranking(gold).orderBy("position").collect()
    assert [r.user_id for r in ranked] == [0, 1, 1, 4, 5, None]
    assert [r.position for r in ranked] == [1, 2, 3, 4, 5, 6]
    assert math.isnan(ranked[4].total_revenue)
    top = top_users(gold, 2).orderBy("position").collect()
    assert [(r.position, r.user_id) for r in top] == [(1, 0), (2, 1)]


def test_true_revenue_does_not_depend_on_window_size(spark, data_dir):
    from eventide.sources.events import typed_events

    events = typed_events(spark.read.parquet(f"{data_dir}/odd/events.parquet")).where("timestamp IS NOT NULL")
    direct = {r.user_id: r for r in user_revenue(events).collect()}
    for size in ["1 minute", "1 day"]:
        gold = user_rollup_with_revenue(window_metrics(events, size, with_sums=True))
        for r in gold.collect():
            assert math.isclose(r.revenue, direct[r.user_id].revenue, rel_tol=1e-9, abs_tol=1e-9)
            assert r.priced_events == direct[r.user_id].priced_events
            assert r.total_events == direct[r.user_id].events
