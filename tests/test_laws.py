"""Laws of the metrics, checked on random inputs against plain Python."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.rollup import user_rollup
from eventide.operators.windows import window_metrics

BASE = dt.datetime(2026, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=-600, max_value=7200)),
        st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
        st.one_of(st.none(), st.just(math.nan), st.floats(min_value=-100, max_value=100, allow_nan=False)),
    ),
    min_size=0,
    max_size=60,
)


def python_silver(rows, size_s):
    groups = defaultdict(list)
    for sec, user, value in rows:
        if sec is None:
            continue
        start = (sec // size_s) * size_s
        groups[(start, user)].append(value)
    out = {}
    for key, values in groups.items():
        usable = [v for v in values if v is not None]
        if any(math.isnan(v) for v in usable):
            mean = math.nan
        else:
            mean = sum(usable) / len(usable) if usable else None
        out[key] = (mean, len(values))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, size=st.sampled_from([30, 60, 300]), parts=st.integers(min_value=1, max_value=5))
def test_window_metrics_match_python_whatever_the_partitioning(spark, rows, size, parts):
    data = [(BASE + dt.timedelta(seconds=s) if s is not None else None, u, v) for s, u, v in rows]
    df = spark.createDataFrame(data, "timestamp timestamp, user_id int, value double").repartition(parts)
    got = {
        (int((r.window.start - BASE).total_seconds()), r.user_id): (r.avg_value, r.event_count)
        for r in window_metrics(df, f"{size} seconds").collect()
    }
    expected = python_silver(rows, size)
    assert set(got) == set(expected)
    for key, (mean, count) in expected.items():
        assert got[key][1] == count
        assert _same(got[key][0], mean)
    gold = user_rollup(window_metrics(df, f"{size} seconds"))
    total = gold.agg(F.sum("total_events")).first()[0] or 0
    assert total == sum(1 for s, _, _ in rows if s is not None)
