"""Operators that avoid single-task windows, checked against brute force."""

import math
import random

from pyspark.sql import functions as F

from eventide.operators.lateness import prior_max
from eventide.operators.ordering import with_position
from eventide.operators.quantiles import nearest_rank


def test_positions_follow_the_sort_across_partitions(spark):
    random.seed(7)
    rows = [(random.choice([None, 1.0, 2.0, 2.0, math.nan, 3.5]), random.randint(0, 40)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "r double, k int").repartition(7)
    order = [F.nanvl("r", F.lit(None).cast("double")).desc_nulls_last(), F.col("k").asc_nulls_last()]
    got = with_position(df, order).orderBy("position").collect()
    assert [g.position for g in got] == list(range(1, len(rows) + 1))

    def key(row):
        r, k = row
        r = None if r is not None and math.isnan(r) else r
        return (r is None, -(r or 0), k)

    expected = sorted(rows, key=key)
    assert [key((g.r, g.k)) for g in got] == [key(e) for e in expected]


def test_nearest_rank_matches_sorting(spark):
    random.seed(3)
    rows = [(g, random.randint(-(10**9), 10**10)) for g in range(3) for _ in range(random.randint(1, 700))]
    rows += [(9, 5)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.p50, r.p99) for r in nearest_rank(df, ["g"], "v", {"p50": 50, "p99": 99}, fine_bits=12).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for gg, v in rows if gg == g)
        n = len(values)
        expected = tuple(values[math.ceil(p * n / 100) - 1] for p in (50, 99))
        assert got[g] == expected


def test_prior_max_matches_a_sequential_scan(spark):
    random.seed(11)
    rows = [(i // 3, i % 3, random.randint(0, 10**6)) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b int, v long").repartition(5)
    got = {(r.a, r.b): r.m for r in prior_max(df, ["a", "b"], "v", "m").collect()}
    best = None
    for a, b, v in sorted(rows):
        assert got[(a, b)] == best
        best = v if best is None else max(best, v)


def test_positions_split_a_huge_group_of_ties(spark):
    df = spark.createDataFrame([(1.0, 5)] * 4000 + [(2.0, 1)] * 10, "r double, k int").repartition(4)
    ranked = with_position(df, [F.col("r").desc(), F.col("k")])
    got = ranked.orderBy("position").collect()
    assert [g.position for g in got] == list(range(1, 4011))
    assert all(g.r == 2.0 for g in got[:10]) and all(g.r == 1.0 for g in got[10:])
    sizes = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 4000


def test_prior_max_spreads_a_huge_group_of_copies(spark):
    rows = [(5, 0, 100)] * 3000 + [(i, 1, i) for i in range(300)]
    df = spark.createDataFrame(rows, "a long, b int, v long").repartition(3)
    got = prior_max(df, ["a", "b"], "v", "m")
    for r in got.where("a = 5 AND b = 0").collect():
        assert r.m is not None and r.m >= 4
    assert got.where("a = 0 AND b = 1").first().m is None
