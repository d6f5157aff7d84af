"""General operators on small frames, checked against brute-force answers and invariants."""

from __future__ import annotations

import itertools
import math
import statistics

import pytest
from pyspark.sql import functions as F

from branchlens import operators as O


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("north", "a", 10), ("north", "a", 5), ("north", "b", 15), ("north", "c", None),
        ("south", "a", 7), ("south", "b", 7), (None, "a", 3), (None, None, 4),
    ]
    return spark.createDataFrame(rows, "region string, item string, qty long")


def nsorted(pairs):
    return sorted(pairs, key=lambda p: tuple((v is not None, v) for v in p))


def test_best_per_group_with_and_without_ties(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), ("x", 3, 1), (None, 4, 2)], "g string, id long, v long")
    ties = nsorted((r.g, r.id) for r in O.best_per_group(df, ["g"], [F.col("v").desc()], ties=True).collect())
    assert ties == [(None, 4), ("x", 1), ("x", 2)]
    one = nsorted((r.g, r.id) for r in O.best_per_group(df, ["g"], [F.col("v").desc(), F.col("id").desc()]).collect())
    assert one == [(None, 4), ("x", 2)]


def test_first_per_group_puts_nulls_first_and_survives_a_hot_group(spark):
    hot = spark.range(20000).select(F.lit(1).alias("g"), F.col("id"), F.lit(None).cast("date").alias("d"))
    hot = hot.withColumn("d", F.when(F.col("id") % 3 == 0, F.date_add(F.lit("2020-01-01"), F.col("id").cast("int") % 50)))
    cold = spark.createDataFrame([(2, 7, None), (2, 5, None)], "g int, id long, d date")
    df = hot.select(F.col("g").cast("int"), "id", "d").unionByName(cold)
    got = {r.g: (r.d, r.id) for r in O.first_per_group(df, ["g"], ["d", "id"], []).collect()}
    assert got == {1: (None, 1), 2: (None, 5)}


def test_dominant_value_counts_then_breaks_ties(spark):
    df = spark.createDataFrame([(1, "p"), (1, "q"), (1, "q"), (2, "p"), (2, "q")], "e long, v string")
    got = sorted((r.e, r.v, r.n) for r in O.dominant_value(df, "e", "v", [F.col("v").asc()]).collect())
    assert got == [(1, "q", 2), (2, "p", 1)]


def test_peer_pairs_are_n_choose_2(spark):
    rows = [(i, "c1" if i < 5 else ("c2" if i < 8 else None), float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, city string, v double")
    pairs = O.peer_pair_gaps(df, "city", "id", "v")
    assert pairs.count() == math.comb(5, 2) + math.comb(3, 2)
    brute = {(a, b) for a, b in itertools.combinations(range(10), 2) if rows[a][1] is not None and rows[a][1] == rows[b][1]}
    assert {(r.id_1, r.id_2) for r in pairs.collect()} == brute
    assert all(r.gap == abs(r.v_1 - r.v_2) for r in pairs.collect())


@pytest.mark.parametrize("bounded", [False, True])
def test_z_scores_have_mean_zero_and_unit_sd(spark, bounded):
    values = [3.0, 9.0, 4.5, 1.0, 12.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double")
    z = [r.z for r in O.z_score(df, "v", "z", bounded=bounded).collect()]
    assert math.isclose(statistics.mean(z), 0.0, abs_tol=1e-12)
    assert math.isclose(statistics.stdev(z), 1.0)
    single = O.z_score(df.limit(1), "v", "z", bounded=bounded).first()
    assert single.z is None


@pytest.mark.parametrize("bounded", [False, True])
def test_bands_quadrants_and_percentiles(spark, bounded):
    df = spark.createDataFrame([(i, float(v), float(w)) for i, (v, w) in enumerate([(1, 4), (2, 3), (3, 2), (10, 1)])], "k long, v double, w double")
    bands = {r.k: r.band for r in O.sigma_band(df, "v", 1.0, bounded=bounded).collect()}
    m, sd = statistics.mean([1, 2, 3, 10]), statistics.stdev([1, 2, 3, 10])
    assert bands == {k: ("above" if v > m + sd else "below" if v < m - sd else "within") for k, v in enumerate([1, 2, 3, 10])}
    quads = {r.k: r.quadrant for r in O.mean_quadrant(df, "v", "w", bounded=bounded).collect()}
    assert quads[3] == "high_v_low_w" and quads[0] == "low_v_high_w"
    below = {r.k: r.percentile for r in O.below_percentile(df, "v", 0.5, bounded=bounded).collect()}
    assert below == {0: 2.5, 1: 2.5}


def test_top_and_bottom_modes_agree_and_repeat_small_frames(spark):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate([5, 1, 9, None, 3])], "k long, v double")
    plain = sorted((r.k, r.v) for r in O.top_and_bottom(df, "v", 3, [F.col("k").asc()]).collect())
    windowed = sorted((r.k, r.v) for r in O.top_and_bottom(df, "v", 3, [F.col("k").asc()], bounded=True).collect())
    assert plain == windowed
    assert len(plain) == 6 and all(v is not None for _, v in plain)


def test_period_change_observed_and_filled(spark):
    df = spark.createDataFrame([(1, 2021, 1, 5), (1, 2021, 2, 4), (1, 2021, 4, 1), (1, None, None, 2)], "g long, y int, m int, n long")
    observed = {(r.y, r.m): r.change for r in O.period_change(df, ["g"], "y", "m", "n").collect()}
    assert observed == {(None, None): None, (2021, 1): 3, (2021, 2): -1, (2021, 4): -3}
    filled = {(r.y, r.m): r.change for r in O.period_change(df, ["g"], "y", "m", "n", fill_gaps=True).collect()}
    assert filled == {(2021, 1): None, (2021, 2): -1, (2021, 3): -4, (2021, 4): 1}


def test_global_stats_as_values(spark):
    df = spark.range(1, 101)
    st = O.global_stats(df, s=F.sum("id"), n=F.count("id"))
    row = df.select(st["s"].alias("s"), st["n"].alias("n")).first()
    assert (row.s, row.n) == (5050, 100)
    assert O.below_global_mean(df, "id", st["s"] / st["n"]).count() == 50
