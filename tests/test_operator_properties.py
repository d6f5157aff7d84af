"""Property tests: operators agree with brute force on random small frames, NULLs included."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchlens import operators as O

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(-5, 20)),
        st.integers(0, 10**6),
    ),
    min_size=1,
    max_size=25,
    unique_by=lambda r: r[3],
)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _null_first(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(rows=ROWS)
def test_first_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, d int, v int, id long")
    best = {}
    for g, d, v, i in rows:
        key = (_null_first(d), i)
        if g not in best or key < best[g][0]:
            best[g] = (key, (d, i, v))
    out = O.first_per_group(df, ["g"], ["d", "id"], ["v"])
    assert {r.g: (r.d, r.id, r.v) for r in out.collect()} == {g: row for g, (_, row) in best.items()}


MONTHS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 2)), st.integers(2024, 2025), st.integers(1, 12), st.integers(0, 50)),
    min_size=1,
    max_size=15,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@SETTINGS
@given(rows=MONTHS)
def test_gap_filled_change_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, y int, m int, v int")
    by_group = defaultdict(dict)
    for g, y, m, v in rows:
        by_group[g][y * 12 + m - 1] = v
    expected = {}
    for g, months in by_group.items():
        prev = None
        for k in range(min(months), max(months) + 1):
            v = months.get(k, 0)
            expected[(g, k // 12, k % 12 + 1)] = (v, None if prev is None else v - prev)
            prev = v
    out = O.period_change(df, ["g"], "y", "m", "v", fill_gaps=True)
    assert {(r.g, r.y, r.m): (r.v, r.change) for r in out.collect()} == expected
