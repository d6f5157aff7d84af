"""The general operators on the order and line-item tables, checked against brute force in plain Python."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from branchlens import operators as O
from conftest import data_root


@pytest.fixture(scope="module")
def orders(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "orders.parquet"))


@pytest.fixture(scope="module")
def lineitem(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "lineitem.parquet"))


def test_best_per_group_is_each_customers_largest_order(orders):
    rows = orders.select("o_custkey", "o_orderkey", "o_totalprice").collect()
    best = {}
    for r in rows:
        cur = best.get(r.o_custkey)
        if cur is None or (-r.o_totalprice, r.o_orderkey) < (-cur.o_totalprice, cur.o_orderkey):
            best[r.o_custkey] = r
    out = O.best_per_group(orders, ["o_custkey"], [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()])
    assert {r.o_custkey: r.o_orderkey for r in out.collect()} == {k: v.o_orderkey for k, v in best.items()}


def test_peer_pairs_of_one_customers_orders(orders):
    by_customer = defaultdict(list)
    for r in orders.select("o_custkey", "o_orderkey", "o_totalprice").collect():
        by_customer[r.o_custkey].append((r.o_orderkey, r.o_totalprice))
    expected = {}
    for group in by_customer.values():
        for (a, x), (b, y) in itertools.combinations(sorted(group), 2):
            expected[(a, b)] = abs(x - y)
    out = O.peer_pair_gaps(orders, "o_custkey", "o_orderkey", "o_totalprice")
    got = {(r.o_orderkey_1, r.o_orderkey_2): r.gap for r in out.collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12, abs_tol=1e-9) for k in expected)


def test_dominant_return_flag_per_supplier(lineitem):
    counts = defaultdict(Counter)
    for r in lineitem.select("l_suppkey", "l_returnflag").collect():
        counts[r.l_suppkey][r.l_returnflag] += 1
    expected = {s: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for s, c in counts.items()}
    out = O.dominant_value(lineitem, "l_suppkey", "l_returnflag", tiebreak=[F.col("l_returnflag").asc()])
    assert {r.l_suppkey: r.l_returnflag for r in out.collect()} == expected
