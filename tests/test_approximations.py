"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from branchlens.plans import analysis as A
from branchlens.plans import metrics as M
from branchlens.sources import BankTables
from conftest import data_dirs


@pytest.mark.parametrize("data_dir", data_dirs(), ids=os.path.basename)
def test_approx_customers_within_five_percent(spark, data_dir):
    t = BankTables.parquet(spark, data_dir)
    exact = {
        r["branch_id"]: (r["n"], r["d"])
        for r in t.accounts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("d")).collect()
    }
    got = {r["branch_id"]: r for r in A.approx_customers_per_branch(t).collect()}
    assert set(got) == set(exact)
    for branch, (rows, distinct) in exact.items():
        assert got[branch]["account_count"] == rows
        assert abs(got[branch]["approx_customers"] - distinct) <= max(0.05 * distinct, 2), branch


@pytest.mark.parametrize("data_dir", data_dirs(), ids=os.path.basename)
def test_approx_percentile_rank_bounds(spark, data_dir):
    t = BankTables.parquet(spark, data_dir)
    ratios = [
        r["officers_per_100_loans"]
        for r in M.loan_officer_coverage(t).where(F.col("officers_per_100_loans").isNotNull()).collect()
    ]
    out = A.approx_loan_officer_percentile(t).collect()
    if not ratios:
        assert out == []
        return
    p25s = {r["p25"] for r in out}
    assert len(p25s) <= 1
    coverage = {r["branch_id"]: r["officers_per_100_loans"] for r in M.loan_officer_coverage(t).collect()}
    if out:
        (p25,) = p25s
        assert p25 in ratios
        at_or_below = sum(1 for x in ratios if x <= p25)
        assert 0.23 * len(ratios) - 1 <= at_or_below <= 0.27 * len(ratios) + 1
        expected = {b for b, x in coverage.items() if x is not None and x < p25}
        assert {r["branch_id"] for r in out} == expected
        assert all(r["officers_per_100_loans"] == coverage[r["branch_id"]] for r in out)
