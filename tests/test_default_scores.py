"""Default probabilities of loans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from branchlens.plans.default_scores import loan_default_scores
from branchlens.sources import BankTables, Warehouse
from cases import bundle, day, money
from conftest import data_root


def loan(i, status, **more):
    return {"loan_id": i, "branch_id": i % 3, "status": status, **more}


def scores(spark, folder, loans, **tables):
    return {r.loan_id: r for r in loan_default_scores(bundle(spark, loans=loans, **tables), Warehouse(spark, folder)).collect()}


@pytest.mark.parametrize("status,expected", [("written off ", 1.0), ("CLOSED", 0.0), ("Active", None)])
def test_one_outcome_or_none(spark, scratch_dir, status, expected):
    found = scores(spark, scratch_dir, [loan(1, status), loan(2, "Active"), loan(3, None)])
    assert [found[i].default_probability for i in (1, 2, 3)] == [expected] * 3
    report = Warehouse(spark, scratch_dir).read("loan_default_model").first()
    assert report.settled_loans == (expected is not None) and report.held_out_auc is None


def test_every_loan_is_scored_within_the_bounds(spark, scratch_dir):
    tables = BankTables.parquet(spark, os.path.join(data_root(), "sf0.01"))
    scored = loan_default_scores(tables, Warehouse(spark, scratch_dir)).cache()
    assert scored.count() == tables.loans.count()
    assert scored.where("default_probability is null or default_probability not between 0 and 1").count() == 0
    settled = {r.outcome: (r.n, r.p) for r in scored.groupBy("outcome").agg(F.count("*").alias("n"), F.avg("default_probability").alias("p")).collect()}
    (closed, low), (bad, high) = settled[0], settled[1]
    assert high > low and abs((low * closed + high * bad) - bad) / (closed + bad) < 0.01
    report = Warehouse(spark, scratch_dir).read("loan_default_model").first()
    assert report.settled_loans == closed + bad and 0 < report.held_out_loans < report.settled_loans and 0 <= report.held_out_auc <= 1


def test_a_clear_pattern_is_learned_from_facts_of_the_start(spark, scratch_dir):
    loans = [
        loan(i, "Defaulted" if i % 2 else "Closed", interest_rate=12.0 if i % 2 else 6.0, customer_id=i, start_date=day("2020-01-01"), loan_amount=money(1000))
        for i in range(200)
    ] + [loan(900, "Active", interest_rate=12.0), loan(901, "Active", interest_rate=6.0), loan(902, "Active", interest_rate=float("nan"))]
    found = scores(spark, scratch_dir, loans, customers=[{"customer_id": 7, "gender": None, "date_of_birth": day("1990-01-01")}])
    assert found[900].default_probability > 0.9 and found[901].default_probability < 0.1 and found[902].default_probability is not None
    assert Warehouse(spark, scratch_dir).read("loan_default_model").first().held_out_auc > 0.99
