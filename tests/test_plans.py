"""Physical plans: pruned scans, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import os

import pytest

from branchlens.plans import analysis as A
from branchlens.plans import dashboard as D
from branchlens.plans import metrics as M
from branchlens.plans import reports as R
from branchlens.sources import BankTables
from conftest import data_root

ALL = {**R.REPORTS, **D.DATASETS, "branch_scorecard": M.branch_scorecard, "attribution_disagreement": A.attribution_disagreement}
# Metrics and analyses over the fact tables, checked with the reports.
FACT_QUERIES = {
    **ALL,
    "branch_fraud_rate": M.branch_fraud_rate,
    "branch_satisfaction": M.branch_satisfaction,
    "monthly_transaction_volume": M.monthly_transaction_volume,
    "customer_most_used_branch": M.customer_most_used_branch,
    "loan_repayment_mix": M.loan_repayment_mix,
    "monthly_repayment_mix": M.monthly_repayment_mix,
    "approx_customers_per_branch": A.approx_customers_per_branch,
    "approx_loan_officer_percentile": A.approx_loan_officer_percentile,
    "first_crossing_by_time": A.first_crossing_by_time,
    "gap_filled_opening_decline": A.gap_filled_opening_decline,
    "below_average_satisfaction_truncated": A.below_average_satisfaction_truncated,
    "tenure_default_quadrants": A.tenure_default_quadrants,
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return BankTables.parquet(spark, os.path.join(data_root(), "sf0.001"))


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_no_python_and_no_cartesian_product(tables, name):
    text = plan(FACT_QUERIES[name](tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_transaction_scan_reads_only_needed_columns(tables):
    text = plan(M.monthly_transaction_volume(tables))
    scan = [line for line in text.splitlines() if "account_transactions" in line and "ReadSchema" in line]
    assert scan and "narration" not in scan[0] and "posted_at" not in scan[0]


def test_slicer_filter_reaches_the_scan(tables):
    text = plan(D.dash_account_kpis_sliced(tables))
    assert "PushedFilters: [In(branch_id" in text or "PushedFilters: [IsNotNull(branch_id), In(branch_id" in text


@pytest.mark.parametrize("query", [M.loan_repayment_mix, M.monthly_repayment_mix], ids=lambda q: q.__name__)
def test_payments_are_pruned_and_partially_aggregated(tables, query):
    text = plan(query(tables))
    scan = [line for line in text.splitlines() if "loan_payments" in line and "ReadSchema" in line]
    assert scan and "method" not in scan[0] and "payment_id" not in scan[0]
    lines = text.splitlines()
    to_branches = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(branch_id" in line]
    assert to_branches and all("HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1] for i in to_branches)


def test_overall_mix_shrinks_payments_to_loans_before_the_shuffle(tables):
    lines = plan(M.loan_repayment_mix(tables)).splitlines()
    to_loans = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(loan_id" in line]
    assert to_loans and "partial_count" in lines[to_loans[0] + 1]


FACT_TABLES = ("card_transactions", "account_transactions", "loan_payments", "support_tickets")
BOUNDING_NODES = ("Aggregate", "LocalLimit", "TakeOrderedAndProject")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _raw_fact_below(node) -> bool:
    """True when some path from ``node`` reaches a fact-table scan without an aggregate or limit on the way."""
    name = node.nodeName()
    if any(b in name for b in BOUNDING_NODES):
        return False
    if name.startswith("Scan"):
        return any(f"/{t}.parquet" in node.toString() for t in FACT_TABLES)
    return any(_raw_fact_below(c) for c in _children(node))


def _single_partition_exchanges(node):
    found = []
    if node.nodeName() == "Exchange" and "SinglePartition" in node.outputPartitioning().toString():
        found.append(node)
    for c in _children(node):
        found.extend(_single_partition_exchanges(c))
    return found


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_no_single_partition_over_raw_facts(tables, name):
    root = FACT_QUERIES[name](tables)._jdf.queryExecution().executedPlan()
    physical = root.initialPlan() if root.nodeName() == "AdaptiveSparkPlan" else root
    exchanges = _single_partition_exchanges(physical)
    assert not [e for e in exchanges if _raw_fact_below(e)], name


def test_single_partition_check_sees_a_raw_window_and_allows_an_aggregated_one(tables):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = tables.card_transactions.withColumn("_m", F.avg("amount").over(Window.partitionBy()))
    root = raw._jdf.queryExecution().executedPlan().initialPlan()
    assert any(_raw_fact_below(e) for e in _single_partition_exchanges(root))
    root = ALL["composite_branch_score"](tables)._jdf.queryExecution().executedPlan().initialPlan()
    exchanges = _single_partition_exchanges(root)
    assert exchanges and not any(_raw_fact_below(e) for e in exchanges)


@pytest.fixture()
def large(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_transactions_move_once_before_they_are_grouped(tables, large):
    lines = plan(M.monthly_transaction_volume(tables)).splitlines()
    assert sum("Exchange hashpartitioning(account_id" in line for line in lines) == 2  # transactions and accounts
    grouped = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(branch_id" in line]
    assert len(grouped) == 1 and "partial_sum" in lines[grouped[0] + 1]


@pytest.mark.parametrize("table", ["card_transactions", "account_transactions"])
def test_validation_spreads_raw_rows_over_all_columns(tables, large, table):
    from branchlens.plans import quality as Q

    lines = plan(Q.distinct_rows_with_flags(tables, table)).splitlines()
    raw = [i for i, line in enumerate(lines) if "partial_count" in line]
    assert raw and all(lines[i - 1].count("#") >= len(tables.table(table).columns) for i in raw)
