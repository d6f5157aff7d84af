"""Results repeat exactly, to the last bit of every double, however the input is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.plans import analysis as A
from branchlens.plans import dashboard as D
from branchlens.plans import metrics as M
from branchlens.plans import reports as R
from branchlens.sources import BankTables
from conftest import data_root

QUERIES = {
    "composite_branch_score": R.composite_branch_score,
    "staffing_status": R.staffing_status,
    "tenure_default_signal": R.tenure_default_signal,
    "below_average_satisfaction": R.below_average_satisfaction,
    "loan_officer_shortfall": R.loan_officer_shortfall,
    "branch_scorecard": M.branch_scorecard,
    "loan_repayment_mix": M.loan_repayment_mix,
    "dash_tenure_vs_default": D.dash_tenure_vs_default,
    "dash_account_distribution": D.dash_account_distribution,
    "tenure_default_quadrants": A.tenure_default_quadrants,
    "same_city_default_gap": R.same_city_default_gap,
    "peak_transaction_month": R.peak_transaction_month,
    "loan_milestone_date": R.loan_milestone_date,
    "steepest_opening_decline": R.steepest_opening_decline,
    "payroll_share_by_role": R.payroll_share_by_role,
    "customer_most_used_branch": M.customer_most_used_branch,
    "customer_primary_account": M.customer_primary_account,
    "monthly_repayment_mix": M.monthly_repayment_mix,
    "dash_risk_indicators": D.dash_risk_indicators,
    "dash_workload_ranking": D.dash_workload_ranking,
}


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def both(spark):
    t = BankTables.parquet(spark, os.path.join(data_root(), "sf0.01"))
    spread = BankTables.of(
        spark, **{n: t.table(n).repartition(13, F.rand(seed=7)) for n in schemas.TABLE_NAMES}
    )
    return t, spread


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_after_repartitioning(both, name):
    t, spread = both
    base = sorted((tuple(r) for r in QUERIES[name](t).collect()), key=_key)
    again = sorted((tuple(r) for r in QUERIES[name](spread).collect()), key=_key)
    assert base, name
    assert base == again, name
