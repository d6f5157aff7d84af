"""Datasets behind the three dashboard pages (overview, workforce, risk).

Each function returns the table one visual reads.  Company-wide figures
(shares, means, ranks) are computed before any branch slicing, and the
slicer (:func:`dash_branch_slice`) filters finished datasets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import exact_mean, is_active_status, label, percent
from branchlens.operators import attach_stats
from branchlens.plans import metrics as M
from branchlens.plans import reports as R
from branchlens.sources import BankTables

DEFAULT_SLICE = tuple(range(1, 21))


def account_kpis(accounts: DataFrame) -> DataFrame:
    """One row of headline figures over ``accounts`` (counts 0 and sums NULL when empty)."""
    return accounts.agg(
        F.count("account_id").alias("account_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("branch_id").alias("branch_count"),
        F.sum("balance").cast(M.TOTAL).alias("total_balance"),
        exact_mean("balance").alias("avg_balance"),
    )


def dash_account_kpis(t: BankTables) -> DataFrame:
    """Accounts, distinct customers and branches, total and mean balance of the whole bank."""
    return account_kpis(t.accounts)


def dash_account_kpis_sliced(t: BankTables, selected: Iterable[int] = DEFAULT_SLICE) -> DataFrame:
    """The headline figures over the accounts of the selected branches only.

    The selection is a short literal list, pushed down to the Parquet scan.
    """
    chosen = [int(b) for b in selected]
    return account_kpis(t.accounts.where(F.col("branch_id").isin(chosen)))


def dash_account_distribution(t: BankTables) -> DataFrame:
    """Each account branch's percent of all accounts and of the total balance."""
    per_branch = t.accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("balance").alias("_balance")
    )
    totals = attach_stats(per_branch, True, _rows=F.sum("account_count"), _total=F.sum("_balance"))
    return totals.select(
        "branch_id",
        "account_count",
        percent("account_count", "_rows").alias("account_share_pct"),
        percent("_balance", "_total").alias("balance_share_pct"),
    )


def dash_employees_by_branch(t: BankTables) -> DataFrame:
    """Headcount of each employee branch and its percent of all employees."""
    per_branch = t.employees.groupBy("branch_id").agg(F.count(F.lit(1)).alias("employee_count"))
    totals = attach_stats(per_branch, True, _n=F.sum("employee_count"))
    return totals.select("branch_id", "employee_count", percent("employee_count", "_n").alias("employee_share_pct"))


def dash_accounts_per_branch(t: BankTables) -> DataFrame:
    """Every known branch with its state, city and account count (0 when it has none)."""
    counts = t.accounts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("account_count"))
    return (
        t.branches.select("branch_id", "state", "city")
        .join(counts, "branch_id", "left")
        .select("branch_id", "state", "city", F.coalesce("account_count", F.lit(0).cast("long")).alias("account_count"))
    )


def dash_branch_slice(df: DataFrame, selected: Iterable[int] = DEFAULT_SLICE) -> DataFrame:
    """Rows of a branch-keyed dataset whose ``branch_id`` is among ``selected``."""
    chosen = [int(b) for b in selected]
    return df.where(F.col("branch_id").isin(chosen)) if chosen else df.where(F.lit(False))


def dash_staffing_ratios(t: BankTables) -> DataFrame:
    """Employees per 100 accounts of known branches with staff and accounts."""
    ape = M.accounts_per_employee(t)
    return ape.select(
        "branch_id", "employee_count", "account_count",
        percent("employee_count", "account_count").alias("employees_per_100_accounts"),
    )


def dash_workload_ranking(t: BankTables) -> DataFrame:
    """Accounts per employee, the distance from the plain mean, and the rank (1 = busiest).

    The rank is a window over one row per branch; the branch network does not
    grow with the data, so the single ordered partition stays small.
    """
    ape = attach_stats(M.accounts_per_employee(t), True, _mean=F.avg("accounts_per_employee"))
    rank = F.rank().over(Window.orderBy(F.col("accounts_per_employee").desc_nulls_last()))
    return ape.select(
        "branch_id",
        "accounts_per_employee",
        (F.col("accounts_per_employee") - F.col("_mean")).alias("gap_to_mean"),
        rank.alias("workload_rank"),
    )


def dash_tenure_vs_default(t: BankTables, as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    """Tenure and rounded default rate per branch with their Pearson correlation on every row.

    The correlation is NULL with fewer than two complete points or no variance.
    """
    points = R.tenure_default_signal(t, as_of).select("branch_id", "tenure_years", "default_rate")
    both = F.col("tenure_years").isNotNull() & F.col("default_rate").isNotNull()
    x, y = F.when(both, F.col("tenure_years")), F.when(both, F.col("default_rate"))
    st = attach_stats(points, True, _cov=F.covar_samp(x, y), _sx=F.stddev_samp(x), _sy=F.stddev_samp(y))
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return st.select("branch_id", "tenure_years", "default_rate", corr.alias("correlation"))


def dash_role_distribution(t: BankTables) -> DataFrame:
    """Headcount, percent of staff and mean salary per role, roles matched ignoring case and trailing blanks."""
    per_role = t.employees.groupBy(label("role").alias("_role")).agg(
        F.min(F.rtrim("role")).alias("role"),
        F.count(F.lit(1)).alias("employee_count"),
        exact_mean("salary").alias("avg_salary"),
    )
    totals = attach_stats(per_role, True, _n=F.sum("employee_count"))
    return totals.select(
        "role", "employee_count", percent("employee_count", "_n").alias("employee_share_pct"), "avg_salary"
    )


def dash_staffing_summary(t: BankTables) -> DataFrame:
    """Number of branches in each staffing status that occurs."""
    return R.staffing_status(t).groupBy("status").agg(F.count(F.lit(1)).alias("branch_count"))


def dash_high_risk_branches(t: BankTables) -> DataFrame:
    """The top default-rate branches with their state and city."""
    top = R.top_default_rate_branches(t)
    return top.join(t.branches.select("branch_id", "state", "city"), "branch_id", "left").select(
        "branch_id", "state", "city", "loan_count", "default_rate"
    )


def dash_loan_portfolio(t: BankTables) -> DataFrame:
    """Loans, total originated and total of active loans per loan branch."""
    active_amount = F.when(is_active_status(), F.col("loan_amount"))
    return t.loans.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").cast(M.TOTAL).alias("loan_total"),
        F.coalesce(F.sum(active_amount), F.lit(0)).cast(M.TOTAL).alias("active_total"),
    )


def dash_milestone_branches(t: BankTables) -> DataFrame:
    """Whether, when and at what running total each known branch passed the lending milestone."""
    crossed = R.loan_milestone_date(t).withColumn("_hit", F.lit(True))
    return (
        t.branches.select("branch_id")
        .join(crossed, "branch_id", "left")
        .select(
            "branch_id",
            F.coalesce("_hit", F.lit(False)).alias("crossed"),
            "crossing_date",
            "cumulative_amount",
        )
    )


def dash_performance_ranking(t: BankTables) -> DataFrame:
    """Scored branches ranked by composite score, 1 = best, equal scores sharing a rank.

    One row per branch in one ordered window; bounded by the branch network.
    """
    scored = M.branch_scorecard(t).where(F.col("final_score").isNotNull()).select("branch_id", "final_score")
    return scored.withColumn("score_rank", F.rank().over(Window.orderBy(F.col("final_score").desc())))


def dash_risk_indicators(t: BankTables) -> DataFrame:
    """Default rate, fraud rate, satisfaction and composite score side by side for every known branch."""
    fraud = M.branch_fraud_rate(t).select("branch_id", "fraud_rate")
    satisfaction = M.branch_satisfaction(t).select("branch_id", "avg_satisfaction")
    out = t.branches.select("branch_id")
    for frame, col in (
        (M.branch_default_rate(t), "default_rate"),
        (fraud, "fraud_rate"),
        (satisfaction, "avg_satisfaction"),
        (M.branch_scorecard(t, satisfaction, fraud), "final_score"),
    ):
        # An equi-join never matches the NULL branch, and leaving the frames
        # unfiltered keeps them identical to the scorecard's inputs, so Spark
        # reuses one exchange for both instead of reading the feed twice.
        out = out.join(frame.select("branch_id", col), "branch_id", "left")
    return out


DATASETS = {
    "dash_account_kpis": dash_account_kpis,
    "dash_account_distribution": dash_account_distribution,
    "dash_employees_by_branch": dash_employees_by_branch,
    "dash_accounts_per_branch": dash_accounts_per_branch,
    "dash_staffing_ratios": dash_staffing_ratios,
    "dash_workload_ranking": dash_workload_ranking,
    "dash_tenure_vs_default": dash_tenure_vs_default,
    "dash_role_distribution": dash_role_distribution,
    "dash_staffing_summary": dash_staffing_summary,
    "dash_high_risk_branches": dash_high_risk_branches,
    "dash_loan_portfolio": dash_loan_portfolio,
    "dash_milestone_branches": dash_milestone_branches,
    "dash_performance_ranking": dash_performance_ranking,
    "dash_risk_indicators": dash_risk_indicators,
}
