"""The twelve branch reports.

Each report composes metrics from :mod:`branchlens.plans.metrics` with the
general operators.  Ties the business question leaves open are broken by a
stated rule (for example the lower branch id) so that results are
reproducible run to run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions import exact_mean, is_bad_status, label, percent, round2
from branchlens.operators import (
    attach_stats,
    below_global_mean,
    below_percentile,
    best_per_group,
    global_stats,
    peer_pair_gaps,
    period_change,
    share_of_parent,
    sigma_band,
    smallest_total_over,
    top_and_bottom,
    top_k,
)
from branchlens.plans import metrics as M
from branchlens.sources import BankTables

MILESTONE = 50_000_000


def top_branch_per_state(t: BankTables) -> DataFrame:
    """The branch or branches with the highest total balance in each state (ties all kept)."""
    ranked = best_per_group(
        M.branch_balance(t), ["state"], [F.col("total_balance").desc_nulls_last()], ties=True, rank_col="balance_rank"
    )
    return ranked.select("state", "branch_id", "total_balance", "balance_rank")


def default_rate_by_status(loans: DataFrame) -> DataFrame:
    """Per ``loans.branch_id``: loan ids, non-NULL statuses, bad loans and the rate
    ``bad / statuses * 100`` rounded to two places (divided first, then scaled)."""
    return (
        loans.groupBy("branch_id")
        .agg(
            F.count("loan_id").alias("loan_ids"),
            F.count("status").alias("loan_count"),
            F.count_if(is_bad_status()).alias("bad_loans"),
        )
        .withColumn("default_rate", round2(percent("bad_loans", "loan_count", multiply_first=False)))
    )


def top_default_rate_branches(t: BankTables, n: int = 5, min_loans: int = 101) -> DataFrame:
    """The ``n`` highest rounded default rates among groups with at least ``min_loans`` loan ids.

    Equal rates are cut by the lower branch id; a NULL rate ranks lowest.
    """
    eligible = default_rate_by_status(t.loans).where(F.col("loan_ids") >= min_loans)
    best = top_k(eligible, n, [F.col("default_rate").desc_nulls_last(), F.col("branch_id").asc_nulls_first()])
    return best.select("branch_id", "loan_count", "default_rate")


def payroll_share_by_role(t: BankTables) -> DataFrame:
    """Mean salary and percent of branch payroll per known branch and role (roles matched
    ignoring case and trailing blanks)."""
    staff = t.employees.join(t.branches.select("branch_id"), "branch_id", "left_semi").withColumn("_role", label("role"))
    shares = share_of_parent(
        staff,
        ["branch_id"],
        ["_role"],
        "salary",
        sum_col="role_salary_spend",
        parent_col="total_salary_spend",
        share_col="payroll_share_pct",
        extra_aggs=[F.min(F.rtrim("role")).alias("role"), exact_mean("salary").alias("avg_salary")],
    )
    return shares.select(
        "branch_id",
        "role",
        "avg_salary",
        F.col("role_salary_spend").cast(M.TOTAL),
        F.col("total_salary_spend").cast(M.TOTAL),
        "payroll_share_pct",
    )


def _satisfaction_by_most_used_branch(t: BankTables) -> DataFrame:
    most_used = M.customer_most_used_branch(t).select("customer_id", "branch_id")
    return (
        M._tickets_per_customer(t)
        .join(most_used, "customer_id", "inner")
        .groupBy("branch_id")
        .agg(F.sum("_score_sum").alias("_score_sum"), F.sum("_scored").alias("_scored"))
    )


def below_average_satisfaction(t: BankTables, integer_avg: bool = False) -> DataFrame:
    """Branches (by most-used branch of the ticket's customer) whose mean ticket score is
    strictly below the mean of all scored tickets.

    ``integer_avg=True`` truncates both means to integers, as integer averages
    do in SQL Server.
    """
    per_branch = _satisfaction_by_most_used_branch(t)
    # The company mean covers every ticket, also of customers without accounts, so it
    # is a second pass over the tickets' two columns.
    tickets = M._tickets_per_customer(t)
    if integer_avg:
        mean = F.when(F.col("_scored") > 0, F.expr("_score_sum div _scored")).cast("int")
        company = global_stats(tickets, m=F.expr("CASE WHEN sum(_scored) > 0 THEN sum(_score_sum) div sum(_scored) END"))["m"]
    else:
        mean = F.try_divide(F.col("_score_sum").cast("double"), F.col("_scored").cast("double"))
        company = global_stats(tickets, m=F.try_divide(F.sum("_score_sum").cast("double"), F.sum("_scored").cast("double")))["m"]
    return below_global_mean(per_branch.select("branch_id", mean.alias("avg_satisfaction")), "avg_satisfaction", company)


def staffing_status(t: BankTables, k: float = 1.0) -> DataFrame:
    """Label branches by accounts per employee against mean ± k standard deviations."""
    banded = sigma_band(
        M.accounts_per_employee(t),
        "accounts_per_employee",
        k,
        labels=("Understaffed", "Normal", "Overstaffed"),
        out="status",
        mean_col="mean_ratio",
        sd_col="stddev_ratio",
        bounded=True,
    )
    return banded.select("branch_id", "accounts_per_employee", "mean_ratio", "stddev_ratio", "status")


def loan_milestone_date(t: BankTables, threshold: int = MILESTONE) -> DataFrame:
    """Per known branch, the origination day whose running total is the smallest above ``threshold``."""
    crossing = smallest_total_over(
        M._known_branch_loans(t), ["branch_id"], "start_date", "loan_amount", threshold, out="cumulative_amount"
    )
    return crossing.select(
        "branch_id", F.col("cumulative_amount").cast(M.TOTAL), F.col("start_date").alias("crossing_date")
    )


def same_city_default_gap(t: BankTables) -> DataFrame:
    """Default rates (bad per 100 loans with an amount) of every pair of lending branches in one city.

    Cities match ignoring case and trailing blanks, across states.  The gap is
    taken from the unrounded rates and then rounded; the number of pairs is
    bounded by the branch network, which does not grow with the data.
    """
    rates = (
        M._known_branch_loans(t)
        .groupBy("branch_id")
        .agg(percent(F.count_if(is_bad_status()), F.count("loan_amount")).alias("rate"))
        .join(t.branches.select("branch_id", "city"), "branch_id", "inner")
    )
    pairs = peer_pair_gaps(rates, label("city"), "branch_id", "rate", keep=("city",))
    return pairs.select(
        "branch_id_1",
        "branch_id_2",
        F.col("city_1").alias("city"),
        round2("rate_1").alias("default_rate_1"),
        round2("rate_2").alias("default_rate_2"),
        round2("gap").alias("rate_gap"),
    )


def tenure_default_signal(t: BankTables, as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    """Label branches by staff tenure and rounded default rate against their means over the joined branches."""
    joined = attach_stats(_tenure_and_rate(t, as_of), True, _mt=F.avg("tenure_years"), _mr=F.avg("default_rate"))
    tenure, rate, mt, mr = F.col("tenure_years"), F.col("default_rate"), F.col("_mt"), F.col("_mr")
    signal = (
        F.when((tenure > mt) & (rate < mr), "Hypothesis Holds")
        .when((tenure < mt) & (rate >= mr), "Hypothesis Fails")
        .otherwise("Low tenure branch")
    )
    return joined.withColumn("signal", signal).select("branch_id", "employee_count", "tenure_years", "default_rate", "signal")


def _tenure_and_rate(t: BankTables, as_of: dt.date) -> DataFrame:
    rates = default_rate_by_status(t.loans).select("branch_id", "default_rate")
    return M.branch_tenure(t, as_of).join(rates, "branch_id", "inner")


def peak_transaction_month(t: BankTables) -> DataFrame:
    """Each branch's calendar month with the largest total amount (ties: the earliest month)."""
    best = best_per_group(
        M.monthly_transaction_volume(t),
        ["branch_id"],
        [F.col("amount").desc_nulls_last(), F.col("txn_month").asc_nulls_first()],
    )
    return best.select("branch_id", "txn_month", "amount")


def composite_branch_score(t: BankTables, n: int = 10) -> DataFrame:
    """The ``n`` best and ``n`` worst composite scores (ties cut by the lower branch id)."""
    scored = M.branch_scorecard(t)
    return top_and_bottom(scored, "final_score", n, [F.col("branch_id").asc()], bounded=True).select("branch_id", "final_score")


def loan_officer_shortfall(t: BankTables, p: float = 0.25) -> DataFrame:
    """Branches whose loan officers per 100 active loans are strictly below the exact ``p`` percentile."""
    below = below_percentile(M.loan_officer_coverage(t), "officers_per_100_loans", p, out="p25", bounded=True)
    return below.select("branch_id", "officers_per_100_loans", "p25")


def steepest_opening_decline(t: BankTables, fill_gaps: bool = False) -> DataFrame:
    """Each branch's lowest change in monthly openings from the previous month with openings.

    With ``fill_gaps=True`` months without openings count as zero and accounts
    with no opening date are left out.  Ties go to the earliest month.
    """
    changes = period_change(
        M.monthly_account_openings(t), ["branch_id"], "year", "month", "openings", out="steepest_decline", fill_gaps=fill_gaps
    ).where(F.col("steepest_decline").isNotNull())
    best = best_per_group(
        changes,
        ["branch_id"],
        [F.col("steepest_decline").asc(), F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()],
    )
    return best.select("branch_id", F.col("year").cast("int"), F.col("month").cast("int"), F.col("steepest_decline").cast("long"))


REPORTS = {
    "top_branch_per_state": top_branch_per_state,
    "top_default_rate_branches": top_default_rate_branches,
    "payroll_share_by_role": payroll_share_by_role,
    "below_average_satisfaction": below_average_satisfaction,
    "staffing_status": staffing_status,
    "loan_milestone_date": loan_milestone_date,
    "same_city_default_gap": same_city_default_gap,
    "tenure_default_signal": tenure_default_signal,
    "peak_transaction_month": peak_transaction_month,
    "composite_branch_score": composite_branch_score,
    "loan_officer_shortfall": loan_officer_shortfall,
    "steepest_opening_decline": steepest_opening_decline,
}

# View names under which the reports are published for SQL users.
VIEW_NAMES = {
    "top_branch_per_state": "total_balance",
    "top_default_rate_branches": "defaulted_rate",
    "payroll_share_by_role": "average_salary_as_a_percentage",
    "below_average_satisfaction": "avg_support",
    "staffing_status": "status_employee",
    "loan_milestone_date": "date_of_payment",
    "same_city_default_gap": "difference",
    "tenure_default_signal": "signal",
    "peak_transaction_month": "highest_total_transaction_volume",
    "composite_branch_score": "final_score",
    "loan_officer_shortfall": "loan_officer_per_branch",
    "steepest_opening_decline": "branch_steepest_decline",
}
