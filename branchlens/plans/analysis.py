"""Further branch analyses built on the same metrics.

Approximate variants trade exactness for bounded memory on very large
inputs; the others make explicit choices the reports leave implicit (time
order versus smallest total, filled months, integer means, plain quadrants).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.operators import below_percentile, first_threshold_crossing, mean_quadrant
from branchlens.plans import metrics as M
from branchlens.plans import reports as R
from branchlens.sources import BankTables

# Relative standard deviation of the distinct-count sketch; the stated
# tolerance (5%) is five standard errors.
APPROX_RSD = 0.01


def approx_customers_per_branch(t: BankTables, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact account count and HyperLogLog++ estimate of distinct customers per account branch.

    The sketch has a fixed size per group, so memory does not grow with the
    number of customers, and partial sketches merge before the shuffle.
    """
    return t.accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_loan_officer_percentile(t: BankTables, p: float = 0.25, accuracy: int = 10000) -> DataFrame:
    """Branches strictly below an approximate ``p`` percentile of officers per 100 active loans.

    The percentile is one of the observed ratios, with a rank error of at most
    ``1/accuracy`` of the population.
    """
    cov = M.loan_officer_coverage(t).where(F.col("officers_per_100_loans").isNotNull())
    below = below_percentile(cov, "officers_per_100_loans", p, out="p25", approximate=True, accuracy=accuracy)
    return below.select("branch_id", "officers_per_100_loans", "p25")


def first_crossing_by_time(t: BankTables, threshold: int = R.MILESTONE) -> DataFrame:
    """Per known branch, the earliest dated day whose running origination total exceeds ``threshold``."""
    crossing = first_threshold_crossing(
        M._known_branch_loans(t), ["branch_id"], "start_date", "loan_amount", threshold, out="cumulative_amount"
    )
    return crossing.select("branch_id", F.col("start_date").alias("crossing_date"), F.col("cumulative_amount").cast(M.TOTAL))


def gap_filled_opening_decline(t: BankTables) -> DataFrame:
    """Steepest month-on-month fall in openings, months without openings counting as zero."""
    return R.steepest_opening_decline(t, fill_gaps=True)


def below_average_satisfaction_truncated(t: BankTables) -> DataFrame:
    """Below-average satisfaction with integer (truncated) branch and company means."""
    return R.below_average_satisfaction(t, integer_avg=True)


def tenure_default_quadrants(t: BankTables, as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    """Each branch's quadrant of tenure against rounded default rate, relative to their means."""
    joined = R._tenure_and_rate(t, as_of)
    placed = mean_quadrant(joined, "tenure_years", "default_rate", out="quadrant", x_name="tenure", y_name="default", bounded=True)
    return placed.select("branch_id", "tenure_years", "default_rate", "quadrant")


def attribution_disagreement(t: BankTables) -> DataFrame:
    """Customers whose most-used branch differs from the branch of their earliest account.

    NULL against a value counts as different; two NULLs as equal.
    """
    most = M.customer_most_used_branch(t).select("customer_id", F.col("branch_id").alias("most_used_branch_id"))
    primary = M.customer_primary_account(t).select("customer_id", F.col("branch_id").alias("primary_branch_id"))
    return most.join(primary, "customer_id", "inner").where(
        ~F.col("most_used_branch_id").eqNullSafe(F.col("primary_branch_id"))
    )
