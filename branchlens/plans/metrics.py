"""Branch metrics shared by the reports and the dashboard.

Every function takes a :class:`~branchlens.sources.BankTables` bundle and
returns a lazy DataFrame.  Facts are aggregated to the grain of their key
(customer, card, account-month) *before* they are joined to dimensions, so a
hot key such as the settlement account or the fleet card collapses to a few
rows in the map-side partial aggregate instead of skewing a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions import PAYMENT_STATUSES, exact_mean, is_active_status, is_bad_status, is_loan_officer, label, percent
from branchlens.operators import conditional_rate, dominant_value, first_per_group, running_total, signed_composite, z_score
from branchlens.sources import BankTables

DEFAULT_AS_OF = dt.date(2026, 1, 1)
TOTAL = "decimal(28,2)"


def _known_branch_ids(t: BankTables) -> DataFrame:
    return t.branches.select("branch_id")


def branch_balance(t: BankTables) -> DataFrame:
    """Total balance and account count of every known branch holding accounts, with its state."""
    per_branch = t.accounts.groupBy("branch_id").agg(
        F.sum("balance").alias("total_balance"), F.count(F.lit(1)).alias("account_count")
    )
    return (
        t.branches.select("branch_id", "state")
        .join(per_branch, "branch_id", "inner")
        .select("state", "branch_id", F.col("total_balance").cast(TOTAL), "account_count")
    )


def branch_account_count(t: BankTables) -> DataFrame:
    """Accounts per ``accounts.branch_id``, the NULL branch included."""
    return t.accounts.groupBy("branch_id").agg(F.count("account_id").alias("account_count"))


def branch_headcount(t: BankTables) -> DataFrame:
    """Employees per ``employees.branch_id``, NULL and unknown branches included."""
    return t.employees.groupBy("branch_id").agg(F.count("employee_id").alias("employee_count"))


def accounts_per_employee(t: BankTables) -> DataFrame:
    """Employees, accounts and accounts per employee of known branches having both."""
    emp = t.employees.groupBy("branch_id").agg(F.count(F.lit(1)).alias("employee_count"))
    acc = t.accounts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("account_count"))
    return (
        _known_branch_ids(t)
        .join(emp, "branch_id", "inner")
        .join(acc, "branch_id", "inner")
        .withColumn("accounts_per_employee", F.try_divide(F.col("account_count").cast("double"), F.col("employee_count").cast("double")))
        .select("branch_id", "employee_count", "account_count", "accounts_per_employee")
    )


def role_payroll(t: BankTables) -> DataFrame:
    """Mean salary and salary spend per known branch and role (roles matched ignoring case and trailing blanks)."""
    staff = t.employees.join(_known_branch_ids(t), "branch_id", "left_semi")
    return staff.groupBy("branch_id", label("role").alias("_role")).agg(
        F.min(F.rtrim("role")).alias("role"),
        exact_mean("salary").alias("avg_salary"),
        F.sum("salary").cast(TOTAL).alias("role_salary_spend"),
    ).drop("_role")


def branch_payroll(t: BankTables) -> DataFrame:
    """Total salary spend per known branch with staff."""
    staff = t.employees.join(_known_branch_ids(t), "branch_id", "left_semi")
    return staff.groupBy("branch_id").agg(F.sum("salary").cast(TOTAL).alias("total_salary_spend"))


def branch_tenure(t: BankTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and mean years since hire (365.25-day years) per employee branch as of ``as_of``."""
    days = F.datediff(F.lit(as_of), F.col("hire_date"))
    return (
        t.employees.withColumn("_days", days)
        .groupBy("branch_id")
        .agg(F.count("employee_id").alias("employee_count"), exact_mean("_days").alias("_mean_days"))
        .select("branch_id", "employee_count", (F.col("_mean_days") / F.lit(365.25)).alias("tenure_years"))
    )


def branch_default_rate(t: BankTables) -> DataFrame:
    """Loan count, status count, bad loans and unrounded default rate per ``loans.branch_id``."""
    rates = conditional_rate(t.loans, ["branch_id"], is_bad_status(), F.col("status"), count_col=F.col("loan_id"), out="default_rate")
    return rates.select(
        "branch_id", F.col("group_size").alias("loan_count"), F.col("eligible").alias("status_count"), F.col("hits").alias("bad_loans"), "default_rate"
    )


def branch_loan_total(t: BankTables) -> DataFrame:
    """Total originated per ``loans.branch_id``, whatever the status."""
    return t.loans.groupBy("branch_id").agg(F.sum("loan_amount").cast(TOTAL).alias("loan_total"))


def _repayment_counts(amount_type: str | None = None) -> list[Column]:
    amount = F.sum("amount")
    return [
        F.count(F.lit(1)).alias("payment_count"),
        F.count("payment_status").alias("status_count"),
        *[F.count_if(label("payment_status") == s).alias(s) for s in PAYMENT_STATUSES],
        (amount.cast(amount_type) if amount_type else amount).alias("amount_repaid"),
    ]


def repayments_per_loan(loan_payments: DataFrame) -> DataFrame:
    """Payment rows, rows with a status, rows of each repayment status and amount per ``loan_id``."""
    return loan_payments.groupBy("loan_id").agg(*_repayment_counts())


def repayments_per_branch(per_loan: DataFrame, loans_to_branch: DataFrame) -> DataFrame:
    """Roll per-loan repayment counts up to loan branches; unmatched loans form the NULL branch."""
    counts = ["payment_count", "status_count", *PAYMENT_STATUSES]
    return (
        per_loan.join(loans_to_branch.select("loan_id", "branch_id"), "loan_id", "left")
        .groupBy("branch_id")
        .agg(*[F.sum(c).alias(c) for c in counts], F.sum("amount_repaid").cast(TOTAL).alias("amount_repaid"))
    )


def repayment_shares(per_branch: DataFrame, *by: str) -> DataFrame:
    """Branch repayment counts with each status's percent of the payments carrying a status."""
    return per_branch.select(
        "branch_id",
        *by,
        "payment_count",
        "status_count",
        *PAYMENT_STATUSES,
        "amount_repaid",
        *[percent(s, "status_count").alias(f"{s}_share") for s in PAYMENT_STATUSES],
    )


def loan_repayment_mix(t: BankTables) -> DataFrame:
    """Repayments per ``loans.branch_id`` by payment status, with each status's share in percent.

    Payments are first reduced to one row per loan, so a loan with very many
    payments is a single row when joined to ``loans``; payments of loans that
    ``loans`` does not know, or that carry no loan, form the NULL branch.
    Statuses match ignoring case and trailing blanks; each share is over the
    payments that carry a status.
    """
    return repayment_shares(repayments_per_branch(repayments_per_loan(t.loan_payments), t.loans))


def monthly_repayment_mix(t: BankTables) -> DataFrame:
    """The repayment mix per loan branch and calendar month of ``payment_date`` (NULL dates form one month).

    A rising late or bounced share in a branch's recent months is an early
    sign of loans going bad, months before their status changes.  A loan
    usually pays once a month, so grouping by loan and month first would
    hardly shrink the payments; they are joined to ``loans`` first (one
    shuffle on ``loan_id``, where adaptive execution splits a hot loan) and
    then partially aggregated to branch-months before the last shuffle.
    """
    month = F.trunc("payment_date", "month").alias("payment_month")
    joined = t.loan_payments.join(t.loans.select("loan_id", "branch_id"), "loan_id", "left")
    per_branch_month = joined.groupBy("branch_id", month).agg(*_repayment_counts(TOTAL))
    return repayment_shares(per_branch_month, "payment_month")


def _known_branch_loans(t: BankTables) -> DataFrame:
    return t.loans.join(_known_branch_ids(t), "branch_id", "left_semi")


def cumulative_originations(t: BankTables) -> DataFrame:
    """One row per loan of a known branch with the branch's running total up to its start date.

    Daily totals are computed and accumulated first (one window row per branch
    and day), then joined back to the loans on branch and date; loans of one
    day share a total and NULL dates form the first day.
    """
    loans = _known_branch_loans(t).select("branch_id", "loan_id", "start_date", "loan_amount")
    days = running_total(loans, ["branch_id"], "start_date", "loan_amount", out="cumulative_amount").select(
        F.col("branch_id").alias("_b"), F.col("start_date").alias("_d"), "cumulative_amount"
    )
    joined = loans.join(days, (loans["branch_id"] == days["_b"]) & loans["start_date"].eqNullSafe(days["_d"]), "inner")
    return joined.select("branch_id", "loan_id", "start_date", "loan_amount", F.col("cumulative_amount").cast(TOTAL))


def loan_officer_coverage(t: BankTables) -> DataFrame:
    """Loan officers, active loans and officers per 100 active loans of branches with staff and loans."""
    officers = (
        t.employees.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.count_if(is_loan_officer()).alias("loan_officers"))
    )
    active = (
        t.loans.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.count_if(is_active_status()).alias("active_loans"))
    )
    return officers.join(active, "branch_id", "inner").withColumn(
        "officers_per_100_loans", percent("loan_officers", "active_loans")
    )


def customer_most_used_branch(t: BankTables) -> DataFrame:
    """Each account holder's branch with most of their accounts.

    Ties go to the branch whose earliest opening is earliest (a NULL first),
    then to the lower branch id.
    """
    accounts = t.accounts.where(F.col("customer_id").isNotNull())
    best = dominant_value(
        accounts,
        "customer_id",
        "branch_id",
        tiebreak=[F.col("_first_open").asc_nulls_first(), F.col("branch_id").asc_nulls_first()],
        count_col="account_count",
        extra_aggs=[F.min("open_date").alias("_first_open")],
    )
    return best.select("customer_id", "branch_id", "account_count")


def customer_primary_account(t: BankTables) -> DataFrame:
    """Earliest-opened account (a NULL date first, then the lower id) of each known customer."""
    accounts = t.accounts.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    best = first_per_group(accounts, ["customer_id"], ["open_date", "account_id"], ["branch_id"])
    return best.select("customer_id", "account_id", "branch_id", "open_date")


def _tickets_per_customer(t: BankTables) -> DataFrame:
    return t.support_tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.sum("satisfaction_score").alias("_score_sum"),
        F.count("satisfaction_score").alias("_scored"),
    )


def branch_satisfaction(t: BankTables) -> DataFrame:
    """Ticket count and exact mean score per branch of each customer's earliest account."""
    primary = customer_primary_account(t).select("customer_id", "branch_id")
    return (
        _tickets_per_customer(t)
        .join(primary, "customer_id", "inner")
        .groupBy("branch_id")
        .agg(
            F.sum("_tickets").alias("ticket_count"),
            F.try_divide(F.sum("_score_sum").cast("double"), F.sum("_scored").cast("double")).alias("avg_satisfaction"),
        )
    )


def card_branch(t: BankTables) -> DataFrame:
    """The branch of each card's account (NULL for unknown accounts)."""
    return (
        t.cards.select("card_id", "account_id")
        .join(t.accounts.select("account_id", "branch_id"), "account_id", "left")
        .select("card_id", "branch_id")
    )


def fraud_counts_per_card(card_transactions: DataFrame) -> DataFrame:
    """Rows, flagged rows and rows with a fraud flag per card id (NULL card included)."""
    return card_transactions.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_fraud") == 1).alias("flagged"),
        F.count("is_fraud").alias("judged"),
    )


def fraud_counts_per_branch(per_card: DataFrame, cards_to_branch: DataFrame) -> DataFrame:
    """Roll per-card fraud counts up to branches; unmatched cards form the NULL branch."""
    return (
        per_card.join(cards_to_branch, "card_id", "left")
        .groupBy("branch_id")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("flagged").alias("flagged"),
            F.sum("judged").alias("judged"),
        )
    )


def branch_fraud_rate(t: BankTables) -> DataFrame:
    """Card transactions, flagged ones and fraud rate per branch reached through card and account."""
    counts = fraud_counts_per_branch(fraud_counts_per_card(t.card_transactions), card_branch(t))
    return counts.select(
        "branch_id", "txn_count", "flagged", percent("flagged", "judged").alias("fraud_rate")
    )


def transaction_volume(account_transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Amount and row count per account branch and calendar month (first day of ``txn_date``'s month).

    Joining before grouping moves each transaction at most once, and adaptive
    execution can split an account with very many of them.
    """
    return (
        account_transactions.select("account_id", "txn_date", "amount")
        .join(accounts.select("account_id", "branch_id"), "account_id", "inner")
        .groupBy("branch_id", F.trunc("txn_date", "month").alias("txn_month"))
        .agg(F.sum("amount").cast(TOTAL).alias("amount"), F.count(F.lit(1)).alias("txn_count"))
    )


def monthly_transaction_volume(t: BankTables) -> DataFrame:
    """Transaction amount and count per account branch and calendar month."""
    return transaction_volume(t.account_transactions, t.accounts)


def monthly_account_openings(t: BankTables) -> DataFrame:
    """Accounts opened per branch and calendar month of ``open_date`` (NULL dates form one group)."""
    return t.accounts.groupBy(
        "branch_id", F.year("open_date").alias("year"), F.month("open_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("openings"))


def branch_scorecard(
    t: BankTables, satisfaction: DataFrame | None = None, fraud: DataFrame | None = None
) -> DataFrame:
    """Five z-scored branch measures and their signed sum, for branches having all five.

    Each measure is standardized over its own groups (the NULL branch
    included) before the joins, so a branch missing from one measure still
    shapes the others' means and deviations.  Every measure has one row per
    branch, so its statistics are windows over that small frame and each fact
    table is read once.  A caller that also shows the raw satisfaction or fraud
    figures can pass the frames of :func:`branch_satisfaction` and
    :func:`branch_fraud_rate` it already uses, so both uses share one plan.
    """
    key = ["branch_id"]
    accounts = z_score(branch_account_count(t), "account_count", "z_accounts", integer_mean=True, bounded=True, order=key)
    lending = t.loans.groupBy("branch_id").agg(
        F.sum("loan_amount").cast(TOTAL).alias("loan_total"),
        percent(F.count_if(is_bad_status()), F.count("loan_id")).alias("bad_pct"),
    )
    lending = z_score(
        z_score(lending, "loan_total", "z_loans", bounded=True, order=key), "bad_pct", "z_default", bounded=True, order=key
    )
    loans, default = lending, lending
    satisfaction = z_score(
        satisfaction if satisfaction is not None else branch_satisfaction(t), "avg_satisfaction", "z_satisfaction", bounded=True, order=key
    )
    fraud = z_score(fraud if fraud is not None else branch_fraud_rate(t), "fraud_rate", "z_fraud", bounded=True, order=key)
    parts = [
        (accounts, "z_accounts", 1),
        (loans, "z_loans", 1),
        (satisfaction, "z_satisfaction", 1),
        (default, "z_default", -1),
        (fraud, "z_fraud", -1),
    ]
    scored = signed_composite(parts, "branch_id", out="final_score")
    return scored.select("branch_id", "z_accounts", "z_loans", "z_satisfaction", "z_default", "z_fraud", "final_score")
