"""What customers and accounts hold and do: profiles, statements, dormant accounts and loan arrears.

Activity is summed to one row per card, account or loan before it is joined, so a very
busy account or card is a few rows in every join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import is_active_status, label
from branchlens.plans.metrics import TOTAL
from branchlens.sources import BankTables

YEAR_END = dt.date(2025, 1, 1)


def customer_profile(t: BankTables) -> DataFrame:
    """One row per customer: accounts, balance, cards, purchases, loans and support tickets.

    Each figure is rolled up along its own chain of tables, so several accounts, cards or
    loans never multiply another one.  Rows without a known owner belong to nobody.
    """
    per_card = t.card_transactions.groupBy("card_id").agg(F.count(F.lit(1)).alias("purchases"), F.max("txn_ts").alias("last"))
    per_account = t.cards.join(per_card, "card_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("purchases").alias("purchases"), F.max("last").alias("last")
    )
    held = t.accounts.join(per_account, "account_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("balance").cast(TOTAL).alias("total_balance"),
        F.sum("cards").alias("card_count"), F.sum("purchases").alias("purchase_count"), F.max("last").alias("last_purchase_at"),
    )
    borrowed = t.loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loan_count"), F.sum("loan_amount").cast(TOTAL).alias("loan_total"))
    asked = t.support_tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    profile = t.customers.select("customer_id")
    for part in (held, borrowed, asked):
        profile = profile.join(part, "customer_id", "left")
    counts = ["account_count", "card_count", "purchase_count", "loan_count", "ticket_count"]
    return profile.fillna(0, counts).select(
        "customer_id", "account_count", "total_balance", "card_count", "purchase_count", "last_purchase_at", "loan_count", "loan_total", "ticket_count"
    )


def dormant_accounts(t: BankTables, as_of: dt.date = YEAR_END, months: int = 24) -> DataFrame:
    """Active accounts whose last transaction, or opening if there was none, lies more than ``months`` before ``as_of``.

    An account with neither date is dormant too.
    """
    last = t.account_transactions.groupBy("account_id").agg(F.max("txn_date").alias("last_txn_date"))
    seen = F.coalesce("last_txn_date", "open_date")
    active = t.accounts.where(is_active_status("account_status")).join(last, "account_id", "left")
    return active.where(seen.isNull() | (seen < F.add_months(F.lit(as_of), -months))).select(
        "account_id", "customer_id", "branch_id", "balance", "last_txn_date"
    )


def account_statements(t: BankTables) -> DataFrame:
    """One row per account and month with transactions: opening balance, money in, money out, closing balance.

    ``accounts.balance`` is the balance after the last statement; earlier ones are
    reckoned back from it.  Credits and (negative) reversals are money in, debits and
    fees money out.  Identical rows count once; other rows, and those without a date,
    an amount or a known account, are left out.
    """
    kind = label("txn_type")
    rows = t.account_transactions.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull() & kind.isin("credit", "reversal", "debit", "fee"))
    is_in = kind.isin("credit", "reversal")
    monthly = rows.distinct().groupBy("account_id", F.trunc("txn_date", "month").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast(TOTAL).alias(name) for name, side in (("money_in", is_in), ("money_out", ~is_in))],
        F.count(F.lit(1)).alias("txn_count"),
    )
    later = Window.partitionBy("account_id").orderBy(F.col("month").desc())
    net = F.col("money_in") - F.col("money_out")
    known = monthly.join(t.accounts.select("account_id", "balance"), "account_id")
    from_here = F.sum(net).over(later.rowsBetween(Window.unboundedPreceding, 0))
    return known.withColumn("opening", F.col("balance") - from_here).select(
        "account_id", "month", F.col("opening").cast(TOTAL).alias("opening_balance"), "money_in", "money_out",
        (F.col("opening") + net).cast(TOTAL).alias("closing_balance"), "txn_count",
    )


def loan_arrears(t: BankTables, as_of: dt.date = YEAR_END) -> DataFrame:
    """For every active loan the instalments due by ``as_of`` against the money repaid; negative arrears are paid ahead.

    The instalment is the level monthly payment over the loan's term.  Instalment k is due
    k months after the start, on the month's last day where that day doesn't exist.
    Bounced payments and those after ``as_of`` don't count, undated ones do, identical
    rows count once.  A figure is NULL where a loan value it needs is.
    """
    paid = (
        t.loan_payments.where("loan_id is not null").repartition("loan_id").distinct()  # one shuffle for both, and for the join
        .where(~F.coalesce(label("payment_status") == "bounced", F.lit(False)) & F.coalesce(F.col("payment_date") <= F.lit(as_of), F.lit(True)))
        .groupBy("loan_id").agg(F.sum("amount").alias("paid"))
    )
    amount, term, rate = F.col("loan_amount").cast("double"), F.col("term_months"), F.col("interest_rate") / 1200
    level = F.when(rate == 0, F.try_divide(amount, term)).otherwise(F.try_divide(amount * rate, 1 - F.pow(1 + rate, -term)))
    whole = (as_of.year - F.year("start_date")) * 12 + as_of.month - F.month("start_date")
    reached = whole - F.when(F.add_months("start_date", whole) > F.lit(as_of), 1).otherwise(0)
    due = F.when(term.isNotNull() & F.col("start_date").isNotNull(), F.greatest(F.least(reached, term), F.lit(0)))
    figures = t.loans.where(is_active_status()).join(paid, "loan_id", "left").select(
        "loan_id", "branch_id", level.alias("instalment"), due.cast("int").alias("instalments_due"),
        F.coalesce("paid", F.lit(0)).cast(TOTAL).alias("amount_paid"),
    )
    owed = F.col("instalment") * F.col("instalments_due")
    return figures.select(
        "loan_id", "branch_id", "instalment", "instalments_due", owed.alias("amount_due"), "amount_paid",
        (owed - F.col("amount_paid").cast("double")).alias("arrears"),
    )
