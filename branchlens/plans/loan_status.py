"""The feed of loan status changes: which status and branch each loan had, and when.

Changes arrive late, out of order and repeatedly.  One rule decides between them
everywhere: of several changes the greatest by :data:`CHANGE_ORDER` counts, NULL
lowest.  Changes without a loan or a time are ignored.

The batch results sort each loan's few changes once and read them with ``lead`` and
``lag``, so the feed is shuffled once, by loan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from branchlens.functions import is_bad_status, label, percent, utc_date
from branchlens.sources import BankTables, Warehouse

#: A later change by these columns, in turn, supersedes an earlier one.
CHANGE_ORDER = ("changed_at", "posted_at", "change_id", "status", "branch_id")


def _loan() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy(*[F.col(c).asc_nulls_first() for c in CHANGE_ORDER])


def dated_changes(changes: DataFrame) -> DataFrame:
    """The changes that count: those with a loan and a time."""
    return changes.where("loan_id is not null and changed_at is not null")


def _latest_within(changes: DataFrame, span: Column) -> DataFrame:
    """Each loan's latest change within every distinct ``span`` (an expression that never falls as ``changed_at`` grows)."""
    spans = dated_changes(changes).withColumn("_span", span)
    return spans.withColumn("_next", F.lead("_span").over(_loan())).where("_next is null or _next > _span")


def loan_status_history(t: BankTables) -> DataFrame:
    """One row per loan and period of unchanged status and branch, with the period's start and end.

    ``valid_to`` is the start of the loan's next period and NULL for the present one.
    Statuses that differ only in case or trailing blanks are the same; the period shows
    the spelling it began with.  Neither arrival order nor repeated rows matter.
    """
    state = F.struct(label("status").alias("status"), "branch_id")
    taken = _latest_within(t.loan_status_changes, F.col("changed_at"))
    before = taken.withColumn("_state", state).withColumn("_before", F.lag("_state").over(_loan()))
    starts = before.where(~F.col("_before").eqNullSafe(F.col("_state")))
    return starts.select(
        "loan_id", "status", "branch_id", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(_loan()).alias("valid_to")
    )


def store_loan_status_history(t: BankTables, warehouse: Warehouse) -> DataFrame:
    """Store the history as ``loan_status_history``, replacing the previous copy, and return the stored table."""
    warehouse.write("loan_status_history", loan_status_history(t))
    return warehouse.read("loan_status_history")


def standing_counts(sign: str | None = None) -> dict[str, Column]:
    """What one loan adds to the figures of the branch it stands at; -1 in the column ``sign`` takes it out again."""
    w = F.col(sign) if sign else F.lit(1)
    return {
        "loan_count": w,
        "status_count": F.when(F.col("status").isNotNull(), w).otherwise(0),
        "bad_loans": F.when(is_bad_status(), w).otherwise(0),
    }


def standing_figures(counts: DataFrame, *by: str) -> DataFrame:
    """Branch figures from summed :func:`standing_counts`; branches without any loan left give no row."""
    return counts.where("loan_count > 0").select(
        *by, "branch_id", "loan_count", "status_count", "bad_loans", percent("bad_loans", "status_count").alias("default_rate")
    )


def branch_default_history(t: BankTables) -> DataFrame:
    """Loans, bad loans and default rate of each branch at the end of every month (UTC) from the first change to the last.

    A loan enters its branch in the month of a change and leaves it in the month of
    the next, so months without changes cost nothing: entries and exits are summed per
    branch and month, and a running total gives the standing loans.  Everything after
    that sum is bounded by branches times months.
    """
    month = F.trunc(utc_date("changed_at"), "month")
    standing = _latest_within(t.loan_status_changes, month)
    moves = standing.select(
        "branch_id", "status",
        F.explode(F.array(F.struct(F.col("_span").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("_next").alias("month"), F.lit(-1).alias("sign")))).alias("m"),
    ).select("branch_id", "status", "m.*").where("month is not null")
    monthly = moves.groupBy("branch_id", "month").agg(*[F.sum(c).alias(n) for n, c in standing_counts("sign").items()])

    so_far = Window.partitionBy("branch_id").orderBy("month")
    last = F.max("month").over(Window.partitionBy())
    totals = monthly.select(
        "branch_id", F.col("month").alias("since"), F.coalesce(F.add_months(F.lead("month").over(so_far), -1), last).alias("until"),
        *[F.sum(n).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in standing_counts()],
    )
    return standing_figures(totals.withColumn("month", F.explode(F.expr("sequence(since, until, interval 1 month)"))), "month")


def loans_by_branch(t: BankTables) -> DataFrame:
    """Loans, bad loans and default rate of each branch at which loans stand now, by the change feed alone."""
    latest = dated_changes(t.loan_status_changes).groupBy("loan_id").agg(F.max(F.struct(*CHANGE_ORDER)).alias("c")).select("c.*")
    return standing_figures(latest.groupBy("branch_id").agg(*[F.sum(c).alias(n) for n, c in standing_counts().items()]))
