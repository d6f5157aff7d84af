"""Column expressions for labels, rates and means.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that count as bad debt, in normalized form.
BAD_STATUSES = ("defaulted", "written off")
ACTIVE_STATUS = "active"
# Repayment statuses of loan payments, in normalized form.
PAYMENT_STATUSES = ("paid", "late", "bounced", "partial")
LOAN_OFFICER_ROLE = "loan officer"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(c: str | Column) -> Column:
    """A text value for matching that ignores case and trailing blanks."""
    return F.lower(F.rtrim(_col(c)))


def is_bad_status(status: str | Column = "status") -> Column:
    """True for loans that are defaulted or written off, however spelled."""
    return label(status).isin(*BAD_STATUSES)


def is_active_status(status: str | Column = "status") -> Column:
    return label(status) == ACTIVE_STATUS


def is_loan_officer(role: str | Column = "role") -> Column:
    return label(role) == LOAN_OFFICER_ROLE


def utc_date(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double: the exact sum divided by the count.

    Spark's ``avg`` of a decimal rounds to six places; summing exactly and
    dividing once keeps the mean independent of partitioning.
    """
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def percent(num: str | Column, den: str | Column, multiply_first: bool = True) -> Column:
    """``num * 100 / den`` in double precision; NULL when ``den`` is zero or NULL.

    ``multiply_first=False`` computes ``num / den * 100``, which can differ in
    the last bit and so in a rounded result.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    if multiply_first:
        return F.try_divide(n * F.lit(100.0), d)
    return F.try_divide(n, d) * F.lit(100.0)


def round2(c: str | Column) -> Column:
    """Round to two places, halves away from zero."""
    return F.round(_col(c), 2)


def exact_json(*columns: str) -> Column:
    """The named columns as one JSON record that keeps NULL fields and microseconds."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), options)
