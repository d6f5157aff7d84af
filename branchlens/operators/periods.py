"""Month-on-month changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_change(
    df: DataFrame,
    by: Sequence[str],
    year: str,
    month: str,
    value: str,
    out: str = "change",
    fill_gaps: bool = False,
) -> DataFrame:
    """Add each month's ``value`` minus that of the previous month of its group.

    ``df`` holds one row per (group, year, month).  By default the previous
    month is the previous *observed* one; months without a row are skipped and
    NULL months sort first.  With ``fill_gaps=True`` rows with NULL months are
    dropped and every missing month between a group's first and last month is
    added with value 0 before differencing.  The first month has a NULL change.
    Windows are partitioned by the group, and the calendar per group is bounded
    by the span of months, not by the number of facts.
    """
    if fill_gaps:
        df = _fill_months(df.where(F.col(year).isNotNull() & F.col(month).isNotNull()), by, year, month, value)
    w = Window.partitionBy(*by).orderBy(F.col(year).asc_nulls_first(), F.col(month).asc_nulls_first())
    return df.withColumn(out, F.col(value) - F.lag(value, 1).over(w))


def _fill_months(df: DataFrame, by: Sequence[str], year: str, month: str, value: str) -> DataFrame:
    first_day = F.make_date(F.col(year), F.col(month), F.lit(1))
    spans = df.groupBy(*by).agg(F.min(first_day).alias("_lo"), F.max(first_day).alias("_hi"))
    calendar = spans.select(
        *by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(*by, F.year("_m").alias(year), F.month("_m").alias(month))
    keys = [*by, year, month]
    observed = df.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col(value).alias("_o_value"))
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    zero = F.lit(0).cast(df.schema[value].dataType)
    return calendar.join(observed, cond, "left").select(*keys, F.coalesce("_o_value", zero).alias(value))
