"""Whole-frame statistics and the labels built on them.

Two ways to put a statistic of the whole frame on every row:

* ``bounded=True`` - a window with no partition keys over the whole frame,
  sorted by all columns (or by ``order``, columns unique in the frame) so
  sums of doubles repeat exactly.  The frame is
  computed once and its rows meet in one task, so use it only for frames
  whose size is bounded by a dimension, such as one row per branch (the
  branch network does not grow with the data).  Every branch report does.
* ``bounded=False`` (default) - an uncorrelated scalar subquery
  (``DataFrame.scalar()``) that Spark runs once as a two-phase aggregate and
  inlines as a value; nothing funnels the frame's rows into one task, so it
  suits frames of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_P = "__stat_"


def global_stats(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """Aggregate ``df`` to one row by a scalar subquery; each named aggregate as a value column."""
    packed = df.agg(F.struct(*[a.alias(k) for k, a in aggs.items()]).alias("s")).scalar()
    return {k: packed.getField(k) for k in aggs}


def attach_stats(df: DataFrame, bounded: bool = False, order: Sequence[str] | None = None, **aggs: Column) -> DataFrame:
    """Add each named whole-frame aggregate (a single aggregate function) as a column.

    ``order`` names columns unique in ``df`` to sort the bounded window by;
    sorting by them alone leaves the frame's other columns free to be pruned,
    so two plans over the same frame that read different columns of it stay
    identical below the window and Spark can share their exchanges.
    """
    if bounded:
        # Sorting the small frame first fixes the order in which floating-point
        # values are summed, so results repeat exactly from run to run.
        keys = list(order) if order else df.columns
        whole = Window.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        for name, agg in aggs.items():
            df = df.withColumn(name, agg.over(whole))
        return df
    values = global_stats(df, **aggs)
    for name, value in values.items():
        df = df.withColumn(name, value)
    return df


def _with_mean_sd(df: DataFrame, value: str, integer_mean: bool, bounded: bool, order: Sequence[str] | None) -> DataFrame:
    x = F.col(value).cast("double")
    if integer_mean:
        df = attach_stats(df, bounded, order, **{f"{_P}sum": F.sum(F.col(value)), f"{_P}n": F.count(F.col(value)), f"{_P}sd": F.stddev_samp(x)})
        mean = F.when(F.col(f"{_P}n") > 0, F.expr(f"`{_P}sum` div `{_P}n`")).cast("double")
    else:
        df = attach_stats(df, bounded, order, **{f"{_P}avg": F.avg(x), f"{_P}sd": F.stddev_samp(x)})
        mean = F.col(f"{_P}avg")
    return df.withColumn(f"{_P}mean", mean)


def _drop_stats(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_P)])


def z_score(
    df: DataFrame,
    value: str,
    out: str | None = None,
    integer_mean: bool = False,
    bounded: bool = False,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``(value - mean) / sample sd``; NULL when the sd is 0 or undefined (a single row).

    ``integer_mean=True`` truncates the mean of an integral column toward zero,
    as integer ``AVG`` does in SQL Server; the sd is never truncated.
    ``order`` is passed to :func:`attach_stats` for a bounded frame.
    """
    stats = _with_mean_sd(df, value, integer_mean, bounded, order)
    z = F.try_divide(F.col(value).cast("double") - F.col(f"{_P}mean"), F.col(f"{_P}sd"))
    return _drop_stats(stats.withColumn(out or f"z_{value}", z))


def sigma_band(
    df: DataFrame,
    value: str,
    k: float = 1.0,
    labels: Sequence[str] = ("above", "within", "below"),
    out: str = "band",
    mean_col: str | None = None,
    sd_col: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Label rows strictly above ``mean + k*sd``, strictly below ``mean - k*sd``, or within.

    The mean is unweighted and the sd is the sample sd; with a single row the
    sd is NULL and the row is ``within``.
    """
    above, within, below = labels
    stats = _with_mean_sd(df, value, False, bounded, None)
    mean, sd, x = F.col(f"{_P}mean"), F.col(f"{_P}sd"), F.col(value)
    band = F.when(x > mean + F.lit(k) * sd, above).when(x < mean - F.lit(k) * sd, below).otherwise(within)
    stats = stats.withColumn(out, band)
    if mean_col:
        stats = stats.withColumn(mean_col, mean)
    if sd_col:
        stats = stats.withColumn(sd_col, sd)
    return _drop_stats(stats)


def mean_quadrant(
    df: DataFrame,
    x: str,
    y: str,
    out: str = "quadrant",
    x_name: str | None = None,
    y_name: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Place rows in one of four quadrants by their side of the two column means.

    A value strictly above its mean is ``high``, otherwise ``low``; the label is
    ``<x level>_<x name>_<y level>_<y name>`` and NULL when either value is NULL.
    """
    stats = attach_stats(df, bounded, **{f"{_P}mx": F.avg(F.col(x).cast("double")), f"{_P}my": F.avg(F.col(y).cast("double"))})

    def level(c: str, m: str) -> Column:
        return F.when(F.col(c).isNull(), None).when(F.col(c) > F.col(m), "high").otherwise("low")

    label = F.concat(level(x, f"{_P}mx"), F.lit(f"_{x_name or x}_"), level(y, f"{_P}my"), F.lit(f"_{y_name or y}"))
    return _drop_stats(stats.withColumn(out, label))


def below_percentile(
    df: DataFrame,
    value: str,
    p: float,
    out: str = "percentile",
    approximate: bool = False,
    accuracy: int = 10000,
    bounded: bool = False,
) -> DataFrame:
    """Rows whose ``value`` is strictly below the ``p`` percentile of its non-NULL values.

    The exact percentile interpolates linearly between order statistics
    (continuous percentile) and holds the values in memory; ``approximate=True``
    uses Spark's Greenwald-Khanna sketch instead, which returns one of the
    values with a rank error of at most ``1/accuracy`` of the row count and
    needs memory independent of the population.
    """
    x = F.col(value).cast("double")
    agg = F.percentile_approx(x, p, accuracy) if approximate else F.percentile(x, p)
    return attach_stats(df, bounded, **{out: agg}).where(F.col(value) < F.col(out))


def below_global_mean(df: DataFrame, value: str, baseline: Column) -> DataFrame:
    """Rows whose ``value`` is strictly below ``baseline`` (for example a scalar mean)."""
    return df.where(F.col(value) < baseline)
