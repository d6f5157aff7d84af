"""Transaction volume of each branch in the next twelve months.

A forecast is a branch's mean monthly volume over its recent past, as it is or
multiplied by how the whole bank's volume is spread over the calendar year.  How many
months to look back, and whether the season helps, is decided by forecasting the last
twelve known months from those before them.  All this works on one row per branch and
month, which stays small however many transactions there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.plans.metrics import monthly_transaction_volume
from branchlens.sources import BankTables, Warehouse

#: Months to look back; the first without the season is used where nothing can be compared.
LOOK_BACK = (12, 24, 36)


def candidate_forecasts(volumes: DataFrame, start: dt.date) -> DataFrame:
    """``branch_id, month, method, forecast`` for the twelve months from ``start`` on, from the months before it."""
    past = volumes.where(F.col("month") < F.lit(start))

    def since(months: int):
        return F.coalesce(F.sum(F.when(F.col("month") >= F.add_months(F.lit(start), -months), F.col("volume"))), F.lit(0.0))

    levels = past.groupBy("branch_id").agg(*[(since(n) / n).alias(f"mean_{n}") for n in LOOK_BACK])
    recent = past.where(F.col("month") >= F.add_months(F.lit(start), -max(LOOK_BACK)))
    by_season = recent.groupBy(F.month("month").alias("season")).agg(F.sum("volume").alias("in_season"))
    share = by_season.crossJoin(recent.agg(F.sum("volume").alias("total"))).select("season", F.try_divide(12 * F.col("in_season"), "total").alias("factor"))
    months = levels.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months(F.lit(start), k))))
    seasonal = months.join(share, F.month("month") == F.col("season"), "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    methods = [
        F.struct(F.lit(f"mean of {n} months{name}").alias("method"), (F.col(f"mean_{n}") * factor).alias("forecast"))
        for name, factor in (("", F.lit(1.0)), (" by season", F.col("factor"))) for n in LOOK_BACK
    ]
    return seasonal.select("branch_id", "month", F.inline(F.array(*methods)))


def forecast_errors(volumes: DataFrame, start: dt.date) -> DataFrame:
    """``method, months, error`` of forecasts from ``start`` on against the known volumes; ``error`` is the root mean square."""
    judged = candidate_forecasts(volumes, start).join(volumes, ["branch_id", "month"], "left")
    miss = F.col("forecast") - F.coalesce("volume", F.lit(0.0))
    return judged.groupBy("method").agg(F.count(F.lit(1)).alias("months"), F.sqrt(F.avg(miss * miss)).alias("error"))


def branch_volume_forecast(t: BankTables, warehouse: Warehouse, from_month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """``branch_id, month, forecast`` for every known branch with earlier transactions and twelve months from ``from_month`` on.

    Only transactions dated before ``from_month`` count; months without any are 0.  The
    table ``branch_volume_forecast_errors`` tells how far each method was off in the
    twelve months before, and which one was chosen.
    """
    start = from_month.replace(day=1)
    known = monthly_transaction_volume(t).where(F.col("branch_id").isNotNull() & (F.col("txn_month") < F.lit(start)))
    warehouse.write("branch_volume_history", known.select("branch_id", F.col("txn_month").alias("month"), F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("volume")))
    volumes = warehouse.read("branch_volume_history")
    errors = [(r.error, r.method, r.months) for r in forecast_errors(volumes, start.replace(year=start.year - 1)).collect()]  # one row per method
    chosen = min(errors)[1] if errors else f"mean of {LOOK_BACK[0]} months"
    report = [(method, months, error, method == chosen) for error, method, months in sorted(errors)]
    warehouse.write("branch_volume_forecast_errors", t.accounts.sparkSession.createDataFrame(report, "method string, months long, error double, chosen boolean"))
    return candidate_forecasts(volumes, start).where(F.col("method") == chosen).select("branch_id", "month", "forecast")
