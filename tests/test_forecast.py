"""Forecasts of branch volumes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from branchlens.plans.forecast import branch_volume_forecast
from branchlens.plans.metrics import monthly_transaction_volume
from branchlens.sources import BankTables, Warehouse
from cases import bundle, day, money
from conftest import data_root


def txn(i, account, on, amount):
    return {"txn_id": i, "account_id": account, "txn_date": on and day(on), "amount": None if amount is None else money(amount)}


def forecasts(spark, folder, txns):
    t = bundle(spark, accounts=[{"account_id": i, "branch_id": b} for i, b in ((1, 1), (2, 2), (3, None), (4, 4))], account_transactions=txns)
    return {(r.branch_id, r.month.isoformat()): r.forecast for r in branch_volume_forecast(t, Warehouse(spark, folder)).collect()}


def test_forecasts_rest_on_earlier_months_only(spark, scratch_dir):
    early = [txn(i, 1, f"{2021 + i // 12}-{i % 12 + 1:02}-15", 1200) for i in range(36)]
    early += [txn(50, 2, "2019-05-01", None), txn(51, 3, "2023-05-01", 9), txn(52, 1, None, 7), txn(53, 99, "2023-01-01", 7)]
    later = [txn(60, 1, "2024-01-01", 1e6), txn(61, 4, "2024-03-01", 5)]
    found = forecasts(spark, os.path.join(scratch_dir, "a"), early + later)
    assert found == forecasts(spark, os.path.join(scratch_dir, "b"), early)
    months = [f"2024-{m:02}-01" for m in range(1, 13)]
    assert found == {**{(1, m): pytest.approx(1200) for m in months}, **{(2, m): 0 for m in months}}


def test_seasons_are_followed_where_they_help(spark, scratch_dir):
    found = forecasts(spark, scratch_dir, [txn(i, 1, f"{2019 + i // 12}-{i % 12 + 1:02}-15", 900 if i % 12 == 11 else 100) for i in range(60)])
    assert found[1, "2024-12-01"] == pytest.approx(900) and found[1, "2024-06-01"] == pytest.approx(100)
    report = Warehouse(spark, scratch_dir).read("branch_volume_forecast_errors").where("chosen").first()
    assert report.method.endswith("by season") and report.error == pytest.approx(0, abs=1e-6) and report.months == 12


def test_no_transactions_give_no_forecast(spark, scratch_dir):
    assert forecasts(spark, scratch_dir, []) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_are_about_as_good_as_last_years_mean_or_better(spark, scratch_dir, folder):
    t = BankTables.parquet(spark, os.path.join(data_root(), folder))
    volume = monthly_transaction_volume(t).select("branch_id", F.col("txn_month").alias("month"), F.col("amount").cast("double").alias("volume")).cache()
    mean = volume.where("year(month) = 2023").groupBy("branch_id").agg((F.sum("volume") / 12).alias("mean"))
    both = branch_volume_forecast(t, Warehouse(spark, scratch_dir)).join(volume, ["branch_id", "month"], "left").join(mean, "branch_id", "left").fillna(0)
    own, plain = both.agg(F.sum(F.pow(F.col("forecast") - F.col("volume"), 2)), F.sum(F.pow(F.col("mean") - F.col("volume"), 2))).first()
    assert own <= 1.1 * plain
