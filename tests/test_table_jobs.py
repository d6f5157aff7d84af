"""Counts, previews, warehouse loads, refreshes, views and validation."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.plans import quality as Q
from branchlens.sources import BankTables, Warehouse
from compare import duckdb_rows
from conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_quarantine_keeps_records_exactly(spark, scratch_dir):
    at = dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    row = (None, 7, at, None, 5411, Decimal("1.50"), "INR", 0, at)
    t = BankTables.of(spark, card_transactions=spark.createDataFrame([row], schemas.schema("card_transactions")))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    Q.validate_tables(t, wh, ["card_transactions"]).collect()
    record = wh.read("quarantine").where("check_name = 'null_key'").first().record
    assert set(json.loads(record)) == set(schemas.schema("card_transactions").names)
    back = spark.createDataFrame([(record,)], "r string").select(F.from_json("r", schemas.schema("card_transactions")).alias("r")).select("r.*")
    assert _rows(back) == _rows(t.card_transactions)


def test_validation_counts_quarantine_and_clean_rows(spark, odd_dir, scratch_dir):
    t = BankTables.parquet(spark, odd_dir)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    counts = {(r.table_name, r.check_name): r.failing_rows for r in Q.validate_tables(t, wh).collect()}
    assert set(counts) == {(tb, c) for tb in schemas.TABLE_NAMES for c in Q.checks_for(tb)}
    quarantine = wh.read("quarantine")
    for (table, check), n in counts.items():
        stored = quarantine.where(f"table_name = '{table}' AND check_name = '{check}'")
        assert (stored.agg({"copies": "sum"}).first()[0] or 0) == n
    _, distinct = duckdb_rows(odd_dir, "SELECT count(*) FROM (SELECT DISTINCT * FROM account_transactions)")
    assert counts[("account_transactions", "repeated_row")] == t.account_transactions.count() - distinct[0][0]
    clean = wh.read("clean_support_tickets")
    assert clean.where("satisfaction_score NOT IN (1, 2, 3, 4, 5)").count() == 0
    assert clean.count() == clean.distinct().count()
    sample = quarantine.where("check_name = 'out_of_range'").first()
    assert sample is None or "satisfaction_score" in json.loads(sample.record) or "is_fraud" in json.loads(sample.record)


def test_validation_stores_passing_rows_once(spark, scratch_dir):
    day = dt.date(2024, 5, 1)
    row = lambda txn, account: (txn, account, day, "Debit", "ATM", Decimal("1.50"), None, dt.datetime(2024, 5, 1, 10))
    passing = [row(i, i % 5) for i in range(100)] + [row(100, None)]
    rows = passing + [row(7, 2)] * 3 + [row(None, 1), row(101, 99)]
    accounts = [(i, *[None] * (len(schemas.schema("accounts")) - 1)) for i in range(5)]
    tables = {"account_transactions": rows, "accounts": accounts}
    t = BankTables.of(spark, **{name: spark.createDataFrame(given, schemas.schema(name)) for name, given in tables.items()})
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    counts = {r.check_name: r.failing_rows for r in Q.validate_tables(t, wh, ["account_transactions"]).collect()}
    assert counts == {"null_key": 1, "repeated_row": 3, "dangling_reference": 1}
    assert sorted(_rows(wh.read("clean_account_transactions"))) == passing
    assert wh.read("_checked_account_transactions").count() == 3
