"""Streaming ingestion and incremental branch figures, including restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.plans import metrics as M
from branchlens.sources import BankTables, Warehouse
from branchlens.sources.tables import read_parquet_table
from branchlens.streaming import (
    IncrementalTotals,
    ingest_feed,
    start_ingest,
    stored_feed,
    stream_branch_satisfaction,
    stream_branch_fraud_rate,
    stream_loan_repayment_mix,
    stream_monthly_transaction_volume,
)
from compare import diff_rows
from conftest import data_root


def _split_feed(spark, table: str, folder: str, parts: int = 3):
    """Write the odd table as ``parts`` files, each with a slice of the rows and some redelivered copies."""
    src = read_parquet_table(spark, os.path.join(data_root(), "odd", f"{table}.parquet"), table)
    key = schemas.key_column(table)
    for i in range(parts):
        chunk = src.where((F.abs(F.hash(key)) % parts) == i)
        if i > 0:
            chunk = chunk.unionByName(src.where((F.abs(F.hash(key)) % parts) == i - 1).limit(5))
        chunk.write.parquet(os.path.join(folder, f"part-{i}"))
    return src


def _move(folder: str, inbox: str, i: int):
    part = os.path.join(folder, f"part-{i}")
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))


def test_ingest_drops_copies_across_restarts(spark, scratch_dir):
    staged, inbox = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    src = _split_feed(spark, "card_transactions", staged)
    out, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    _move(staged, inbox, 0)
    first = ingest_feed(spark, inbox, "card_transactions", out, ckpt).count()
    assert first > 0
    _move(staged, inbox, 1)
    _move(staged, inbox, 2)
    stored = ingest_feed(spark, inbox, "card_transactions", out, ckpt, max_files_per_trigger=1)
    assert stored.schema == schemas.schema("card_transactions")
    assert not diff_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in src.distinct().collect()])
    assert ingest_feed(spark, inbox, "card_transactions", out, ckpt).count() == stored.count()


def test_incremental_volume_equals_batch_after_restart(spark, scratch_dir):
    staged, inbox = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    src = _split_feed(spark, "account_transactions", staged)
    odd = BankTables.parquet(spark, os.path.join(data_root(), "odd"))
    state, ckpt = Warehouse(spark, os.path.join(scratch_dir, "state")), os.path.join(scratch_dir, "ckpt")
    _move(staged, inbox, 0)
    stream_monthly_transaction_volume(spark, inbox, odd.accounts, state, ckpt)
    _move(staged, inbox, 1)
    _move(staged, inbox, 2)
    result = stream_monthly_transaction_volume(spark, inbox, odd.accounts, state, ckpt, max_files_per_trigger=1)
    fed = BankTables.of(spark, accounts=odd.accounts, account_transactions=spark.read.parquet(inbox))
    expected = M.monthly_transaction_volume(fed)
    assert fed.account_transactions.count() > src.count()
    assert not diff_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_fraud_rate_stream_matches_batch(spark, scratch_dir):
    odd_dir = os.path.join(data_root(), "odd")
    t = BankTables.parquet(spark, odd_dir)
    state, ckpt = Warehouse(spark, os.path.join(scratch_dir, "state")), os.path.join(scratch_dir, "ckpt")
    result = stream_branch_fraud_rate(spark, os.path.join(odd_dir, "card_transactions.parquet"), t, state, ckpt)
    assert not diff_rows([tuple(r) for r in result.collect()], [tuple(r) for r in M.branch_fraud_rate(t).collect()])


def test_repayment_mix_stream_equals_batch_after_restart(spark, scratch_dir):
    staged, inbox = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _split_feed(spark, "loan_payments", staged)
    odd = BankTables.parquet(spark, os.path.join(data_root(), "odd"))
    state, ckpt = Warehouse(spark, os.path.join(scratch_dir, "state")), os.path.join(scratch_dir, "ckpt")
    _move(staged, inbox, 0)
    stream_loan_repayment_mix(spark, inbox, odd.loans, state, ckpt)
    _move(staged, inbox, 1)
    _move(staged, inbox, 2)
    result = stream_loan_repayment_mix(spark, inbox, odd.loans, state, ckpt, max_files_per_trigger=1)
    fed = BankTables.of(spark, loans=odd.loans, loan_payments=spark.read.parquet(inbox))
    expected = M.loan_repayment_mix(fed)
    assert result.columns == expected.columns
    assert not diff_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    totals = IncrementalTotals(Warehouse(spark, scratch_dir), "sums", {"k": "bigint"}, {"n": "bigint"})
    batch = spark.createDataFrame([(1, 2), (None, 3)], "k long, n long")
    totals.merge(batch, 0)
    totals.merge(batch, 1)
    totals.merge(batch, 1)
    assert sorted((r.k, r.n) for r in totals.read().fillna(-1, ["k"]).collect()) == [(-1, 6), (1, 4)]


@pytest.mark.parametrize("table", ["account_transactions", "card_transactions"])
def test_rows_that_differ_by_a_microsecond_are_all_kept(spark, scratch_dir, table):
    source = read_parquet_table(spark, os.path.join(data_root(), "odd", f"{table}.parquet"), table).limit(1)
    at = [dt.datetime(2024, 1, 1, 9, 0, 0, us) for us in (1000, 1001, 1002, 1002)]
    inbox = os.path.join(scratch_dir, "inbox")
    for moment in at:
        source.withColumn("posted_at", F.lit(moment)).write.mode("append").parquet(inbox)
    stored = ingest_feed(spark, inbox, table, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt"))
    assert sorted(r.posted_at for r in stored.collect()) == at[:3]


def _until(holds, seconds: int = 60) -> None:
    end = time.time() + seconds
    while not holds():
        assert time.time() < end
        time.sleep(0.5)


def test_running_ingest_takes_in_new_files(spark, scratch_dir):
    staged, inbox, out = (os.path.join(scratch_dir, d) for d in ("staged", "inbox", "table"))
    os.makedirs(inbox)
    _split_feed(spark, "card_transactions", staged)
    _move(staged, inbox, 0)
    query = start_ingest(spark, inbox, "card_transactions", out, os.path.join(scratch_dir, "ckpt"), processingTime="1 second")
    try:
        query.processAllAvailable()
        first = stored_feed(spark, "card_transactions", out).count()
        _move(staged, inbox, 1)
        _until(lambda: stored_feed(spark, "card_transactions", out).count() > first > 0)
    finally:
        query.stop()


def test_running_satisfaction_stream_gives_current_figures_and_restarts(spark, scratch_dir):
    staged, inbox = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _split_feed(spark, "support_tickets", staged)
    odd = BankTables.parquet(spark, os.path.join(data_root(), "odd"))
    state, ckpt = Warehouse(spark, os.path.join(scratch_dir, "state")), os.path.join(scratch_dir, "ckpt")
    _move(staged, inbox, 0)
    live = stream_branch_satisfaction(spark, inbox, odd, state, ckpt, available_now=False)
    try:
        live.query.processAllAvailable()
        assert live.read().count() > 0
    finally:
        live.query.stop()
    _move(staged, inbox, 1)
    result = stream_branch_satisfaction(spark, inbox, odd, state, ckpt)
    fed = BankTables.of(spark, accounts=odd.accounts, customers=odd.customers, support_tickets=spark.read.parquet(inbox))
    counts = {r.branch_id: r.ticket_count for r in M.branch_satisfaction(fed).collect()}
    assert {r.branch_id: r.ticket_count for r in result.collect()} == counts
    with pytest.raises(ValueError, match="checkpoint"):
        stream_branch_satisfaction(spark, inbox, odd, state, os.path.join(scratch_dir, "another"))
