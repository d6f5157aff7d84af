"""The loan status feed: history, monthly default rates and the running stream."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from branchlens.plans import loan_status as L
from branchlens.sources import BankTables, Warehouse
from branchlens.streaming import loan_status, stream_loan_default_rate
from cases import bundle, day
from compare import compare, diff_rows
from conftest import data_root
from branchlens.plans.sql import reference_sql


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def change(change_id, loan, branch, status, changed, posted=None):
    return {"change_id": change_id, "loan_id": loan, "branch_id": branch, "status": status,
            "changed_at": changed and at(changed), "posted_at": at(posted) if posted else changed and at(changed)}


CHANGES = [
    change(1, 1, 10, "Active", "2024-01-05"),
    change(2, 1, 10, "active ", "2024-01-20"),  # the same status, spelled otherwise
    change(3, 1, 10, "Defaulted", "2024-03-02", "2024-04-10"),
    change(4, 1, 20, "Defaulted", "2024-05-09"),
    change(5, 1, 20, "Active", "2024-05-09", "2024-05-08"),  # the same instant, posted earlier
    change(6, 2, None, None, "2024-01-31T23:59:59.999999"),
    change(7, 2, None, "Closed", "2024-03-01"),
    change(8, None, 10, "Active", "2023-01-01"),
    change(9, 3, 10, "Active", None),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_history_by_hand(spark):
    found = sorted(rows(L.loan_status_history(bundle(spark, loan_status_changes=CHANGES))), key=lambda r: (r[0], r[3]))
    assert found == [
        (1, "Active", 10, at("2024-01-05"), at("2024-03-02")),
        (1, "Defaulted", 10, at("2024-03-02"), at("2024-05-09")),
        (1, "Defaulted", 20, at("2024-05-09"), None),
        (2, None, None, at("2024-01-31T23:59:59.999999"), at("2024-03-01")),
        (2, "Closed", None, at("2024-03-01"), None),
    ]


def test_shuffled_and_doubled_feed_gives_the_same_results(spark):
    again = CHANGES * 2
    random.Random(3).shuffle(again)
    plain, mixed = bundle(spark, loan_status_changes=CHANGES), bundle(spark, loan_status_changes=again)
    for result in (L.loan_status_history, L.branch_default_history, L.loans_by_branch):
        assert not diff_rows(rows(result(mixed)), rows(result(plain))), result.__name__


def test_monthly_default_rates_by_hand(spark):
    found = {(r.month, r.branch_id): tuple(r)[2:] for r in L.branch_default_history(bundle(spark, loan_status_changes=CHANGES)).collect()}
    assert found == {
        (day("2024-01-01"), 10): (1, 1, 0, 0.0), (day("2024-01-01"), None): (1, 0, 0, None),
        (day("2024-02-01"), 10): (1, 1, 0, 0.0), (day("2024-02-01"), None): (1, 0, 0, None),
        (day("2024-03-01"), 10): (1, 1, 1, 100.0), (day("2024-03-01"), None): (1, 1, 0, 0.0),
        (day("2024-04-01"), 10): (1, 1, 1, 100.0), (day("2024-04-01"), None): (1, 1, 0, 0.0),
        (day("2024-05-01"), 20): (1, 1, 1, 100.0), (day("2024-05-01"), None): (1, 1, 0, 0.0),
    }


def test_months_are_utc_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    t = bundle(spark, loan_status_changes=[change(1, 1, 10, "Active", "2024-01-31T20:00:00")])
    micros = t.loan_status_changes.selectExpr("unix_micros(changed_at)").first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        moment = dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc)
        assert [r.month for r in L.branch_default_history(t).collect()] == [moment.date().replace(day=1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_feed(spark, scratch_dir):
    t = bundle(spark)
    assert rows(L.branch_default_history(t)) == rows(L.loans_by_branch(t)) == []
    stored = L.store_loan_status_history(t, Warehouse(spark, scratch_dir))
    assert rows(stored) == [] and stored.columns == ["loan_id", "status", "branch_id", "valid_from", "valid_to"]


def test_history_replaces_the_stored_copy(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    assert L.store_loan_status_history(bundle(spark, loan_status_changes=CHANGES[:1]), wh).count() == 1
    assert L.store_loan_status_history(bundle(spark, loan_status_changes=CHANGES), wh).count() == 5
    assert wh.read("loan_status_history").count() == 5


def _deliver(spark, folder: str, changes) -> None:
    changes.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_stream_equals_batch_after_late_and_repeated_rows_and_restarts(spark, scratch_dir, order):
    odd = BankTables.parquet(spark, os.path.join(data_root(), "odd")).loan_status_changes.where("change_id is not null")
    inbox, state, checkpoint = (os.path.join(scratch_dir, d) for d in ("inbox", "state", "checkpoint"))
    for part in order:
        _deliver(spark, inbox, odd.where(f"change_id % 3 = {part}"))
        _deliver(spark, inbox, odd.where(f"change_id % 6 = {part}"))  # some come twice
        result = stream_loan_default_rate(spark, inbox, Warehouse(spark, state), checkpoint, max_files_per_trigger=1)
        so_far = BankTables.of(spark, loan_status_changes=spark.read.parquet(inbox))
        assert not diff_rows(rows(result), rows(L.loans_by_branch(so_far)))
    whole = os.path.join(data_root(), "odd")
    assert not compare(result, whole, reference_sql()["stream_loan_default_rate"])


def test_stream_is_readable_while_it_runs(spark, scratch_dir):
    inbox, state, checkpoint = (os.path.join(scratch_dir, d) for d in ("inbox", "state", "checkpoint"))
    _deliver(spark, inbox, bundle(spark, loan_status_changes=CHANGES[:3]).loan_status_changes)
    live = stream_loan_default_rate(spark, inbox, Warehouse(spark, state), checkpoint, available_now=False)
    try:
        live.query.processAllAvailable()
        assert rows(live.read()) == [(10, 1, 1, 1, 100.0)]
    finally:
        live.query.stop()
    _deliver(spark, inbox, bundle(spark, loan_status_changes=CHANGES[3:]).loan_status_changes)
    result = stream_loan_default_rate(spark, inbox, Warehouse(spark, state), checkpoint)
    assert not diff_rows(rows(result), [(20, 1, 1, 1, 100.0), (None, 1, 1, 0, 0.0)])


def test_stream_hands_python_one_column_for_each_change(spark, scratch_dir, monkeypatch):
    seen = os.path.join(scratch_dir, "seen")
    os.mkdir(seen)
    corrections = loan_status._corrections

    def recording(key, batches, state):
        def noted():
            for batch in batches:
                open(os.path.join(seen, "+".join(sorted(c for c in batch.columns if c != "loan_id"))), "w").close()
                yield batch

        yield from corrections(key, noted(), state)

    monkeypatch.setattr(loan_status, "_corrections", recording)
    large, when = 2**53 + 1, "2024-01-05"
    changes = [change(large, 1, large, "Defaulted", when), change(large + 1, 1, None, "Active", when), change(large + 2, 2, large, None, when)]
    inbox, state, checkpoint = (os.path.join(scratch_dir, d) for d in ("inbox", "state", "checkpoint"))
    _deliver(spark, inbox, bundle(spark, loan_status_changes=changes).loan_status_changes)
    result = stream_loan_default_rate(spark, inbox, Warehouse(spark, state), checkpoint)
    assert not diff_rows(rows(result), [(None, 1, 1, 0, 0.0), (large, 1, 0, 0, None)])
    assert os.listdir(seen) == ["change"]
