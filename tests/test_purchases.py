"""Unusual card purchases, with busy cards cut into slices and not."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest

from branchlens.plans.purchases import unusual_card_purchases
from branchlens.plans.sql import reference_sql
from branchlens.sources import BankTables
from cases import bundle, money
from compare import compare, diff_rows
from conftest import data_root


def purchase(i, card, at, amount, currency="INR"):
    return {"card_txn_id": i, "card_id": card, "txn_ts": at, "amount": amount, "currency": currency}


def by_hand(records, at_least, deviations=3.0):
    """Every purchase against all strictly earlier ones of its card and currency."""
    out, distinct = [], {tuple(r.items()): r for r in records}.values()
    usable = [r for r in distinct if None not in (r["card_id"], r["txn_ts"], r["amount"])]
    same = lambda r: (r["card_id"], r["currency"] and r["currency"].rstrip(" ").lower())
    for r in usable:
        before = [float(o["amount"]) for o in usable if same(o) == same(r) and o["txn_ts"] < r["txn_ts"]]
        if len(before) >= at_least:
            mean, sd = statistics.fmean(before), statistics.stdev(before)
            if float(r["amount"]) > mean + deviations * sd:
                out.append((r["card_txn_id"], r["card_id"], r["txn_ts"], float(r["amount"]), len(before), mean, sd))
    return out


@pytest.mark.parametrize("busy", [10**6, 0])
def test_equals_brute_force_with_ties_in_time(spark, busy):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    records = [
        purchase(i, rng.choice([1, 1, 1, 2, None]), start + dt.timedelta(minutes=20 * rng.randrange(60)),
                 money(rng.choice([10, 11, 12, 500])), rng.choice(["INR", "inr ", None]))
        for i in range(300)
    ]
    records += records[:40] + [purchase(900, 1, None, money(1)), purchase(901, 1, start, None)]
    found = unusual_card_purchases(bundle(spark, card_transactions=records), at_least=5, deviations=1.5, busy_purchases=busy)
    expected = by_hand(records, 5, 1.5)
    assert len(expected) > 10 and not diff_rows([tuple(r) for r in found.collect()], expected)


def test_large_amounts_do_not_overflow(spark):
    start = dt.datetime(2024, 1, 1)
    amounts = [9 * 10**15 - i % 2 for i in range(300)] + [9.9 * 10**15]
    records = [purchase(i, 1, start + dt.timedelta(hours=i), money(int(a))) for i, a in enumerate(amounts)]
    for busy in (10**6, 0):
        found = unusual_card_purchases(bundle(spark, card_transactions=records), busy_purchases=busy).collect()
        assert [r.card_txn_id for r in found if r.earlier_count == 300] == [300]


def test_sliced_busy_cards_match_the_reference_sql(spark):
    odd = os.path.join(data_root(), "odd")
    found = unusual_card_purchases(BankTables.parquet(spark, odd), busy_purchases=10)
    assert not compare(found, odd, reference_sql()["unusual_card_purchases"])


def test_no_purchases(spark):
    assert unusual_card_purchases(bundle(spark)).collect() == []
