"""Profiles, statements, dormant accounts, arrears and theft points on hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from branchlens.plans import holdings as H
from branchlens.plans.purchases import card_theft_points
from cases import bundle, day, money


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_several_accounts_cards_and_loans_do_not_multiply_each_other(spark):
    late = dt.datetime(2024, 5, 1, 12)
    t = bundle(
        spark, customers=[{"customer_id": 1}, {"customer_id": 2}],
        accounts=[{"account_id": 10, "customer_id": 1, "balance": money(5)}, {"account_id": 11, "customer_id": 1, "balance": money(7)}, {"account_id": 12, "customer_id": None}],
        cards=[{"card_id": 20, "account_id": 10}, {"card_id": 21, "account_id": 10}, {"card_id": 22, "account_id": 11}, {"card_id": 23, "account_id": None}],
        card_transactions=[{"card_txn_id": i, "card_id": c, "txn_ts": ts} for i, (c, ts) in enumerate([(20, late), (20, None), (22, dt.datetime(2024, 1, 1)), (23, late), (None, late)])],
        loans=[{"loan_id": 30, "customer_id": 1, "loan_amount": money(100)}, {"loan_id": 31, "customer_id": 1}], support_tickets=[{"ticket_id": 1, "customer_id": 1}] * 3,
    )
    assert rows(H.customer_profile(t)) == [(1, 2, money(12), 3, 3, late, 2, money(100), 3), (2, 0, None, 0, 0, None, 0, None, 0)]


def test_dormant_on_edge_dates_and_without_transactions(spark):
    account = lambda i, opened, status="Active": {"account_id": i, "account_status": status, "open_date": opened and day(opened)}
    txn = lambda i, on: {"txn_id": i, "account_id": i, "txn_date": on and day(on)}
    t = bundle(
        spark, accounts=[account(1, "2010-01-01"), account(2, "2010-01-01"), account(3, "2022-12-31", "active "), account(4, "2023-01-01"), account(5, None), account(6, "2010-01-01", "Closed"), account(7, "2010-01-01")],
        account_transactions=[txn(1, "2022-12-31"), txn(2, "2023-01-01"), txn(5, None), txn(7, None)],
    )
    assert {r.account_id: r.last_txn_date for r in H.dormant_accounts(t).collect()} == {1: day("2022-12-31"), 3: None, 5: None, 7: None}


def test_statements_follow_each_other_back_from_the_balance(spark):
    txn = lambda i, on, kind, amount, account=1: {"txn_id": i, "account_id": account, "txn_date": on and day(on), "txn_type": kind, "amount": None if amount is None else money(amount)}
    t = bundle(
        spark, accounts=[{"account_id": 1, "balance": money(100)}, {"account_id": 2}],
        account_transactions=[
            txn(1, "2024-01-05", "Credit", 50), txn(1, "2024-01-05", "Credit", 50), txn(2, "2024-01-31", "fee ", 2), txn(3, "2024-03-01", "Reversal", -10), txn(4, "2024-03-09", "DEBIT", 5),
            txn(5, None, "Credit", 1), txn(6, "2024-03-09", "Other", 1), txn(7, "2024-03-09", None, 1), txn(8, "2024-03-09", "Credit", None), txn(9, "2024-02-02", "Debit", 3, 2), txn(10, "2024-02-02", "Debit", 3, 99),
        ],
    )
    assert rows(H.account_statements(t)) == sorted([
        (1, day("2024-01-01"), money(67), money(50), money(2), money(115), 2), (1, day("2024-03-01"), money(115), money(-10), money(5), money(100), 2),
        (2, day("2024-02-01"), None, money(0), money(3), None, 1),
    ], key=str)


def test_arrears_by_hand(spark):
    loan = lambda i, start, rate=0.0, amount=1200, term=12, status="Active": {
        "loan_id": i, "status": status, "start_date": start and day(start), "interest_rate": rate, "loan_amount": None if amount is None else money(amount), "term_months": term}
    pay = lambda i, loan_id, amount, on="2024-06-01", status="Paid": {"payment_id": i, "loan_id": loan_id, "amount": None if amount is None else money(amount), "payment_date": on and day(on), "payment_status": status}
    t = bundle(
        spark,
        loans=[loan(1, "2024-08-31"), loan(2, "2024-12-02"), loan(3, "2010-01-01", status="active "), loan(4, "2024-01-01", 12.0), loan(5, None), loan(6, "2024-11-30", None, None), loan(7, "2024-01-01", status="Closed"), loan(8, "2025-06-01"), loan(9, "2024-01-01", term=None)],
        loan_payments=[pay(1, 1, 150), pay(1, 1, 150), pay(2, 1, 10, None, None), pay(3, 1, 99, status="bounced "), pay(4, 1, 99, "2025-01-02"), pay(5, 1, None), pay(6, None, 5), pay(7, 3, 2000, "2025-01-01")],
    )
    found = {r.loan_id: r for r in H.loan_arrears(t).collect()}
    assert {i: r.instalments_due for i, r in found.items()} == {1: 4, 2: 0, 3: 12, 4: 12, 5: None, 6: 1, 8: 0, 9: None}
    assert tuple(found[1])[2:] == (100.0, 4, 400.0, money(160), 240.0)
    assert found[3].arrears == -800 and found[5].instalment == 100 and found[5].arrears is None and found[6].instalment is None and found[9].instalment is None
    assert found[4].instalment == pytest.approx(106.61854641, abs=1e-8)


def test_month_end_instalments(spark):
    t = bundle(spark, loans=[{"loan_id": 1, "status": "Active", "start_date": day("2024-01-31"), "term_months": 12}])
    due = lambda on: H.loan_arrears(t, day(on)).first().instalments_due
    assert [due(d) for d in ("2024-02-28", "2024-02-29", "2024-03-30", "2024-03-31", "2024-04-30", "2030-01-01")] == [0, 1, 1, 2, 3, 12]


def test_theft_points(spark):
    at = lambda d, s=0: dt.datetime(2024, 1, 1) + dt.timedelta(days=d, seconds=s)
    buy = lambda card, ts, merchant, fraud=0: {"card_txn_id": 1, "card_id": card, "txn_ts": ts, "merchant_name": merchant, "is_fraud": fraud}
    t = bundle(spark, card_transactions=[
        buy(1, at(0), " SHOP "), buy(1, at(5), "shop"), buy(1, at(30), "Mall", 1), buy(1, at(31), "shop"), buy(2, at(0), "Shop"), buy(2, at(0), "Shop"),
        buy(3, at(0), "shop"), buy(3, at(30, 1), None, 1), buy(None, at(0), "shop"), buy(4, None, "shop", 1), buy(5, at(9), None),
    ])
    assert rows(card_theft_points(t)) == [("shop", 3, 1, pytest.approx(100 / 3))]
