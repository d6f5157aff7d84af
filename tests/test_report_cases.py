"""Reports on small tables whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from branchlens.plans import analysis as A
from branchlens.plans import dashboard as D
from branchlens.plans import metrics as M
from branchlens.plans import reports as R
from branchlens.operators import z_score
from branchlens.sources import BankTables
from cases import branches, bundle, day, money


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_branch_per_state_keeps_tied_leaders(spark):
    t = bundle(
        spark,
        branches=branches(1, 2, 3) + [{"branch_id": 4, "state": None}],
        accounts=[
            {"account_id": 10, "branch_id": 1, "balance": money(300)},
            {"account_id": 11, "branch_id": 2, "balance": money(100)},
            {"account_id": 12, "branch_id": 2, "balance": money(200)},
            {"account_id": 13, "branch_id": 3, "balance": money(100)},
            {"account_id": 14, "branch_id": 3, "balance": None},
            {"account_id": 15, "branch_id": 4, "balance": None},
            {"account_id": 16, "branch_id": 9999, "balance": money(5000)},
            {"account_id": 17, "branch_id": None, "balance": money(5000)},
        ],
    )
    out = R.top_branch_per_state(t)
    assert rows(out, "branch_id", "total_balance", "balance_rank", "state") == [
        (1, money(300), 1, "MH"),
        (2, money(300), 1, "MH"),
        (4, None, 1, None),
    ]


def test_top_default_rate_needs_more_than_100_loans(spark):
    loans = []
    for i in range(100):
        loans.append({"loan_id": 1000 + i, "branch_id": 1, "status": "Defaulted" if i < 50 else "Closed"})
    for i in range(101):
        status = ["defaulted", "Written Off ", "Written off"][i % 3] if i < 10 else "Active"
        loans.append({"loan_id": 2000 + i, "branch_id": 2, "status": status})
    out = R.top_default_rate_branches(bundle(spark, loans=loans))
    assert rows(out, "branch_id", "loan_count", "default_rate") == [(2, 101, 9.9)]


def test_default_rate_denominators(spark):
    loans = [
        {"loan_id": 1, "branch_id": 1, "status": "Defaulted", "loan_amount": money(10)},
        {"loan_id": 2, "branch_id": 1, "status": None, "loan_amount": money(10)},
        {"loan_id": 3, "branch_id": 1, "status": "Closed", "loan_amount": None},
        {"loan_id": 4, "branch_id": 1, "status": "Closed", "loan_amount": None},
        {"loan_id": 5, "branch_id": 1, "status": "Active", "loan_amount": None},
        {"loan_id": 6, "branch_id": 2, "status": "Closed", "loan_amount": money(10)},
    ]
    t = bundle(spark, loans=loans, branches=branches(1, 2))
    by_status = M.branch_default_rate(t).where("branch_id = 1").first()
    assert (by_status.loan_count, by_status.status_count, by_status.bad_loans) == (5, 4, 1)
    assert by_status.default_rate == 25.0
    gap = R.same_city_default_gap(t).first()
    assert (gap.branch_id_1, gap.branch_id_2, gap.default_rate_1, gap.default_rate_2, gap.rate_gap) == (1, 2, 50.0, 0.0, 50.0)


def test_payroll_share_by_role_groups_spellings(spark):
    t = bundle(
        spark,
        branches=branches(1),
        employees=[
            {"employee_id": 1, "branch_id": 1, "role": "Teller", "salary": money(100)},
            {"employee_id": 2, "branch_id": 1, "role": "teller ", "salary": money(200)},
            {"employee_id": 3, "branch_id": 1, "role": "Manager", "salary": money(700)},
            {"employee_id": 4, "branch_id": 9999, "role": "Manager", "salary": money(900)},
        ],
    )
    out = rows(R.payroll_share_by_role(t), "role", "avg_salary", "payroll_share_pct", "total_salary_spend")
    assert out == [("Manager", 700.0, 70.0, money(1000)), ("Teller", 150.0, 30.0, money(1000))]


def test_two_attribution_rules(spark):
    t = bundle(
        spark,
        customers=[{"customer_id": 7}],
        accounts=[
            {"account_id": 1, "customer_id": 7, "branch_id": 1, "open_date": day("2019-03-01")},
            {"account_id": 2, "customer_id": 7, "branch_id": 2, "open_date": day("2020-01-01")},
            {"account_id": 3, "customer_id": 7, "branch_id": 2, "open_date": day("2020-05-01")},
        ],
    )
    assert rows(M.customer_most_used_branch(t), "customer_id", "branch_id", "account_count") == [(7, 2, 2)]
    assert rows(M.customer_primary_account(t), "customer_id", "account_id", "branch_id") == [(7, 1, 1)]
    assert rows(A.attribution_disagreement(t), "customer_id", "most_used_branch_id", "primary_branch_id") == [(7, 2, 1)]


def _satisfaction_tables(spark, extra_tickets=()):
    return bundle(
        spark,
        accounts=[
            {"account_id": 1, "customer_id": 10, "branch_id": 1},
            {"account_id": 2, "customer_id": 20, "branch_id": 2},
        ],
        support_tickets=[
            {"ticket_id": 1, "customer_id": 10, "satisfaction_score": 3},
            {"ticket_id": 2, "customer_id": 10, "satisfaction_score": 3},
            {"ticket_id": 3, "customer_id": 20, "satisfaction_score": 3},
            {"ticket_id": 4, "customer_id": 20, "satisfaction_score": 4},
            {"ticket_id": 5, "customer_id": 20, "satisfaction_score": None},
            *extra_tickets,
        ],
    )


def test_below_average_satisfaction_exact_and_truncated(spark):
    t = _satisfaction_tables(spark)
    assert rows(R.below_average_satisfaction(t), "branch_id", "avg_satisfaction") == [(1, 3.0)]
    assert R.below_average_satisfaction(t, integer_avg=True).count() == 0


def test_company_mean_includes_customers_without_accounts(spark):
    extra = [
        {"ticket_id": 6, "customer_id": 99, "satisfaction_score": 5},
        {"ticket_id": 7, "customer_id": 99, "satisfaction_score": 5},
    ]
    out = rows(R.below_average_satisfaction(_satisfaction_tables(spark, extra)), "branch_id", "avg_satisfaction")
    assert out == [(1, 3.0), (2, 3.5)]


def _staffing(spark, accounts_per_branch):
    ids = list(range(1, len(accounts_per_branch) + 1))
    accounts, n = [], 0
    for b, k in zip(ids, accounts_per_branch):
        for _ in range(k):
            n += 1
            accounts.append({"account_id": n, "branch_id": b})
    employees = [{"employee_id": 100 + b, "branch_id": b} for b in ids]
    return bundle(spark, branches=branches(*ids), employees=employees, accounts=accounts)


def test_staffing_status_bands(spark):
    out = rows(R.staffing_status(_staffing(spark, [1, 5, 5, 5, 9])), "branch_id", "status", "stddev_ratio")
    assert [s for _, s, _ in out] == ["Overstaffed", "Normal", "Normal", "Normal", "Understaffed"]
    assert math.isclose(out[0][2], math.sqrt(8))
    boundary = rows(R.staffing_status(_staffing(spark, [1, 2, 3])), "status")
    assert boundary == [("Normal",)] * 3
    single = rows(R.staffing_status(_staffing(spark, [4])), "status", "stddev_ratio")
    assert single == [("Normal", None)]


def test_milestone_counts_whole_days(spark):
    t = bundle(
        spark,
        branches=branches(1),
        loans=[
            {"loan_id": 1, "branch_id": 1, "loan_amount": money(50_000_000), "start_date": day("2020-01-01")},
            {"loan_id": 2, "branch_id": 1, "loan_amount": money(1_000_000), "start_date": day("2020-01-02")},
            {"loan_id": 3, "branch_id": 1, "loan_amount": money(2_000_000), "start_date": day("2020-01-02")},
        ],
    )
    assert rows(R.loan_milestone_date(t), "branch_id", "crossing_date", "cumulative_amount") == [
        (1, day("2020-01-02"), money(53_000_000))
    ]
    cum = rows(M.cumulative_originations(t), "loan_id", "cumulative_amount")
    assert cum == [(1, money(50_000_000)), (2, money(53_000_000)), (3, money(53_000_000))]


def test_smallest_total_versus_first_crossing(spark):
    t = bundle(
        spark,
        branches=branches(1, 2),
        loans=[
            {"loan_id": 1, "branch_id": 1, "loan_amount": money(60_000_000), "start_date": day("2020-01-01")},
            {"loan_id": 2, "branch_id": 1, "loan_amount": money(-5_000_000), "start_date": day("2020-01-02")},
            {"loan_id": 3, "branch_id": 2, "loan_amount": money(10), "start_date": day("2020-01-02")},
        ],
    )
    assert rows(R.loan_milestone_date(t), "crossing_date", "cumulative_amount") == [(day("2020-01-02"), money(55_000_000))]
    assert rows(A.first_crossing_by_time(t), "crossing_date", "cumulative_amount") == [(day("2020-01-01"), money(60_000_000))]
    milestone = rows(D.dash_milestone_branches(t), "branch_id", "crossed")
    assert milestone == [(1, True), (2, False)]


def test_same_city_gap_from_unrounded_rates(spark):
    loans = []
    for b, bad in ((1, 1), (2, 2)):
        for i in range(3):
            loans.append({"loan_id": b * 10 + i, "branch_id": b, "loan_amount": money(1), "status": "Defaulted" if i < bad else "Closed"})
    t = bundle(
        spark,
        branches=[
            {"branch_id": 1, "city": "Pune", "state": "MH"},
            {"branch_id": 2, "city": "pune ", "state": "KA"},
            {"branch_id": 3, "city": None, "state": "KA"},
        ],
        loans=loans + [{"loan_id": 99, "branch_id": 3, "loan_amount": money(1), "status": "Closed"}],
    )
    out = rows(R.same_city_default_gap(t), "branch_id_1", "branch_id_2", "city", "default_rate_1", "default_rate_2", "rate_gap")
    assert out == [(1, 2, "Pune", 33.33, 66.67, 33.33)]


def test_tenure_signal_labels(spark):
    # (tenure in years, default rate): (9, 10), (1, 30), (9, 30), (1, 10); means 5 and 20.
    as_of = day("2026-01-01")
    employees, loans = [], []
    for b, (years, bad) in enumerate([(9, 1), (1, 3), (9, 3), (1, 1)], start=1):
        hire = as_of - dt.timedelta(days=round(years * 365.25))
        employees.append({"employee_id": 100 + b, "branch_id": b, "hire_date": hire})
        for i in range(10):
            loans.append({"loan_id": b * 100 + i, "branch_id": b, "status": "Defaulted" if i < bad else "Closed"})
    t = bundle(spark, employees=employees, loans=loans)
    out = rows(R.tenure_default_signal(t, as_of), "branch_id", "signal", "default_rate")
    assert [s for _, s, _ in out] == ["Hypothesis Holds", "Hypothesis Fails", "Low tenure branch", "Low tenure branch"]
    quads = rows(A.tenure_default_quadrants(t, as_of), "branch_id", "quadrant")
    assert [q for _, q in quads] == [
        "high_tenure_low_default", "low_tenure_high_default", "high_tenure_high_default", "low_tenure_low_default"
    ]


def test_peak_month_separates_years(spark):
    t = bundle(
        spark,
        accounts=[{"account_id": 1, "branch_id": 5}],
        account_transactions=[
            {"txn_id": 1, "account_id": 1, "txn_date": day("2020-01-10"), "amount": money(60)},
            {"txn_id": 2, "account_id": 1, "txn_date": day("2021-01-03"), "amount": money(30)},
            {"txn_id": 3, "account_id": 1, "txn_date": day("2021-01-20"), "amount": money(30)},
            {"txn_id": 4, "account_id": 1, "txn_date": day("2021-02-01"), "amount": money(100)},
            {"txn_id": 5, "account_id": 404, "txn_date": day("2021-03-01"), "amount": money(1000)},
            {"txn_id": 6, "account_id": None, "txn_date": day("2021-03-01"), "amount": money(1000)},
        ],
    )
    assert rows(R.peak_transaction_month(t), "branch_id", "txn_month", "amount") == [(5, day("2021-02-01"), money(100))]


def test_integer_mean_z_score(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 4)], "k long, v long")
    truncated = dict((r.k, r.z) for r in z_score(df, "v", "z", integer_mean=True).collect())
    exact = dict((r.k, r.z) for r in z_score(df, "v", "z").collect())
    assert truncated[2] == 0.0
    assert math.isclose(exact[2], -0.218218, abs_tol=1e-6)


def test_fraud_rate_orphans_shape_z_scores(spark):
    cards = [{"card_id": 1, "account_id": 11}, {"card_id": 2, "account_id": 12}, {"card_id": 3, "account_id": 404}]
    accounts = [{"account_id": 11, "branch_id": 1}, {"account_id": 12, "branch_id": 2}]
    txns = [
        {"card_txn_id": 1, "card_id": 1, "is_fraud": 0},
        {"card_txn_id": 2, "card_id": 1, "is_fraud": None},
        {"card_txn_id": 3, "card_id": 2, "is_fraud": 1},
        {"card_txn_id": 4, "card_id": 2, "is_fraud": 0},
        {"card_txn_id": 5, "card_id": 3, "is_fraud": 1},
        {"card_txn_id": 6, "card_id": None, "is_fraud": 1},
        {"card_txn_id": 6, "card_id": None, "is_fraud": 1},
    ]
    t = bundle(spark, cards=cards, accounts=accounts, card_transactions=txns)
    rates = rows(M.branch_fraud_rate(t).fillna(-1, ["branch_id"]), "branch_id", "txn_count", "flagged", "fraud_rate")
    assert rates == [(-1, 3, 3, 100.0), (1, 2, 0, 0.0), (2, 2, 1, 50.0)]
    z = dict((r.branch_id, r.z) for r in z_score(M.branch_fraud_rate(t), "fraud_rate", "z").collect())
    assert (z[1], z[2]) == (-1.0, 0.0)


def test_composite_score_needs_all_five_measures(spark):
    accounts, customers, tickets, cards, txns, loans = [], [], [], [], [], []
    for b in (1, 2, 3, 4):
        for i in range(b):
            aid = b * 100 + i
            accounts.append({"account_id": aid, "customer_id": aid, "branch_id": b, "open_date": day("2020-01-01")})
            customers.append({"customer_id": aid})
            cards.append({"card_id": aid, "account_id": aid})
            txns.append({"card_txn_id": aid, "card_id": aid, "is_fraud": int(i == 0 and b % 2 == 0)})
            loans.append({"loan_id": aid, "branch_id": b, "loan_amount": money(1000 * b + i), "status": "Defaulted" if i == 1 else "Closed"})
        if b != 4:
            tickets.append({"ticket_id": b, "customer_id": b * 100, "satisfaction_score": b})
    t = bundle(spark, accounts=accounts, customers=customers, support_tickets=tickets, cards=cards, card_transactions=txns, loans=loans)
    card = M.branch_scorecard(t)
    assert sorted(r.branch_id for r in card.collect()) == [1, 2, 3]
    out = R.composite_branch_score(t)
    assert out.count() == 6
    assert sorted({r.branch_id for r in out.collect()}) == [1, 2, 3]


def test_loan_officer_shortfall_percentile(spark):
    employees, loans = [], []
    # ratios 1, 2, 4, 8 officers per 100 active loans: (officers, active) = (1,100),(2,100),(4,100),(8,100)
    for b, officers in enumerate([1, 2, 4, 8], start=1):
        for i in range(officers):
            employees.append({"employee_id": b * 1000 + i, "branch_id": b, "role": "Loan Officer" if i % 2 else "loan officer "})
        for i in range(100):
            loans.append({"loan_id": b * 1000 + i, "branch_id": b, "status": "Active" if i % 2 else "active"})
    t = bundle(spark, employees=employees, loans=loans)
    out = rows(R.loan_officer_shortfall(t), "branch_id", "officers_per_100_loans", "p25")
    assert out == [(1, 1.0, 1.75)]
    employees.append({"employee_id": 9, "branch_id": 5, "role": "Teller"})
    loans.append({"loan_id": 9, "branch_id": 5, "status": "Closed"})
    again = rows(R.loan_officer_shortfall(bundle(spark, employees=employees, loans=loans)), "branch_id", "p25")
    assert again == [(1, 1.75)]


def test_opening_decline_skips_or_fills_empty_months(spark):
    accounts, n = [], 0
    for month, k in ((1, 5), (2, 4), (4, 1)):
        for _ in range(k):
            n += 1
            accounts.append({"account_id": n, "branch_id": 1, "open_date": day(f"2021-{month:02d}-15")})
    accounts.append({"account_id": 500, "branch_id": 2, "open_date": day("2021-01-01")})
    t = bundle(spark, accounts=accounts)
    assert rows(R.steepest_opening_decline(t), "branch_id", "year", "month", "steepest_decline") == [(1, 2021, 4, -3)]
    assert rows(A.gap_filled_opening_decline(t), "branch_id", "year", "month", "steepest_decline") == [(1, 2021, 3, -4)]


def test_opening_decline_positive_when_never_falling(spark):
    accounts = [{"account_id": 1, "branch_id": 1, "open_date": day("2021-01-01")}]
    accounts += [{"account_id": 10 + i, "branch_id": 1, "open_date": day("2021-02-01")} for i in range(3)]
    accounts += [{"account_id": 20, "branch_id": 1, "open_date": None}]
    t = bundle(spark, accounts=accounts)
    # NULL dates form the first group (1), then January (1, delta 0), February (3, delta +2).
    assert rows(R.steepest_opening_decline(t), "branch_id", "year", "month", "steepest_decline") == [(1, 2021, 1, 0)]


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_reports_on_empty_tables(spark, name):
    out = R.REPORTS[name](bundle(spark))
    assert out.count() == 0
    assert len(out.columns) >= 2


@pytest.mark.parametrize("name", sorted(D.DATASETS))
def test_dashboard_on_empty_tables(spark, name):
    out = D.DATASETS[name](bundle(spark))
    expected = 1 if name == "dash_account_kpis" else 0
    assert out.count() == expected


def test_kpis_on_empty_table(spark):
    row = D.dash_account_kpis(bundle(spark)).first()
    assert (row.account_count, row.customer_count, row.branch_count, row.total_balance, row.avg_balance) == (0, 0, 0, None, None)


def test_slice_filters_finished_dataset(spark):
    t = bundle(spark, branches=branches(1, 2, 30), accounts=[{"account_id": 1, "branch_id": 30}])
    full = D.dash_accounts_per_branch(t)
    assert rows(D.dash_branch_slice(full, [2, 30, 77]), "branch_id", "account_count") == [(2, 0), (30, 1)]
    assert D.dash_branch_slice(full, []).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    t = _staffing(spark, [1, 5, 5, 5, 9, 2, 7])
    base = rows(R.staffing_status(t), "branch_id", "status")
    spread = {n: t.table(n).repartition(7) for n in ("branches", "employees", "accounts")}
    again = rows(R.staffing_status(BankTables.of(spark, **spread)), "branch_id", "status")
    assert base == again


def test_loan_repayment_mix_rolls_payments_up_to_loan_branches(spark):
    loans = [
        {"loan_id": 1, "branch_id": 1},
        {"loan_id": 2, "branch_id": 1},
        {"loan_id": 3, "branch_id": 2},
        {"loan_id": 4, "branch_id": None},
    ]
    payments = [
        {"payment_id": 10, "loan_id": 1, "amount": money(100), "payment_status": "Paid"},
        {"payment_id": 10, "loan_id": 1, "amount": money(100), "payment_status": "Paid"},
        {"payment_id": 11, "loan_id": 1, "amount": money(50), "payment_status": "late "},
        {"payment_id": 12, "loan_id": 2, "amount": None, "payment_status": "BOUNCED"},
        {"payment_id": 13, "loan_id": 2, "amount": money(5), "payment_status": None},
        {"payment_id": 14, "loan_id": 3, "amount": money(7), "payment_status": "Partial"},
        {"payment_id": 15, "loan_id": 3, "amount": money(1), "payment_status": "Refunded"},
        {"payment_id": 16, "loan_id": 4, "amount": money(2), "payment_status": "Paid"},
        {"payment_id": 17, "loan_id": 99, "amount": money(3), "payment_status": "Late"},
        {"payment_id": 18, "loan_id": None, "amount": money(4), "payment_status": "Paid"},
    ]
    out = M.loan_repayment_mix(bundle(spark, loans=loans, loan_payments=payments))
    cols = ("branch_id", "payment_count", "status_count", "paid", "late", "bounced", "partial", "amount_repaid")
    got = {r["branch_id"]: r for r in out.collect()}
    assert tuple(got[1][c] for c in cols) == (1, 5, 4, 2, 1, 1, 0, money(255))
    assert tuple(got[2][c] for c in cols) == (2, 2, 2, 0, 0, 0, 1, money(8))
    assert tuple(got[None][c] for c in cols) == (None, 3, 3, 2, 1, 0, 0, money(9))
    assert got[1]["paid_share"] == 50.0 and got[1]["bounced_share"] == 25.0
    assert got[2]["partial_share"] == 50.0 and got[2]["paid_share"] == 0.0
    assert math.isclose(got[None]["paid_share"], 200 / 3)
    assert len(got) == 3


def test_monthly_repayment_mix_splits_by_payment_month(spark):
    loans = [{"loan_id": 1, "branch_id": 1}, {"loan_id": 2, "branch_id": 1}]
    payments = [
        {"payment_id": 10, "loan_id": 1, "payment_date": day("2025-01-31"), "amount": money(10), "payment_status": "Paid"},
        {"payment_id": 11, "loan_id": 2, "payment_date": day("2025-01-01"), "amount": money(20), "payment_status": "Late"},
        {"payment_id": 12, "loan_id": 1, "payment_date": day("2025-02-01"), "amount": money(30), "payment_status": "Bounced"},
        {"payment_id": 13, "loan_id": 2, "payment_date": None, "amount": money(40), "payment_status": "Paid"},
        {"payment_id": 14, "loan_id": 7, "payment_date": day("2025-02-15"), "amount": money(50), "payment_status": "partial"},
    ]
    out = M.monthly_repayment_mix(bundle(spark, loans=loans, loan_payments=payments))
    got = {(r["branch_id"], r["payment_month"]): r for r in out.collect()}
    assert set(got) == {(1, day("2025-01-01")), (1, day("2025-02-01")), (1, None), (None, day("2025-02-01"))}
    jan = got[(1, day("2025-01-01"))]
    assert (jan["payment_count"], jan["paid"], jan["late"], jan["amount_repaid"]) == (2, 1, 1, money(30))
    assert jan["late_share"] == 50.0
    assert got[(1, day("2025-02-01"))]["bounced_share"] == 100.0
    assert got[(1, None)]["amount_repaid"] == money(40)
    assert got[(None, day("2025-02-01"))]["partial"] == 1
