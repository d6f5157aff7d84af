"""Runnable jobs: each binds one query to a folder of Parquet tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the bank
tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs that store
tables or keep streaming progress write below the session's warehouse folder
(:func:`branchlens.session.warehouse_dir`), in a sub-folder derived from
``data_dir`` so that different inputs never share stored state.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from branchlens.plans import analysis as A
from branchlens.plans import dashboard as D
from branchlens.plans import default_scores
from branchlens.plans import forecast
from branchlens.plans import holdings
from branchlens.plans import loan_status as L
from branchlens.plans import metrics as M
from branchlens.plans import purchases
from branchlens.plans import quality as Q
from branchlens.plans import reports as R
from branchlens.plans import tables as TB
from branchlens.session import warehouse_dir
from branchlens.sources import BankTables, Warehouse
from branchlens.sources.tables import table_path
from branchlens import streaming as S


def _t(spark: SparkSession, data_dir: str) -> BankTables:
    return BankTables.parquet(spark, data_dir)


def _area(spark: SparkSession, data_dir: str, purpose: str) -> str:
    place = data_dir if "://" in data_dir or data_dir.startswith("file:") else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/{purpose}-{digest}"


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that stores tables loaded from ``source_dir`` and results computed from them."""
    return Warehouse(spark, _area(spark, source_dir, "bank"))


# Reports ---------------------------------------------------------------------
def top_branch_per_state(spark, data_dir): return R.top_branch_per_state(_t(spark, data_dir))
def top_default_rate_branches(spark, data_dir): return R.top_default_rate_branches(_t(spark, data_dir))
def payroll_share_by_role(spark, data_dir): return R.payroll_share_by_role(_t(spark, data_dir))
def below_average_satisfaction(spark, data_dir): return R.below_average_satisfaction(_t(spark, data_dir))
def staffing_status(spark, data_dir): return R.staffing_status(_t(spark, data_dir))
def loan_milestone_date(spark, data_dir): return R.loan_milestone_date(_t(spark, data_dir))
def same_city_default_gap(spark, data_dir): return R.same_city_default_gap(_t(spark, data_dir))
def tenure_default_signal(spark, data_dir): return R.tenure_default_signal(_t(spark, data_dir))
def peak_transaction_month(spark, data_dir): return R.peak_transaction_month(_t(spark, data_dir))
def composite_branch_score(spark, data_dir): return R.composite_branch_score(_t(spark, data_dir))
def loan_officer_shortfall(spark, data_dir): return R.loan_officer_shortfall(_t(spark, data_dir))
def steepest_opening_decline(spark, data_dir): return R.steepest_opening_decline(_t(spark, data_dir))


# Metrics ---------------------------------------------------------------------
def branch_balance(spark, data_dir): return M.branch_balance(_t(spark, data_dir))
def branch_account_count(spark, data_dir): return M.branch_account_count(_t(spark, data_dir))
def branch_headcount(spark, data_dir): return M.branch_headcount(_t(spark, data_dir))
def role_payroll(spark, data_dir): return M.role_payroll(_t(spark, data_dir))
def branch_payroll(spark, data_dir): return M.branch_payroll(_t(spark, data_dir))
def branch_loan_total(spark, data_dir): return M.branch_loan_total(_t(spark, data_dir))
def loan_repayment_mix(spark, data_dir): return M.loan_repayment_mix(_t(spark, data_dir))
def monthly_repayment_mix(spark, data_dir): return M.monthly_repayment_mix(_t(spark, data_dir))
def accounts_per_employee(spark, data_dir): return M.accounts_per_employee(_t(spark, data_dir))
def branch_tenure(spark, data_dir): return M.branch_tenure(_t(spark, data_dir))
def branch_default_rate(spark, data_dir): return M.branch_default_rate(_t(spark, data_dir))
def cumulative_originations(spark, data_dir): return M.cumulative_originations(_t(spark, data_dir))
def loan_officer_coverage(spark, data_dir): return M.loan_officer_coverage(_t(spark, data_dir))
def customer_most_used_branch(spark, data_dir): return M.customer_most_used_branch(_t(spark, data_dir))
def customer_primary_account(spark, data_dir): return M.customer_primary_account(_t(spark, data_dir))
def branch_satisfaction(spark, data_dir): return M.branch_satisfaction(_t(spark, data_dir))
def branch_fraud_rate(spark, data_dir): return M.branch_fraud_rate(_t(spark, data_dir))
def monthly_transaction_volume(spark, data_dir): return M.monthly_transaction_volume(_t(spark, data_dir))
def monthly_account_openings(spark, data_dir): return M.monthly_account_openings(_t(spark, data_dir))
def branch_scorecard(spark, data_dir): return M.branch_scorecard(_t(spark, data_dir))


# Dashboard -------------------------------------------------------------------
def dash_account_kpis(spark, data_dir): return D.dash_account_kpis(_t(spark, data_dir))
def dash_account_kpis_sliced(spark, data_dir): return D.dash_account_kpis_sliced(_t(spark, data_dir))
def dash_account_distribution(spark, data_dir): return D.dash_account_distribution(_t(spark, data_dir))
def dash_employees_by_branch(spark, data_dir): return D.dash_employees_by_branch(_t(spark, data_dir))
def dash_accounts_per_branch(spark, data_dir): return D.dash_accounts_per_branch(_t(spark, data_dir))
def dash_branch_slice(spark, data_dir): return D.dash_branch_slice(D.dash_accounts_per_branch(_t(spark, data_dir)))
def dash_staffing_ratios(spark, data_dir): return D.dash_staffing_ratios(_t(spark, data_dir))
def dash_workload_ranking(spark, data_dir): return D.dash_workload_ranking(_t(spark, data_dir))
def dash_tenure_vs_default(spark, data_dir): return D.dash_tenure_vs_default(_t(spark, data_dir))
def dash_role_distribution(spark, data_dir): return D.dash_role_distribution(_t(spark, data_dir))
def dash_staffing_summary(spark, data_dir): return D.dash_staffing_summary(_t(spark, data_dir))
def dash_high_risk_branches(spark, data_dir): return D.dash_high_risk_branches(_t(spark, data_dir))
def dash_loan_portfolio(spark, data_dir): return D.dash_loan_portfolio(_t(spark, data_dir))
def dash_milestone_branches(spark, data_dir): return D.dash_milestone_branches(_t(spark, data_dir))
def dash_performance_ranking(spark, data_dir): return D.dash_performance_ranking(_t(spark, data_dir))
def dash_risk_indicators(spark, data_dir): return D.dash_risk_indicators(_t(spark, data_dir))


# Further analyses ------------------------------------------------------------
def approx_customers_per_branch(spark, data_dir): return A.approx_customers_per_branch(_t(spark, data_dir))
def approx_loan_officer_percentile(spark, data_dir): return A.approx_loan_officer_percentile(_t(spark, data_dir))
def first_crossing_by_time(spark, data_dir): return A.first_crossing_by_time(_t(spark, data_dir))
def gap_filled_opening_decline(spark, data_dir): return A.gap_filled_opening_decline(_t(spark, data_dir))
def below_average_satisfaction_truncated(spark, data_dir): return A.below_average_satisfaction_truncated(_t(spark, data_dir))
def tenure_default_quadrants(spark, data_dir): return A.tenure_default_quadrants(_t(spark, data_dir))
def attribution_disagreement(spark, data_dir): return A.attribution_disagreement(_t(spark, data_dir))


# Customers and accounts ------------------------------------------------------
def customer_profile(spark, data_dir): return holdings.customer_profile(_t(spark, data_dir))
def dormant_accounts(spark, data_dir): return holdings.dormant_accounts(_t(spark, data_dir))
def account_statements(spark, data_dir): return holdings.account_statements(_t(spark, data_dir))


# Loan status feed ------------------------------------------------------------
def branch_default_history(spark, data_dir): return L.branch_default_history(_t(spark, data_dir))


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of every loan's status and branch, and return the stored table."""
    return L.store_loan_status_history(_t(spark, data_dir), warehouse_for(spark, data_dir))


# Cards and loans under review -------------------------------------------------
def unusual_card_purchases(spark, data_dir): return purchases.unusual_card_purchases(_t(spark, data_dir))
def card_theft_points(spark, data_dir): return purchases.card_theft_points(_t(spark, data_dir))
def loan_arrears(spark, data_dir): return holdings.loan_arrears(_t(spark, data_dir))


def loan_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan, storing how well the model ranks loans it has not seen in the warehouse."""
    return default_scores.loan_default_scores(_t(spark, data_dir), warehouse_for(spark, data_dir))


def branch_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volumes of 2024, storing how far such forecasts were off the year before in the warehouse."""
    return forecast.branch_volume_forecast(_t(spark, data_dir), warehouse_for(spark, data_dir))


# Tables, warehouse and views -------------------------------------------------
def table_row_counts(spark, data_dir): return TB.table_row_counts(_t(spark, data_dir))
def table_preview(spark, data_dir): return TB.table_preview(_t(spark, data_dir).accounts)


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables of ``data_dir`` into its warehouse and report the stored row counts."""
    return TB.load_tables(spark, data_dir, warehouse_for(spark, data_dir))


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables, storing quarantine and clean tables in the warehouse."""
    return Q.validate_tables(_t(spark, data_dir), warehouse_for(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str) -> tuple[BankTables, Warehouse]:
    wh = warehouse_for(spark, data_dir)
    TB.load_tables(spark, data_dir, wh, only_changed=True)
    return TB.stored_tables(wh), wh


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables that changed, then recompute and store the twelve reports from the stored copies."""
    t, wh = _stored(spark, data_dir)
    return TB.refresh_reports(t, wh)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables that changed, then recompute and store the fourteen dashboard datasets."""
    t, wh = _stored(spark, data_dir)
    return TB.refresh_dashboard(t, wh)


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the twelve report views over the tables of ``data_dir``."""
    return TB.publish_report_views(spark, data_dir)


# Streams ---------------------------------------------------------------------
def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = _area(spark, data_dir, f"stream-{name}")
    return root, f"{root}/checkpoint"


def stream_account_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "account_transactions_ingest")
    return S.ingest_feed(spark, table_path(data_dir, "account_transactions"), "account_transactions", f"{root}/table", ckpt)


def stream_card_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "card_transactions_ingest")
    return S.ingest_feed(spark, table_path(data_dir, "card_transactions"), "card_transactions", f"{root}/table", ckpt)


def stream_monthly_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "monthly_transaction_volume")
    return S.stream_monthly_transaction_volume(
        spark, table_path(data_dir, "account_transactions"), _t(spark, data_dir).accounts, Warehouse(spark, root), ckpt
    )


def stream_branch_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "branch_fraud_rate")
    return S.stream_branch_fraud_rate(
        spark, table_path(data_dir, "card_transactions"), _t(spark, data_dir), Warehouse(spark, root), ckpt
    )


def stream_branch_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "branch_satisfaction")
    return S.stream_branch_satisfaction(
        spark, table_path(data_dir, "support_tickets"), _t(spark, data_dir), Warehouse(spark, root), ckpt
    )


def stream_loan_repayment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "loan_repayment_mix")
    return S.stream_loan_repayment_mix(
        spark, table_path(data_dir, "loan_payments"), _t(spark, data_dir).loans, Warehouse(spark, root), ckpt
    )


def stream_loan_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, data_dir, "loan_default_rate")
    return S.stream_loan_default_rate(spark, table_path(data_dir, "loan_status_changes"), Warehouse(spark, root), ckpt)
