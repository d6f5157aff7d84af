"""Column expressions shared by the reports."""

from branchlens.functions.columns import (
    PAYMENT_STATUSES,
    exact_json,
    exact_mean,
    is_active_status,
    is_bad_status,
    is_loan_officer,
    label,
    percent,
    round2,
    utc_date,
)

__all__ = [
    "PAYMENT_STATUSES",
    "exact_json",
    "exact_mean",
    "is_active_status",
    "is_bad_status",
    "is_loan_officer",
    "label",
    "percent",
    "round2",
    "utc_date",
]
