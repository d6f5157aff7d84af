"""Declared schemas of the ten bank tables and of the loan status feed.

Every column listed here is required; readers match columns by name, ignoring
case, cast them to the declared type and pass any extra column through.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The first column of every table is its own id.
_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "branches": [
        ("branch_id", T.LongType()),
        ("branch_name", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("ifsc_code", T.StringType()),
        ("opened_on", T.DateType()),
    ],
    "employees": [
        ("employee_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("full_name", T.StringType()),
        ("role", T.StringType()),
        ("salary", MONEY),
        ("hire_date", T.DateType()),
        ("work_email", T.StringType()),
    ],
    "customers": [
        ("customer_id", T.LongType()),
        ("full_name", T.StringType()),
        ("gender", T.StringType()),
        ("date_of_birth", T.DateType()),
        ("city", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("kyc_status", T.StringType()),
        ("created_at", T.TimestampType()),
    ],
    "accounts": [
        ("account_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("account_type", T.StringType()),
        ("balance", MONEY),
        ("open_date", T.DateType()),
        ("account_status", T.StringType()),
    ],
    "cards": [
        ("card_id", T.LongType()),
        ("account_id", T.LongType()),
        ("card_type", T.StringType()),
        ("card_network", T.StringType()),
        ("masked_number", T.StringType()),
        ("issue_date", T.DateType()),
        ("expiry_date", T.DateType()),
        ("card_status", T.StringType()),
    ],
    "loans": [
        ("loan_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("loan_type", T.StringType()),
        ("loan_amount", MONEY),
        ("interest_rate", T.DoubleType()),
        ("term_months", T.IntegerType()),
        ("start_date", T.DateType()),
        ("status", T.StringType()),
    ],
    "account_transactions": [
        ("txn_id", T.LongType()),
        ("account_id", T.LongType()),
        ("txn_date", T.DateType()),
        ("txn_type", T.StringType()),
        ("channel", T.StringType()),
        ("amount", MONEY),
        ("narration", T.StringType()),
        ("posted_at", T.TimestampType()),
    ],
    "card_transactions": [
        ("card_txn_id", T.LongType()),
        ("card_id", T.LongType()),
        ("txn_ts", T.TimestampType()),
        ("merchant_name", T.StringType()),
        ("merchant_category", T.IntegerType()),
        ("amount", MONEY),
        ("currency", T.StringType()),
        ("is_fraud", T.IntegerType()),
        ("posted_at", T.TimestampType()),
    ],
    "support_tickets": [
        ("ticket_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("opened_at", T.TimestampType()),
        ("closed_at", T.TimestampType()),
        ("category", T.StringType()),
        ("channel", T.StringType()),
        ("satisfaction_score", T.IntegerType()),
        ("description", T.StringType()),
    ],
    "loan_payments": [
        ("payment_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("amount", MONEY),
        ("method", T.StringType()),
        ("payment_status", T.StringType()),
    ],
    "loan_status_changes": [
        ("change_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("status", T.StringType()),
        ("changed_at", T.TimestampType()),
        ("posted_at", T.TimestampType()),
    ],
}

# Change feeds that come beside the ten tables; loading and validation leave them out.
FEED_NAMES: tuple[str, ...] = ("loan_status_changes",)
TABLE_NAMES: tuple[str, ...] = tuple(t for t in _COLUMNS if t not in FEED_NAMES)
SOURCE_NAMES: tuple[str, ...] = TABLE_NAMES + FEED_NAMES

# References checked by validation: (table, column) -> (parent table, parent id).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("accounts", "customer_id"): ("customers", "customer_id"),
    ("accounts", "branch_id"): ("branches", "branch_id"),
    ("employees", "branch_id"): ("branches", "branch_id"),
    ("loans", "customer_id"): ("customers", "customer_id"),
    ("loans", "branch_id"): ("branches", "branch_id"),
    ("cards", "account_id"): ("accounts", "account_id"),
    ("account_transactions", "account_id"): ("accounts", "account_id"),
    ("card_transactions", "card_id"): ("cards", "card_id"),
    ("support_tickets", "customer_id"): ("customers", "customer_id"),
    ("loan_payments", "loan_id"): ("loans", "loan_id"),
}


def columns(table: str) -> list[tuple[str, T.DataType]]:
    """Required (name, type) pairs of a table, in declared order."""
    try:
        return list(_COLUMNS[table])
    except KeyError:
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(SOURCE_NAMES)}") from None


def schema(table: str) -> T.StructType:
    """Declared schema of a table, every field nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns(table)])


def key_column(table: str) -> str:
    """The table's own id column (its first column)."""
    return columns(table)[0][0]
