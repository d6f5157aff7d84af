"""Structured Streaming jobs over the bank's transaction, ticket, loan-payment and loan-status feeds."""

from branchlens.streaming.aggregates import (
    IncrementalTotals,
    LiveFigures,
    stream_branch_fraud_rate,
    stream_branch_satisfaction,
    stream_loan_repayment_mix,
    stream_monthly_transaction_volume,
)
from branchlens.streaming.ingest import feed_stream, ingest_feed, row_fingerprint, start_ingest, stored_feed
from branchlens.streaming.loan_status import stream_loan_default_rate

__all__ = [
    "IncrementalTotals",
    "LiveFigures",
    "feed_stream",
    "ingest_feed",
    "row_fingerprint",
    "start_ingest",
    "stored_feed",
    "stream_branch_fraud_rate",
    "stream_branch_satisfaction",
    "stream_loan_default_rate",
    "stream_loan_repayment_mix",
    "stream_monthly_transaction_volume",
]
