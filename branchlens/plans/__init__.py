"""Metrics, reports, dashboard datasets and warehouse jobs of the bank."""
