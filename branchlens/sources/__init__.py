"""Reading the bank's tables and storing results."""

from branchlens.sources.tables import BankTables, conform, read_csv_table, read_parquet_table
from branchlens.sources.warehouse import Warehouse

__all__ = ["BankTables", "Warehouse", "conform", "read_csv_table", "read_parquet_table"]
