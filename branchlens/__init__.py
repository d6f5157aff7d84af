"""branchlens: branch performance analytics for a retail bank, on Spark.

Reports, metrics and dashboard datasets are lazy DataFrame functions over a
bundle of the bank's tables (:class:`branchlens.sources.BankTables`).  Jobs in
:mod:`branchlens.plans.jobs` bind them to a folder of Parquet tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
