"""Operators that prepare text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames;
``jobs`` binds them to a folder of Parquet tables.  Intermediate results that
later steps read more than once are written as tables to the cluster's shared
folder (``storage``), so a lost executor costs a re-read, not a restart.
"""
