"""Data-quality checks with quarantine.

Checks per table:

* ``null_key`` - the table's own id is NULL;
* ``repeated_row`` - every copy after the first of rows equal in all columns;
* ``dangling_reference`` - a non-NULL reference without a matching parent id
  (a row failing on two references counts once);
* ``out_of_range`` - a satisfaction score outside 1..5 or a fraud flag other
  than 0 and 1 (NULL passes).

Only rows that may fail are shuffled as a whole or stored apart.  Two small tables are made
first: fingerprints that occur more than once, and reference values without a parent
(an anti-join of the distinct values with the parent ids).  Rows that match neither and
pass the other checks go straight to the clean table.  The others are grouped by all
columns, which tells real copies from rows that merely share a fingerprint, and where a
partial aggregate collapses even a row repeated millions of times.  Counts, quarantine
and the rest of the clean rows come from these groups.
Quarantine rows keep the failing record as JSON with ``copies``, the number
of input rows it stands for, so no group is ever expanded in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.functions import exact_json
from branchlens.sources import BankTables, Warehouse

# Allowed values of range-checked columns: table -> (column, allowed values).
RANGE_RULES = {
    "support_tickets": ("satisfaction_score", (1, 2, 3, 4, 5)),
    "card_transactions": ("is_fraud", (0, 1)),
}

FLAGS = ("_null_key", "_dangling", "_out_of_range")


def checks_for(table: str) -> list[str]:
    """The checks that apply to ``table``, in report order."""
    out = ["null_key", "repeated_row"]
    if any(child == table for child, _ in schemas.REFERENCES):
        out.append("dangling_reference")
    if table in RANGE_RULES:
        out.append("out_of_range")
    return out


def distinct_rows_with_flags(t: BankTables, table: str, rows: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``table`` (or only of its ``rows``) with ``_copies`` (how often each occurs), ``_null_key``, ``_dangling`` and ``_out_of_range``."""
    rows = t.table(table) if rows is None else rows
    df = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    original = df.columns
    df = df.withColumn("_null_key", F.col(schemas.key_column(table)).isNull())
    dangling: Column = F.lit(False)
    for i, ((child, column), (parent, parent_id)) in enumerate(
        (k, v) for k, v in schemas.REFERENCES.items() if k[0] == table
    ):
        hit, value = f"_hit{i}", f"_ref{i}"
        parents = t.table(parent).select(F.col(parent_id).alias(value))
        missing = (
            df.select(F.col(column).alias(value))
            .where(F.col(value).isNotNull())
            .distinct()
            .join(parents, value, "left_anti")
            .withColumn(hit, F.lit(True))
        )
        df = df.join(missing, df[column] == missing[value], "left").drop(value)
        dangling = dangling | F.col(hit).isNotNull()
    df = df.withColumn("_dangling", dangling)
    if table in RANGE_RULES:
        column, allowed = RANGE_RULES[table]
        df = df.withColumn("_out_of_range", F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    else:
        df = df.withColumn("_out_of_range", F.lit(False))
    return df.select(*original, *FLAGS)


def _references(table: str) -> list[tuple[str, str, str]]:
    """``(column, parent table, parent id)`` of the references of ``table``."""
    return [(column, *parent) for (child, column), parent in schemas.REFERENCES.items() if child == table]


def _suspicions(t: BankTables, table: str) -> dict[str, DataFrame]:
    """By stored name: fingerprints that several rows of ``table`` have, and the missing values of each reference."""
    rows = t.table(table)
    prints = rows.select(F.xxhash64(*rows.columns).alias("_print")).groupBy("_print").agg(F.count(F.lit(1)).alias("n"))
    out = {f"_repeated_{table}": prints.where("n > 1").select("_print")}
    for column, parent, parent_id in _references(table):
        values = rows.select(F.col(column).alias("_value")).where("_value is not null").distinct()
        out[f"_missing_{table}_{column}"] = values.join(t.table(parent).select(F.col(parent_id).alias("_value")), "_value", "left_anti")
    return out


def _with_suspicion(t: BankTables, warehouse: Warehouse, table: str) -> DataFrame:
    """Rows of ``table`` with ``_suspect``: whether they fail a check or may have copies."""
    df = t.table(table)
    original = df.columns
    repeated = warehouse.read(f"_repeated_{table}").withColumn("_again", F.lit(True))
    df = df.withColumn("_print", F.xxhash64(*original)).join(repeated, "_print", "left")
    suspect = F.col("_again").isNotNull() | F.col(schemas.key_column(table)).isNull()
    for i, (column, _, _) in enumerate(_references(table)):
        missing = warehouse.read(f"_missing_{table}_{column}").select(F.col("_value").alias(f"_ref{i}"))
        df = df.join(missing, F.col(column) == F.col(f"_ref{i}"), "left")
        suspect = suspect | F.col(f"_ref{i}").isNotNull()
    if table in RANGE_RULES:
        column, allowed = RANGE_RULES[table]
        suspect = suspect | (F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    return df.select(*original, suspect.alias("_suspect"))


def _check_counts(grouped: DataFrame, table: str) -> DataFrame:
    sums = {
        "null_key": F.sum(F.when(F.col("_null_key"), F.col("_copies")).otherwise(0)),
        "repeated_row": F.sum(F.col("_copies") - 1),
        "dangling_reference": F.sum(F.when(F.col("_dangling"), F.col("_copies")).otherwise(0)),
        "out_of_range": F.sum(F.when(F.col("_out_of_range"), F.col("_copies")).otherwise(0)),
    }
    names = checks_for(table)
    row = grouped.agg(*[F.coalesce(sums[c], F.lit(0)).cast("long").alias(c) for c in names])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failing_rows")) for c in names]))
    return row.select(F.lit(table).alias("table_name"), stacked.alias("s")).select("table_name", "s.check_name", "s.failing_rows")


def _quarantine(grouped: DataFrame, table: str, columns: list[str]) -> DataFrame:
    record = exact_json(*columns)
    parts = []
    for check, cond, copies in (
        ("null_key", F.col("_null_key"), F.col("_copies")),
        ("repeated_row", F.col("_copies") > 1, F.col("_copies") - 1),
        ("dangling_reference", F.col("_dangling"), F.col("_copies")),
        ("out_of_range", F.col("_out_of_range"), F.col("_copies")),
    ):
        if check in checks_for(table):
            parts.append(
                grouped.where(cond).select(
                    F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), record.alias("record"), copies.alias("copies")
                )
            )
    return reduce(DataFrame.unionByName, parts)


def validate_tables(
    t: BankTables,
    warehouse: Warehouse,
    tables: Iterable[str] = schemas.TABLE_NAMES,
) -> DataFrame:
    """Run the checks, store quarantine and clean tables, and return failing-row counts.

    Stored tables: ``quarantine`` (table_name, check_name, record, copies) and
    ``clean_<table>``, the distinct rows that pass every check (the first copy
    of a repeated row passes the repetition check).  The input tables are only read.
    """
    names = list(tables)
    warehouse.write_all({name: df for table in names for name, df in _suspicions(t, table).items()})
    rows = {table: _with_suspicion(t, warehouse, table) for table in names}
    warehouse.write_all({f"_checked_{table}": distinct_rows_with_flags(t, table, df.where("_suspect").drop("_suspect")) for table, df in rows.items()})
    passing = ~(F.col("_null_key") | F.col("_dangling") | F.col("_out_of_range"))
    counts, quarantined, clean = [], [], {}
    for table in names:
        columns = t.table(table).columns
        grouped = warehouse.read(f"_checked_{table}")
        clean[f"clean_{table}"] = rows[table].where("not _suspect").select(*columns).unionByName(grouped.where(passing).select(*columns))
        counts.append(_check_counts(grouped, table))
        quarantined.append(_quarantine(grouped, table, columns))
    clean["quarantine"] = reduce(DataFrame.unionByName, quarantined)
    warehouse.write_all(clean)
    return reduce(DataFrame.unionByName, counts)
