"""Loading tables by declared schema, and the versioned table store."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.sources import BankTables, Warehouse, conform, read_csv_table, read_parquet_table
from conftest import data_root


def test_conform_matches_names_ignoring_case_and_order(spark):
    raw = spark.createDataFrame(
        [("7", "x", 1, "MH", "Pune", "IFSC1", "2020-01-01", "Main")],
        "OPENED_ON string, extra string, Branch_ID int, state string, City string, ifsc_code string, dummy string, branch_name string",
    )
    out = conform(raw, "branches")
    assert out.columns[:6] == [n for n, _ in schemas.columns("branches")]
    assert out.columns[6:] == ["extra", "dummy"]
    assert out.schema["branch_id"].dataType.simpleString() == "bigint"
    assert out.schema["opened_on"].dataType.simpleString() == "date"


def test_missing_column_names_table_and_column(spark):
    raw = spark.createDataFrame([(1, 2)], "account_id long, customer_id long")
    with pytest.raises(ValueError, match="accounts.*branch_id"):
        conform(raw, "accounts")


def test_csv_round_trip_with_reordered_and_extra_columns(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001", "accounts.parquet")
    original = read_parquet_table(spark, src, "accounts")
    shuffled = original.select(*reversed(original.columns)).withColumn("note", F.lit("made up for the test"))
    path = os.path.join(scratch_dir, "accounts.csv")
    shuffled.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, "accounts").drop("note")
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_bundle_reads_parquet_folder_lazily(spark):
    t = BankTables.parquet(spark, os.path.join(data_root(), "sf0.001"))
    assert t.accounts.columns[:3] == ["account_id", "customer_id", "branch_id"]
    with pytest.raises(ValueError):
        t.table("nope")


def test_warehouse_versions_and_idempotent_writes(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    assert not wh.exists("t")
    wh.write("t", spark.range(3))
    wh.write("t", spark.range(5))
    assert wh.read("t").count() == 5
    assert len(wh.commits("t")) == 2
    wh.write("s", spark.range(2), version="000000000001")
    wh.write("s", spark.range(9), version="000000000001")
    assert wh.read("s").count() == 2


def test_failed_write_keeps_previous_copy(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.write("t", spark.range(4))
    broken = spark.range(10).select(F.raise_error(F.lit("made-up failure for the test")).alias("id"))
    with pytest.raises(Exception):
        wh.write("t", broken)
    assert wh.read("t").count() == 4


def test_empty_table_keeps_its_schema(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    empty = spark.createDataFrame([], schemas.schema("loans"))
    wh.write("loans", empty)
    assert wh.read("loans").schema == empty.schema
    assert wh.read("loans").count() == 0


def test_plain_session_can_store_tables_and_paths_name_one_area(scratch_dir):
    """In processes of their own, without a checkpoint folder, from two working folders."""
    code = (
        "import sys; from pyspark.sql import SparkSession; from branchlens.plans import jobs\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '2').getOrCreate()\n"
        "d = sys.argv[1]\n"
        "if d: assert jobs.load_tables(s, d).count() == 10 and jobs.stream_branch_satisfaction(s, d).count() > 0\n"
        "print('AREA', jobs._area(s, 's3a://bank/data', 'bank').rsplit('/')[-1])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"} | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    areas = set()
    for folder, data in ((scratch_dir, os.path.join(data_root(), "odd")), (root, "")):
        run = subprocess.run([sys.executable, "-c", code, data], cwd=folder, env=env, capture_output=True, text=True, timeout=300)
        assert run.returncode == 0, run.stderr[-2000:]
        areas.add(run.stdout.split("AREA")[-1].strip())
    assert len(areas) == 1


def test_csv_tells_null_from_empty_text_and_reads_times_as_utc(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "support_tickets.csv"), "w", newline="", encoding="utf-8") as f:
        f.write("description,Ticket_Id,customer_id,opened_at,closed_at,category,channel,satisfaction_score\n")
        f.write('"",1,,2024-01-02 03:04:05.000006,2024-01-02T03:04:05+01:00," a ""b"", \\ \r\n",,5\n,2,7,,,NULL,"",\n')
    first, second = BankTables.csv(spark, scratch_dir).support_tickets.orderBy("ticket_id").selectExpr(
        "description", "category", "channel", "unix_micros(opened_at)", "unix_micros(closed_at)", "satisfaction_score"
    ).collect()
    assert tuple(first) == ("", ' a "b", \\ \r\n', None, 1704164645000006, 1704161045000000, 5)
    assert tuple(second) == (None, "NULL", "", None, None, None)
