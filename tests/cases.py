"""Builders for small hand-made bank tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from branchlens import schemas
from branchlens.sources import BankTables


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def frame(spark, table: str, records: list[dict]):
    """A DataFrame of ``table`` with the declared schema; omitted columns are NULL."""
    schema = schemas.schema(table)
    names = {f.name for f in schema.fields}
    for r in records:
        unknown = set(r) - names
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


def bundle(spark, **tables: list[dict]) -> BankTables:
    """Bank tables from lists of records; tables not given are empty."""
    return BankTables.of(spark, **{name: frame(spark, name, recs) for name, recs in tables.items()})


def branches(*ids, city="Pune", state="MH"):
    return [{"branch_id": b, "city": city, "state": state} for b in ids]
