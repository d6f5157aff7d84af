"""Branch default rates kept current as loan status changes arrive.

Streaming state holds each loan's latest change.  A change that supersedes it takes
the loan out of its old branch and adds it to the new one; late, repeated and
superseded changes alter nothing.  These corrections are merged into the branch
figures batch by batch, so a batch costs as much as the changes it brings and not as
much as the loans known so far.

Python gets each loan's changes apart, and most of the time goes into making pandas
columns of them.  So a change travels as one column, and so do a loan's corrections.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from branchlens import schemas
from branchlens.plans.loan_status import CHANGE_ORDER, dated_changes, standing_counts, standing_figures
from branchlens.sources import Warehouse
from branchlens.streaming.aggregates import IncrementalTotals, LiveFigures, run_totals
from branchlens.streaming.ingest import feed_stream, rocksdb_state

# Whole numbers are decimals, as in the state that running streams have stored.
_WHOLE = "decimal(20,0)"
_CHANGE = ", ".join(f"{c} {'string' if c == 'status' else _WHOLE}" for c in CHANGE_ORDER)
_CORRECTIONS = f"corrections array<struct<branch_id: {_WHOLE}, status: string, sign: int>>"


def _rank(change: tuple) -> tuple:
    """Orders changes as :data:`CHANGE_ORDER` does, None lowest."""
    return tuple((v is not None, v) for v in change)


def _corrections(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = tuple(state.get) if state.exists else None
    latest = known
    for batch in batches:
        for row in batch["change"]:
            change = tuple(row[c] for c in CHANGE_ORDER)
            if latest is None or _rank(change) > _rank(latest):
                latest = change
    if latest == known:
        return
    state.update(latest)
    moves = [{**dict(zip(CHANGE_ORDER, c)), "sign": sign} for c, sign in ((known, -1), (latest, 1)) if c]
    yield pd.DataFrame({"corrections": [moves]})


def stream_loan_default_rate(
    spark: SparkSession,
    source: str,
    state: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | LiveFigures:
    """Loans, bad loans and default rate of each branch at which loans stand, over the loan status feed."""
    changes = dated_changes(feed_stream(spark, source, schemas.schema("loan_status_changes"), max_files_per_trigger))
    micros = {c: F.unix_micros(c) for c in ("changed_at", "posted_at")}
    whole = {c: micros.get(c, F.col(c)).cast(_WHOLE) for c in CHANGE_ORDER if c != "status"}
    packed = changes.withColumns(whole).select("loan_id", F.struct(*CHANGE_ORDER).alias("change"))
    by_loan = packed.groupBy("loan_id").applyInPandasWithState(_corrections, _CORRECTIONS, _CHANGE, "update", GroupStateTimeout.NoTimeout)
    corrections = by_loan.select(F.inline("corrections"))
    counts = standing_counts("sign")
    totals = IncrementalTotals(state, "loans_standing", {"branch_id": "bigint"}, {c: "bigint" for c in counts})

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.col("branch_id").cast("long").alias("branch_id")).agg(*[F.sum(c).alias(n) for n, c in counts.items()])

    with rocksdb_state(spark):
        return run_totals(corrections, reduce_batch, totals, checkpoint, available_now, standing_figures)
