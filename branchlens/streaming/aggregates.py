"""Branch figures kept current as feeds arrive.

Each micro-batch is reduced to mergeable partial sums (amount, row counts,
flag counts, score sums) at the grain of its key, joined to a fixed lookup,
rolled up to the branch and merged with the running totals.  The totals are
stored once per micro-batch under its number: a batch that Spark replays after a
failure finds its totals committed and is skipped, so nothing is counted twice,
and the checkpoint keeps the source offsets so nothing is lost.  No event-time watermark is used, because postings may
arrive weeks late and must still count in their own month; the totals are
bounded by branches times months, not by the feed.

A stream takes in what has arrived and returns the figures; with
``available_now=False`` it keeps running and returns :class:`LiveFigures`.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from branchlens import schemas
from branchlens.functions import PAYMENT_STATUSES, percent
from branchlens.plans import metrics as M
from branchlens.sources import BankTables, Warehouse
from branchlens.streaming.ingest import feed_stream


class IncrementalTotals:
    """Running sums per key, merged batch by batch; each batch leaves one stored table of totals.

    A batch is committed by an empty file in a folder named after its number.  Batches
    are numbered without gaps, so a few probes find the newest one and no list of all
    earlier batches is ever read, however long the stream has run.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: dict[str, str], sums: dict[str, str]):
        self.warehouse = warehouse
        self.name = name
        self.key_types = dict(keys)  # key column -> Spark SQL type
        self.keys = list(keys)
        self.sums = dict(sums)  # total column -> Spark SQL type
        self._newest = -1

    def _table(self, batch_id: int) -> str:
        return f"{self.name}/{batch_id:012d}"

    def _committed(self, batch_id: int) -> bool:
        return self.warehouse.exists(self._table(batch_id))

    def newest_batch(self) -> int:
        """Number of the last committed batch, -1 before the first."""
        low, step = self._newest, 1
        while self._committed(low + step):
            low, step = low + step, step * 2
        while step > 1:
            step //= 2
            if self._committed(low + step):
                low += step
        self._newest = low
        return low

    def merge(self, partial: DataFrame, batch_id: int) -> None:
        """Add the sums of a batch; one that is committed already is left as it is."""
        newest = self.newest_batch()
        if batch_id <= newest:
            return
        if batch_id > newest + 1:
            raise ValueError(f"{self.name} ends at batch {newest}, so batch {batch_id} can't follow; its earlier totals are gone")
        if newest >= 0:
            partial = self.warehouse.read(self._table(newest)).unionByName(partial)
        totals = partial.groupBy(*self.keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in self.sums.items()])
        self.warehouse.write(self._table(batch_id), totals)

    def read(self) -> DataFrame:
        """The current totals; empty, with the stored schema, before the first batch."""
        newest = self.newest_batch()
        if newest >= 0:
            return self.warehouse.read(self._table(newest))
        ddl = ", ".join(f"{c} {t}" for c, t in {**self.key_types, **self.sums}.items())
        return self.warehouse.spark.createDataFrame([], ddl)


class LiveFigures(NamedTuple):
    """A running stream: ``query`` to await or stop, ``read()`` for the figures as they are now."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


def run_totals(
    stream: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    totals: IncrementalTotals,
    checkpoint: str,
    available_now: bool,
    figures: Callable[[DataFrame], DataFrame],
) -> DataFrame | LiveFigures:
    """Start the stream; with ``available_now`` take in what has arrived and return the figures."""
    if totals.newest_batch() >= 0 and not totals.warehouse.has_folder(checkpoint):
        # Batches are numbered by the checkpoint; a new one would start at 0 and its batches pass for known ones.
        raise ValueError(f"{totals.name} has totals, but its checkpoint {checkpoint} is gone; start with new state or restore it")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        totals.merge(reduce_batch(batch), batch_id)

    def read() -> DataFrame:
        return figures(totals.read())

    writer = stream.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if not available_now:
        return LiveFigures(writer.trigger(processingTime="1 minute").start(), read)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read()


def _lookup(warehouse: Warehouse, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A fixed lookup, computed once per stream and stored so batches read it instead of recomputing it."""
    if not warehouse.exists(name):
        warehouse.write(name, build())
    return warehouse.read(name)


def stream_monthly_transaction_volume(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    state: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | LiveFigures:
    """Branch-by-month amount and row count over the account-transaction feed, late postings included."""
    lookup = _lookup(state, "_account_branch", lambda: accounts.select("account_id", "branch_id"))
    totals = IncrementalTotals(state, "monthly_volume", {"branch_id": "bigint", "txn_month": "date"}, {"amount": M.TOTAL, "txn_count": "bigint"})
    stream = feed_stream(spark, source, schemas.schema("account_transactions"), max_files_per_trigger)

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return M.transaction_volume(batch, lookup)

    return run_totals(stream, reduce_batch, totals, checkpoint, available_now, lambda t: t.select("branch_id", "txn_month", "amount", "txn_count"))


def stream_branch_fraud_rate(
    spark: SparkSession,
    source: str,
    tables: BankTables,
    state: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | LiveFigures:
    """Per-branch card transactions, flagged ones and fraud rate over the card-transaction feed."""
    lookup = _lookup(state, "_card_branch", lambda: M.card_branch(tables))
    totals = IncrementalTotals(state, "fraud_counts", {"branch_id": "bigint"}, {"txn_count": "bigint", "flagged": "bigint", "judged": "bigint"})
    stream = feed_stream(spark, source, schemas.schema("card_transactions"), max_files_per_trigger)

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return M.fraud_counts_per_branch(M.fraud_counts_per_card(batch), lookup)

    return run_totals(stream, reduce_batch, totals, checkpoint, available_now, lambda t: t.select("branch_id", "txn_count", "flagged", percent("flagged", "judged").alias("fraud_rate")))


def stream_branch_satisfaction(
    spark: SparkSession,
    source: str,
    tables: BankTables,
    state: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | LiveFigures:
    """Per-branch ticket count and exact mean score over the ticket feed (earliest-account attribution)."""
    lookup = _lookup(
        state, "_customer_branch", lambda: M.customer_primary_account(tables).select("customer_id", "branch_id")
    )
    totals = IncrementalTotals(
        state, "satisfaction_sums", {"branch_id": "bigint"}, {"ticket_count": "bigint", "score_sum": "bigint", "scored": "bigint"}
    )
    stream = feed_stream(spark, source, schemas.schema("support_tickets"), max_files_per_trigger)

    def reduce_batch(batch: DataFrame) -> DataFrame:
        per_customer = batch.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.sum("satisfaction_score").alias("score_sum"),
            F.count("satisfaction_score").alias("scored"),
        )
        return per_customer.join(lookup, "customer_id", "inner").groupBy("branch_id").agg(
            F.sum("ticket_count").alias("ticket_count"), F.sum("score_sum").alias("score_sum"), F.sum("scored").alias("scored")
        )

    mean: Column = F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double"))
    return run_totals(
        stream, reduce_batch, totals, checkpoint, available_now,
        lambda t: t.select("branch_id", "ticket_count", mean.alias("avg_satisfaction")),
    )


def stream_loan_repayment_mix(
    spark: SparkSession,
    source: str,
    loans: DataFrame,
    state: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | LiveFigures:
    """Per-branch repayments by status over the loan-payment feed, with each status's share.

    ``loans`` is a fixed lookup from loan to branch, stored when the stream
    starts; payments of loans it does not hold count in the NULL branch.
    """
    lookup = _lookup(state, "_loan_branch", lambda: loans.select("loan_id", "branch_id"))
    counts = ["payment_count", "status_count", *PAYMENT_STATUSES]
    totals = IncrementalTotals(
        state, "repayment_counts", {"branch_id": "bigint"}, {**{c: "bigint" for c in counts}, "amount_repaid": M.TOTAL}
    )
    stream = feed_stream(spark, source, schemas.schema("loan_payments"), max_files_per_trigger)

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return M.repayments_per_branch(M.repayments_per_loan(batch), lookup)

    return run_totals(stream, reduce_batch, totals, checkpoint, available_now, M.repayment_shares)
