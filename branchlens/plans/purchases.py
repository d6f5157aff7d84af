"""Card purchases judged by what the same card did before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import label, percent
from branchlens.sources import BankTables

#: A card with more purchases than this, and than one in 100,000 of all, is worked on in slices of an hour.
BUSY_PURCHASES = 100_000
_HOUR = 3_600_000_000
_KEYS = ["card_id", "_currency", "_slice"]


def _busy_cards(purchases: DataFrame, busy_purchases: int) -> DataFrame:
    """Cards whose purchases would overload one task; fewer than 100,000 cards can hold over 1/100,000 of all rows each."""
    share = purchases.agg((F.count("*") / 100_000).alias("n")).scalar()
    per_card = purchases.groupBy("card_id").agg(F.count("*").alias("n"))
    return per_card.where((F.col("n") > busy_purchases) & (F.col("n") > share)).select("card_id", F.lit(True).alias("_busy"))


def _spread(n: Column, total: Column, squares: Column, rough: Column) -> Column:
    """``n * (n - 1)`` times the sample variance: in exact decimals, or in doubles where squares outgrow 38 digits."""
    exact = F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), squares), F.try_multiply(total, total)).cast("double")
    return F.greatest(F.when(n * rough < 9e33, exact).otherwise(n * rough - F.pow(total.cast("double"), 2)), F.lit(0.0))


def unusual_card_purchases(t: BankTables, at_least: int = 30, deviations: float = 3.0, busy_purchases: int = BUSY_PURCHASES) -> DataFrame:
    """Purchases above the mean plus ``deviations`` standard deviations of the card's earlier ones in the same currency.

    Only strictly earlier purchases count, at least ``at_least`` (two or more) of them.
    Identical rows count once; rows without card, time or amount are left out.

    A running window per card gives the figures in one sorted pass.  A very busy card
    is cut into slices of an hour: each slice has its own window, and the sums of all
    earlier slices are added to it, so no task holds the whole card.
    """
    purchases = t.card_transactions.where("card_id is not null and txn_ts is not null and amount is not null")
    at = F.unix_micros("txn_ts")
    sliced = (
        purchases.join(F.broadcast(_busy_cards(purchases, busy_purchases)), "card_id", "left")
        .withColumn("_currency", F.coalesce(F.concat(F.lit("="), label("currency")), F.lit("")))
        .withColumn("_slice", F.when(F.col("_busy"), F.floor(at / _HOUR)).otherwise(0))
        .repartition(*_KEYS)  # serves the removal of repeated rows, the windows and the join below
        .distinct()
    )
    plain = F.col("amount").cast("double")
    sums = {
        "_n": F.count(F.lit(1)), "_total": F.sum("amount"),
        "_squares": F.try_sum(F.col("amount") * F.col("amount")), "_rough": F.sum(plain * plain),
    }
    earlier = Window.partitionBy(*_KEYS).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("_at", at).withColumns({name: c.over(earlier) for name, c in sums.items()})

    slices = sliced.where("_busy").groupBy(*_KEYS).agg(*[c.alias(name) for name, c in sums.items()])
    before = Window.partitionBy("card_id", "_currency").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*_KEYS, *[F.try_sum(name).over(before).alias(f"{name}_before") for name in sums])

    n, total, squares, rough = (F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0)) for name in sums)
    figures = within.join(carried, _KEYS, "left").select(
        "card_txn_id", "card_id", "txn_ts", "amount", n.alias("earlier_count"),
        F.try_divide(total.cast("double"), n).alias("earlier_mean"), _spread(n, total, squares, rough).alias("_spread"),
    ).where(F.col("earlier_count") >= at_least)
    deviation = F.sqrt(F.col("_spread") / F.col("earlier_count") / (F.col("earlier_count") - 1))
    return (
        figures.withColumn("earlier_stddev", deviation).drop("_spread")
        .where(F.col("amount").cast("double") > F.col("earlier_mean") + deviations * F.col("earlier_stddev"))
    )


def card_theft_points(t: BankTables, days: int = 30) -> DataFrame:
    """Merchants by how many of the cards used there met their first fraud within ``days`` afterwards.

    Purchases before a card's first fraud count, or all of them if it has none.  A card
    counts once per merchant however often it was used there.  Merchant names are
    matched in lower case without blanks at either end.
    """
    first = t.card_transactions.where("is_fraud = 1").groupBy("card_id").agg(F.min("txn_ts").alias("first_fraud"))
    visits = (
        t.card_transactions.where("card_id is not null and txn_ts is not null and merchant_name is not null")
        .join(first, "card_id", "left").where("first_fraud is null or txn_ts < first_fraud")
    )
    soon = F.unix_micros("first_fraud") - F.unix_micros("txn_ts") <= days * 24 * _HOUR
    per_card = visits.groupBy(F.lower(F.trim("merchant_name")).alias("merchant"), "card_id").agg(F.max(F.coalesce(soon, F.lit(False))).alias("hit"))
    merchants = per_card.groupBy("merchant").agg(F.count(F.lit(1)).alias("cards_seen"), F.count_if("hit").alias("cards_hit"))
    return merchants.withColumn("hit_share", percent("cards_hit", "cards_seen"))
