"""A training mix with target weights over a tree of domains, languages and sources.

The token budget flows down the tree.  Siblings share their parent's budget by
weight; one that holds less than its share gives the rest to its siblings, again by
weight, and only what none of them can take goes to the parent's siblings.  A leaf
may repeat its documents for several epochs.  Each epoch has its own seeded order,
and the leaf's part of the mix is a prefix of it: whole epochs first, then documents
up to the one that crosses the budget, which is taken if that lands nearer to it.  So a
leaf misses its share by at most half a document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

_SLICE_ROWS = 4096


def text_tokens(text: Column) -> Column:
    """Tokens of a text at four bytes each, the usual rule of thumb for byte-level vocabularies."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: int | None, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``) with ``share``, the tokens each contributes.

    The table has one row for each leaf.  Below a parent with budget B the water level
    is the largest (B - capacity of smaller siblings) / (weight of the others), with
    siblings in order of capacity by weight.
    """
    capacity = F.sum(F.col("tokens") * max_epochs).cast("double").alias("capacity")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("share"))
    above = total if budget is None else total.select(F.lit(float(budget)).alias("share"))
    above = above.withColumn("_root", F.lit(0))
    for depth, level in enumerate(levels):
        parents, path = ["_root", *levels[:depth]], ["_root", *levels[: depth + 1]]
        named = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            named = F.when(F.col(level) == f"={value}", float(weight)).otherwise(named)
        nodes = leaves.withColumn("_root", F.lit(0)).groupBy(*path).agg(capacity).withColumn("weight", named).join(above, parents)
        order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("water", (F.col("share") - before) / rest)
        water = F.max("water").over(Window.partitionBy(*parents))
        above = nodes.select(*path, F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * water)).alias("share"))
    return leaves.join(above.drop("_root"), list(levels))


def mix(
    docs: DataFrame, levels: Mapping[str, Column], id_col: str = "doc_id", *,
    tokens: Column | None = None, weights: Mapping[str, Mapping[str, float]] | None = None,
    budget: int | None = None, max_epochs: int = 2, seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` that make up the mix, once for each epoch that uses them, plus the column ``mix_epoch`` from 0.

    ``levels`` names the tree's levels from the top and gives each an expression over
    ``docs``.  ``weights`` has positive weights by level and value, 1 where none is given.  Without
    ``budget`` the mix has as many tokens as ``docs``.  A null value is a branch of its
    own.  Documents without tokens come along with those around them.  Repeated rows
    have the same place in the order and are taken or left together.  Columns of
    ``docs`` pass through; one named ``mix_epoch`` is replaced.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    marked = [F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("")).alias(name) for name, column in zip(names, levels.values())]
    by_name = {name: (weights or {}).get(level, {}) for name, level in zip(names, levels)}
    tokens = text_tokens(F.col("text")) if tokens is None else tokens
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = stored(docs.select(*marked, key.alias("key"), tokens.alias("tokens")), "tokens")

    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    plan = share_budget(leaves, names, by_name, budget, max_epochs)
    full = F.when(F.col("tokens") > 0, F.least(F.floor(F.round(F.col("share"), 3) / F.col("tokens")), F.lit(max_epochs))).otherwise(1).cast("long")
    plan = plan.withColumn("full", full).withColumn("left", F.floor(F.round(F.col("share"), 3) - F.col("full") * F.col("tokens")))
    # Places in an epoch's order are 62-bit hashes; slices of the order hold a few thousand documents each.
    slices = F.greatest(F.lit(1), F.ceil(F.col("rows") / _SLICE_ROWS)).cast("long")
    plan = stored(plan.select(*names, "full", "left", F.floor(F.lit(1 << 62) / slices).cast("long").alias("slice_width")), "plan")

    def place(k: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("full"), k), 2)

    placed = rows.join(plan.where("left > 0"), names).withColumn("place", place(F.col("key"))).withColumn("slice", F.floor(F.col("place") / F.col("slice_width")))
    sums = placed.groupBy(*names, "left", "slice").agg(F.sum("tokens").alias("held"))
    up_to = F.sum("held").over(Window.partitionBy(*names).orderBy("slice"))
    crossing = sums.withColumn("up_to", up_to).where("up_to > left").groupBy(*names).agg(F.min_by(F.struct("slice", (F.col("left") - F.col("up_to") + F.col("held")).alias("room")), "slice").alias("c"))
    crossing = stored(crossing.select(*names, F.col("c.slice").alias("slice"), F.col("c.room").alias("room")), "crossing")
    near = placed.join(crossing, [*names, "slice"]).groupBy(*names, "room", "place", "key").agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place", "key"))
    over = near.withColumn("running", running).where("running > room")
    # The first document that doesn't fit ends the prefix, inside it if it exceeds the room by less than half its tokens.
    nearer = (2 * (F.col("running") - F.col("room")) < F.col("tokens")).alias("taken")
    ends = over.groupBy(*names).agg(F.min(F.struct("place", "key", nearer)).alias("end"))
    plan = stored(plan.join(ends, names, "left").select(*names, "full", "left", "end"), "plan")

    rows_of = docs.drop("mix_epoch").select(F.struct("*").alias("_row"), *marked, key.alias("_key"))  # one column, so no name can clash
    chosen = rows_of.join(plan, names)
    at = F.struct(place(F.col("_key")).alias("place"), F.col("_key").alias("key"))
    end = F.struct("end.place", "end.key")
    partly = (F.col("left") > 0) & (F.col("end").isNull() | (at < end) | (F.col("end.taken") & (at == end)))
    chosen = chosen.withColumn("_epochs", (F.col("full") + F.when(partly, 1).otherwise(0)).cast("int")).where("_epochs > 0")
    return chosen.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1))).select("_row.*", "mix_epoch")
