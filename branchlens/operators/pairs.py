"""Pairwise comparisons within a peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def peer_pair_gaps(
    df: DataFrame,
    peer_key: Column | str,
    id_col: str,
    value: str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every unordered pair of rows sharing ``peer_key``, lower id first, with ``|value_1 - value_2|``.

    A peer group of n rows yields n(n-1)/2 pairs, so this operator is meant for
    one row per entity of a bounded dimension (for example branches of one
    city), after the facts have been aggregated.  The join is an equi-join on
    the peer key with the id inequality as a residual filter, planned as a
    hash or sort-merge join rather than a Cartesian product.  NULL keys never pair.
    Output columns: ``<id>_1, <id>_2, <value>_1, <value>_2, gap`` and ``keep`` columns of the first row
    suffixed ``_1``.
    """
    key = F.col(peer_key) if isinstance(peer_key, str) else peer_key
    base = df.withColumn("_peer", key).where(F.col("_peer").isNotNull())
    cols = [id_col, value, *keep]
    left = base.select("_peer", *[F.col(c).alias(f"{c}_1") for c in cols])
    right = base.select(F.col("_peer").alias("_peer_r"), *[F.col(c).alias(f"{c}_2") for c in (id_col, value)])
    pairs = left.join(
        right,
        (F.col("_peer") == F.col("_peer_r")) & (F.col(f"{id_col}_1") < F.col(f"{id_col}_2")),
        "inner",
    )
    return pairs.withColumn("gap", F.abs(F.col(f"{value}_1") - F.col(f"{value}_2"))).drop("_peer", "_peer_r")
