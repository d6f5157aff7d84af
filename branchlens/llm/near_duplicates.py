"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact confirmation.

Documents whose sets of word shingles have a Jaccard similarity at or above a
threshold are linked, and linked documents form groups.  The steps:

1. Each text becomes its set of shingles, reduced to a MinHash signature.
   Documents with the same set are one node from here on.
2. Signatures are cut into bands; nodes that agree on a band share a bucket.
   Every bucket has a hub, and each node is compared with the hubs it meets, not
   with all other members, so a bucket of n nodes gives n pairs.  The hub is the member
   that meets most others over all its buckets: among the copies of a text with small
   changes that is the text itself, to which more of them are similar than to any copy.
3. Signatures are compared batch by batch.  After each batch a pair is dropped
   once the posterior chance that it reaches the threshold falls below the
   accepted miss probability.
4. What survives is confirmed on the full shingle sets, each node with its most
   similar hub first and with the others only while they are in different groups.
5. Bucket members that are not yet in their hub's group may still be linked with
   members of other groups.  Such a pair must share some of the shingles in which both
   differ from the hub, the more the further one of them is from it.  So candidates are
   found through their rarest such changes, not by comparing all members: large groups of
   copies that are just not similar enough give few pairs, and no link between groups is
   missed.

A pair at the threshold is missed with at most about ``miss`` probability by the
bands and by each signature batch; nothing is linked without confirmation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.components import connected_components
from branchlens.llm.shingles import mix, shingle_set, signature
from branchlens.llm.storage import small_batches, stored

ROWS_PER_BAND = 5
SIGNATURE_BATCH = 24
#: Texts, or pairs of shingle sets, that Python gets at a time.
TEXTS_AT_ONCE = 1000
PAIRS_AT_ONCE = 200


def bands_for(threshold: float, miss: float) -> int:
    """Bands of ``ROWS_PER_BAND`` values after which a pair at ``threshold`` shares none with at most ``miss`` probability."""
    return math.ceil(math.log(miss) / math.log1p(-(threshold**ROWS_PER_BAND)))


def least_matches(threshold: float, size: int, miss: float) -> list[tuple[int, int]]:
    """For growing parts of a signature: (values compared, fewest matches with which a pair stays).

    With a uniform prior, ``m`` matches among ``n`` values leave a posterior chance of
    P(Binomial(n + 1, threshold) <= m) that the similarity is at least ``threshold``.
    """
    bounds = []
    for n in [*range(SIGNATURE_BATCH, size, SIGNATURE_BATCH), size]:
        chance, m = 0.0, 0
        while m <= n:
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= miss:
                break
            m += 1
        bounds.append((n, m))
    return bounds


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    words: int = 5, threshold: Fraction | float = Fraction(4, 5), miss: float = 1e-6,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own id
    included; ``kept`` marks the documents that represent their group.  A text of
    fewer than ``words`` words is one shingle.  A null or blank text has no
    shingles and no links.  Ids are meant to be unique: repeated rows get equal
    results, and rows that share an id but not a text are judged each by its text.
    A row without an id has a null component and is kept.  Other columns are ignored.
    """
    threshold = Fraction(threshold).limit_denominator(10_000)
    size = bands_for(float(threshold), miss) * ROWS_PER_BAND
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    with small_batches(docs.sparkSession, TEXTS_AT_ONCE):
        sketches = stored(_sketches(plain, words, size), "sketches")

    with_words = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = with_words.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = stored(
        with_words.groupBy("set_key").agg(F.min(F.struct("doc_id", "signature", "bands")).alias("n")).select("n.*").withColumnRenamed("doc_id", "node"),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(members.join(shared, "bucket"), "shared-buckets")
    central = met.join(met.groupBy("node").agg(F.sum("n").alias("met")), "node")
    hubs = central.groupBy("bucket").agg(F.max(F.struct("met", F.xxhash64("node").alias("order"), "node")).alias("hub"))
    buckets = stored(met.select("node", "bucket").join(hubs.select("bucket", F.col("hub.node").alias("hub")), "bucket"), "members")
    # All texts are shuffled here once; the steps below look theirs up among those that share a bucket.
    texts = stored(_texts_of(met.select(F.col("node").alias("doc_id")), plain), "texts")

    bounds = least_matches(float(threshold), size, miss)
    hub_pairs = _likely(buckets.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), nodes, bounds)
    hub_pairs = stored(hub_pairs, "hub-pairs")
    nearest = hub_pairs.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    groups = stored(connected_components(_confirmed(nearest, texts, words, threshold)), "groups")
    # Most groups are whole now; the other hubs that their members met join what is left apart.
    apart = _with_group(_with_group(hub_pairs, groups, "a"), groups, "b").where("a_group <> b_group").select("a", "b")
    groups = _joined(groups, _confirmed(apart, texts, words, threshold))

    grouped = _with_group(_with_group(buckets, groups, "node"), groups, "hub")
    across = _across(grouped.where("node <> hub").select("hub", "node", F.col("node_group").alias("group")).distinct(), texts, words, threshold)
    more = _confirmed(_likely(across, nodes, bounds).select("a", "b"), texts, words, threshold)
    groups = _joined(groups, more)

    nodes_of = stored(classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component")), "classes")
    out = sketches.select("doc_id", "n_shingles", "set_key").join(nodes_of, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _across(followers: DataFrame, texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Pairs ``a, b`` of different groups that can reach the threshold t, for ``followers`` (``hub, node, group``) of one hub.

    The changes of a document are the shingles that either it or its hub has, not both.  Two
    documents of n and m shingles with p and q changes, c of them common, differ by p + q - 2c
    shingles.  They are linked if that is at most k * (n + m) with k = (1 - t) / (1 + t), so if
    2c >= (p - k * n) + (q - k * m).  These two terms are called excess here.  Where the groups
    differ, at least one document is not linked with the hub, so the greater excess is above k
    times the hub's size.  Changes are ordered from rare to frequent; the first common one has
    to leave ``room`` for c, itself included, in both documents.
    """
    up, down = threshold.numerator, threshold.denominator
    whole, part = down + up, down - up  # k = part / whole; excess is kept times whole

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, hub, own, other in zip(batch.column("a"), batch.column("b"), batch.column("sa"), batch.column("sb")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.int64) for s in (own, other))
                found = np.setxor1d(x, y, assume_unique=True)
                same = (hub.as_py(), node.as_py(), len(found) * whole - len(x) * part, len(y) * part)
                yield pa.RecordBatch.from_arrays([*(pa.array(np.full(len(found), v)) for v in same), pa.array(found)], ["hub", "node", "excess", "hub_part", "shingle"])

    several = followers.groupBy("hub").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    followers = stored(followers.join(several.select("hub"), "hub"), "followers")
    with small_batches(texts.sparkSession, PAIRS_AT_ONCE):
        sets = _with_sets(followers.select(F.col("node").alias("a"), F.col("hub").alias("b")), texts, words)
        changed = stored(sets.mapInArrow(changes, "hub long, node long, excess long, hub_part long, shingle long"), "changes")
    common = changed.join(changed.groupBy("hub", "shingle").agg(F.count("*").alias("n")).where("n > 1"), ["hub", "shingle"])
    from_here = Window.partitionBy("hub", "node").orderBy(F.desc("n"), "shingle")
    common = stored(common.withColumn("room", F.row_number().over(from_here)).join(followers, ["hub", "node"]), "common-changes")

    less = common.where(f"room * {whole} >= excess and 2 * room * {whole} > excess + hub_part")
    less = less.select("hub", "shingle", *(F.col(c).alias(f"a_{c}") for c in ("node", "group", "excess", "room")))
    more = common.select("hub", "shingle", *(F.col(c).alias(f"b_{c}") for c in ("node", "group", "excess", "room")))
    near = less.join(more, ["hub", "shingle"]).where(
        f"a_group <> b_group and a_excess <= b_excess and 2 * {whole} * least(a_room, b_room) >= a_excess + b_excess"
    )
    return near.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after further links."""
    if links.isEmpty():
        return groups
    stars = groups.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b"))
    return stored(connected_components(stars.union(links)), "groups")


def _sketches(plain: DataFrame, words: int, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, signature``; rows without shingles have nulls."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                low = signature(s, size)
                cut = low.reshape(-1, ROWS_PER_BAND).astype(np.uint64)
                keys = np.arange(len(cut), dtype=np.uint64)
                for i in range(ROWS_PER_BAND):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, i])
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), keys.view(np.int64), low.tobytes()))
            n, key, bands, sig = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sig, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "signature"],
            )

    return plain.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary")


def _likely(pairs: DataFrame, nodes: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """``a, b, matches`` of the pairs whose signatures leave a fair chance of reaching the threshold."""
    signatures = nodes.select("node", "signature")
    pairs = stored(pairs, "pairs")
    left = stored(pairs.join(signatures.withColumnsRenamed({"node": "a", "signature": "sa"}), "a"), "half")
    both = left.join(signatures.withColumnsRenamed({"node": "b", "signature": "sb"}), "b").select("a", "b", "sa", "sb")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, dtype=np.int64)
            if batch.num_rows:
                sa, sb = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(batch.num_rows, -1) for c in ("sa", "sb"))
                done = 0
                for upto, least in bounds:
                    matches[alive] += (sa[alive, done:upto] == sb[alive, done:upto]).sum(axis=1)
                    alive, done = alive[matches[alive] >= least], upto
            kept = batch.select(["a", "b"]).take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(matches[alive])], ["a", "b", "matches"])

    return both.mapInArrow(run, "a long, b long, matches long")


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is among ``ids``; only the ids are held in memory."""
    return texts.join(ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi")


def _with_sets(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``a, b`` and their full shingle sets ``sa, sb``; only the texts of paired documents are read again in full."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    with small_batches(texts.sparkSession, TEXTS_AT_ONCE):
        full = stored(_texts_of(ids, texts).mapInArrow(sets, "doc_id long, shingles binary"), "sets")
    left = stored(pairs.join(full.withColumnsRenamed({"doc_id": "a", "shingles": "sa"}), "a"), "half")
    return left.join(full.withColumnsRenamed({"doc_id": "b", "shingles": "sb"}), "b").select("a", "b", "sa", "sb")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    both = _with_sets(stored(pairs, "likely"), texts, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for sa, sb in zip(batch.column("sa"), batch.column("sb")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (sa, sb))
                common = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - common
                hits.append(union > 0 and threshold.denominator * common >= threshold.numerator * union)
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    with small_batches(texts.sparkSession, PAIRS_AT_ONCE):
        return stored(both.mapInArrow(run, "a long, b long").distinct(), "confirmed")


def _with_group(frame: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_group``, the component of the node in ``column`` (itself where it has no links)."""
    found = groups.select(F.col("node").alias(column), F.col("component").alias("_component"))
    return frame.join(found, column, "left").withColumn(f"{column}_group", F.coalesce("_component", column)).drop("_component")
