"""Token counts of documents, kept in a cache keyed by content and tokenizer.

Counting is slow and texts recur, within a corpus and between its deliveries.
Each text is known by the digest of its normalised content, each tokenizer by
the digest of its file.  Counts already in the cache are joined; only distinct
texts that miss are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.tokenizing import shared_encoder

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def same_text(text: Column) -> Column:
    """Content that is equal only for equal texts; null counts as empty."""
    return F.coalesce(text, F.lit(""))


def count_tokens(
    docs: DataFrame, spec: str, cache: str, id_col: str = "doc_id", text_col: str = "text", *,
    limit: int = 1024, normalise=same_text,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``spec`` is a tokenizer file's content and ``cache`` the path of the Parquet
    cache, created on first use.  ``normalise`` must map texts to one content only
    if the tokenizer gives them the same count.  A null text counts as empty: no
    bytes, no tokens.  Repeated rows are encoded once and returned as often as they
    occur.  Other columns are ignored.  Two jobs may append to one cache at the same
    time; a text that both met is then stored twice, with the same count.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(f"{tokenizers.__version__}\\n{spec}".encode()).hexdigest()
    rows = docs.select(F.col(id_col).alias("doc_id"), normalise(F.col(text_col)).alias("text"), F.octet_length(same_text(F.col(text_col))).cast("long").alias("n_bytes"))
    keyed = rows.withColumn("content", F.unhex(F.sha2("text", 256)))

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.select("content", "text")
    try:
        misses = misses.join(known(), "content", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    sent = spark.sparkContext.broadcast(spec)  # executors need not see the tokenizer's file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        for batch in batches:
            counts = [len(encoder.ids(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    distinct = misses.groupBy("content").agg(F.first("text").alias("text"))
    counted = distinct.mapInArrow(encode, "content binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    return keyed.drop("text").join(known(), "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
