"""The text and vector operators as jobs over a folder of Parquet tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  ``documents`` has
``doc_id, text, lang, source``; ``pages`` has ``page_id, url, html``; ``benchmark`` has
``item_id, text``; ``embeddings`` has ``vec_id, embedding``.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import decontamination, language, mixing, near_duplicates, packing, pages, repeated_text, source_divergence, token_counts, url_filter, vector_search
from branchlens.session import shared_dir

TOKENIZER = "byte_bpe_50k.json"
#: Weights of the training mix; sources of one language share alike.
MIX_WEIGHTS = {"layout": {"prose": 9.0, "table": 1.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}

#: Pages that the crawl takes or leaves, as (host, path, action); all that no entry fits are taken.
URL_ENTRIES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def mix_levels() -> dict[str, Column]:
    """The tree of the training mix: layout of the text, language, source."""
    layout = F.when(F.contains(F.col("text"), F.lit(" | ")), "table").otherwise("prose")
    return {"layout": layout, "lang": F.col("lang"), "source": F.col("source")}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = language.fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_contained(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the training mix, once for each epoch that uses them."""
    mixed = mixing.mix(read(spark, data_dir, "documents"), mix_levels(), weights=MIX_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", "mix_epoch", mixing.text_tokens(F.col("text")).alias("tokens"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_pages(read(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), words=3, threshold=Fraction(85, 100))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_documents(read(spark, data_dir, "documents"), token_counts.read_tokenizer(TOKENIZER))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return repeated_text.remove_repeats(read(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents; the folder's cache lies in the shared folder and serves later runs."""
    cache = f"{shared_dir(spark)}/token-counts/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    return token_counts.count_tokens(read(spark, data_dir, "documents"), token_counts.read_tokenizer(TOKENIZER), cache)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return vector_search.top_matches(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl's allow and block entries."""
    entries = spark.createDataFrame(URL_ENTRIES, "host string, path string, action string")
    return url_filter.judge_urls(read(spark, data_dir, "pages"), entries)


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence.source_divergence(read(spark, data_dir, "documents"))
