"""From raw documents to packed token ids, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next one's ``docs``.  All but the last return the
columns of ``docs``.  Null or empty texts don't survive the first stage; an empty
table stays empty throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from branchlens.llm import decontamination, jobs, language, mixing, near_duplicates, packing, token_counts
from branchlens.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter and set ``lang`` to the identified language; ambiguous texts keep a label they have."""
    found = language.identify(docs, language.fit(docs), into="_language")
    known = found.where(F.col("_language.lang") != language.UNDETERMINED)
    lang = F.when(F.col("_language.ambiguous"), F.coalesce("lang", "_language.lang")).otherwise(F.col("_language.lang"))
    return known.withColumn("lang", lang).select(*docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells all its rows apart.

    That is ``doc_id`` where it is filled and unique.  Otherwise rows are numbered and
    stored with their numbers, so a lost executor can't number them anew.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if isinstance(docs.schema["doc_id"].dataType, LongType) and unclear.isEmpty():
        return docs, "doc_id"
    name = "_row"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names in its column ``doc_id``."""
    names = dropped.select(F.col("doc_id").alias(row)).distinct()
    return docs.join(names.hint("shuffle_hash"), row, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows are told apart even where ids are missing or repeated."""
    rows, row = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(rows, id_col=row)
    return _without(rows, row, groups.where("not kept")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, row = _numbered(docs)
    leaks = decontamination.find_contained(rows, jobs.read(spark, data_dir, "benchmark"), id_col=row)
    return _without(rows, row, stored(leaks.select("doc_id").distinct(), "leaks")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the training mix; a document that several epochs use comes several times."""
    return mixing.mix(docs, jobs.mix_levels(), weights=jobs.MIX_WEIGHTS).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in rows of fixed length."""
    return packing.pack_documents(docs, token_counts.read_tokenizer(jobs.TOKENIZER))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
