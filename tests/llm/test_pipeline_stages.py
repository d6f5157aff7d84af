"""The corpus pipeline's filtering stages on odd rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, _row int"


def _say(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_near_duplicates_are_told_apart_without_unique_ids(spark):
    copied, other = _say(1), _say(2)
    rows = [(1, copied), (2, copied + " end"), (2, other), (None, _say(3)), (None, _say(3)), (None, _say(4)), (5, None), (5, ""), (6, "two words"), (6, "two words")]
    docs = spark.createDataFrame([(i, text, "en", None, 0) for i, text in rows], SCHEMA).repartition(3)
    left = P.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    assert len([t for t in texts if t in (copied, copied + " end")]) == 1
    assert sorted(t or "" for t in texts if t not in (copied, copied + " end")) == sorted([other, _say(3), _say(4), "", "", "two words"])


def test_each_text_is_identified_once(spark):
    docs = spark.createDataFrame([(1, _say(1), "en", "s", 0), (2, _say(2), "de", "s", 0)], SCHEMA)
    plan = P.identify_languages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_only_rows_with_benchmark_items_are_dropped(spark, scratch_dir):
    item = _say(7, 20)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = [(1, f"{_say(8)} {item} {_say(9)}"), (1, _say(10)), (None, f"x {item}"), (None, _say(11)), (3, None)]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], SCHEMA)
    left = P.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert left.columns == docs.columns and {r.text for r in left.collect()} == {_say(10), _say(11), None}
    unique = docs.where("doc_id = 3 or text like 'x %'").fillna(4, ["doc_id"])
    assert [r.doc_id for r in P.drop_benchmark_leaks(spark, unique, scratch_dir).collect()] == [3]


def test_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert P.drop_near_duplicates(spark, none, scratch_dir).count() == 0
    assert P.mix_sources(spark, none, scratch_dir).count() == 0
