"""Secrets in documents: candidates by pattern, false positives removed by a random forest.

Long runs of letters, digits and a few signs may be access keys, but also digests,
numbers or names.  One word may hold many, as in JSON without blanks.  The forest tells them apart by the candidate's length and characters, how often it
changes between kinds of characters, how much of it is dictionary words, the path it
was found under and the words next to it.  It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of key characters; equals signs only end it, as elsewhere they stand between a name and its value.
_CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=\-]))?"
#: Characters of context kept on either side of a candidate.
_NEAR = 64
#: From the text before a candidate the last field with a letter in it: the name that a value belongs to.
_FIELD = r"[^,;&?{}]*[A-Za-z][^,;&?{}]*[,;&?{}]*[^A-Za-z]*$"
#: Words that names and placeholders are made of.
_DICTIONARY = (
    "access account admin amount api app archive backup build cache card client commit config count customer data date default demo "
    "development digest document dummy example fake file group hash image index invoice item key local main message model name number "
    "order page part password placeholder private production public release report sample secret server service session source staging "
    "status string system table test token type update user value version your"
).split()
FEATURES = (
    "n_chars", "changes", "digits", "upper", "distinct", "dictionary", "hex", "path_tests", "path_settings",
    "says_secret", "says_digest", "assigned", "in_quotes",
)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: Column | None = None) -> DataFrame:
    """``doc_id, path, word, before, raw, after``: every run of 16 or more key characters.

    ``word`` is the place of the run's word among the text's words and ``raw`` the run with
    quotes around it.  ``before`` has the three words that precede the word, for its first
    run, and the name before the run inside the word; ``after`` is the next word, for the
    last run.  Of long words only the near end is given.
    """
    near = lambda word: F.right(word, F.lit(_NEAR))

    def runs(words: Column, i: Column) -> Column:
        word = F.get(words, i)
        parts = F.struct(F.regexp_extract_all(word, F.lit(_CANDIDATE), F.lit(0)).alias("runs"), F.split(word, _CANDIDATE).alias("gaps"))
        # The outer array has one element: its lambda binds the parts, which are then computed once for each word.
        return F.get(F.transform(F.array(parts), lambda p: F.transform(p["runs"], lambda run, k: F.struct(
            i.alias("word"),
            F.when(k == 0, F.concat_ws(" ", *[near(F.get(words, i - n)) for n in (3, 2, 1)])).otherwise("").alias("words"),
            F.when(k > 0, near(F.get(p["runs"], k - 1))).otherwise("").alias("previous"),
            near(F.get(p["gaps"], k)).alias("gap"), run.alias("run"), F.left(F.get(p["gaps"], k + 1), F.lit(1)).alias("end"),
            F.when(k == F.size(p["runs"]) - 1, F.coalesce(F.left(F.get(words, i + 1), F.lit(_NEAR)), F.lit(""))).otherwise("").alias("after"),
        ))), F.lit(0))

    def found(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when((F.length(w) >= 16) & w.rlike(_CANDIDATE), i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(places, lambda i: runs(words, i)))

    hits = F.get(F.transform(F.array(F.split(F.col(text_col), r"\s+")), found), F.lit(0))
    place = F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), place.alias("path"), F.inline(hits))
    quote = F.regexp_extract("gap", "[\"']$", 0)
    raw = F.concat(quote, "run", F.regexp_extract("end", "[\"']", 0))
    inside = F.left("gap", F.length("gap") - F.length(quote))
    # A long name is a run itself; right before a colon or equals sign it names the value.
    named = F.when(inside.rlike("^[\"']?[:=]+>?$"), F.concat("previous", inside)).otherwise(inside)
    field = F.regexp_extract(named, _FIELD, 0)
    before = F.concat_ws(" ", F.nullif("words", F.lit("")), F.nullif(F.when(field == "", named).otherwise(field), F.lit("")))
    return rows.select("doc_id", "path", "word", before.alias("before"), raw.alias("raw"), "after")


def with_features(found: DataFrame) -> DataFrame:
    """``found`` with ``candidate`` and the forest's features."""
    c, size = F.col("candidate"), F.length("candidate")
    kinds = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    says = lambda pattern: F.col("before").rlike(rf"(?i){pattern}").cast("double")
    words = "|".join(sorted(_DICTIONARY, key=lambda w: (-len(w), w)))
    held = F.regexp_extract_all("raw", F.lit(f"({_CANDIDATE})"), F.lit(1))
    return found.withColumn("candidate", F.coalesce(F.get(F.filter(held, lambda x: x.rlike("[0-9]")), F.lit(0)), F.get(held, F.lit(0)))).withColumns({
        "n_chars": size.cast("double"), "changes": share(kinds), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(c), words, "")) / size,
        "hex": c.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "path_tests": F.col("path").rlike(r"(?i)test|example|sample|fixture|doc").cast("double"),
        "path_settings": F.col("path").rlike(r"(?i)\.env|config|settings|secret|credential|deploy").cast("double"),
        "says_secret": says("token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"),
        "says_digest": says("sha-?[0-9]*|md5|digest|checksum|commit|revision|hash|uuid|etag|card|account|phone|order"),
        "assigned": F.concat_ws(" ", "before", "raw").rlike(r"[=:]>?\s*[\"']?[A-Za-z0-9+/=_\-]{16,}[\"']?\S*$").cast("double"),
        "in_quotes": F.col("raw").rlike("[\"'][A-Za-z0-9+/=_\\-]{16,}[\"']").cast("double"),
    })


def fit(labelled: DataFrame, *, trees: int = 30, depth: int = 8, seed: int = 3) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: ``path, before, raw, after`` as ``candidates`` gives them, and ``is_secret``."""
    rows = with_features(labelled.where("is_secret is not null and raw is not null").fillna("", ["path", "before", "after"]))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.withColumn("label", F.col("is_secret").cast("double")))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows.select("features", "label"))


def find_secrets(
    docs: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text", path: Column | None = None, *,
    least: float = 0.5,
) -> DataFrame:
    """``doc_id, word, n_chars, secret_sha256, probability``: the candidates that the forest takes for secrets.

    Secrets are named by digest, so the report can be shared.  Null and empty texts have
    none; rows without an id are searched too and reported with a null id; repeated
    rows are reported as often as they occur.  Other columns are ignored.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(candidates(docs, id_col, text_col, path)))
    scored = model.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    return scored.where(F.col("chance") >= least).select(
        "doc_id", "word", F.length("candidate").cast("long").alias("n_chars"), F.sha2("candidate", 256).alias("secret_sha256"), F.col("chance").alias("probability"),
    )
