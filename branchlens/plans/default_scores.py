"""How likely a loan is to go bad, learned from settled loans.

A logistic regression over facts that were known when the loan began: its amount,
rate, term, type, branch and start, and its customer's age, gender and time with the
bank.  Its intercept makes the mean probability match the share of bad loans.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions import is_bad_status, label, utc_date
from branchlens.sources import BankTables, Warehouse

_LABELS = ["loan_type", "branch", "gender"]
_NUMBERS = ["amount", "rate", "term", "instalment_share", "start_year", "age", "years_with_bank"]
#: One settled loan in this many is kept out of training for the measure.
HELD_OUT = 5


def loan_facts(t: BankTables) -> DataFrame:
    """``loan_id, branch_id, outcome`` and what was known of each loan when it began; a missing number is 0 and flagged.

    ``outcome`` is 1 for bad loans, 0 for closed ones and NULL for all others.
    """
    customers = t.customers.select("customer_id", F.col("date_of_birth").alias("born"), label("gender").alias("gender"), utc_date("created_at").alias("joined"))
    start, joined = F.col("start_date"), F.datediff("start_date", "joined") / 365.25
    numbers = {
        "amount": F.log1p(F.greatest(F.col("loan_amount").cast("double"), F.lit(0.0))),
        "rate": F.col("interest_rate"),
        "term": F.col("term_months").cast("double"),
        "instalment_share": F.try_divide(F.lit(1.0), F.col("term_months")),
        "start_year": F.year(start) + F.dayofyear(start) / 366,
        "age": F.datediff(start, "born") / 365.25,
        "years_with_bank": F.when(joined >= 0, joined),  # a later registration was not known then
    }
    labels = {"loan_type": label("loan_type"), "branch": F.col("branch_id").cast("string"), "gender": F.col("gender")}
    usable = {n: F.when(~F.isnan(c.cast("double")), c.cast("double")) for n, c in numbers.items()}
    return t.loans.join(customers, "customer_id", "left").select(
        "loan_id", "branch_id",
        F.when(is_bad_status(), 1).when(label("status") == "closed", 0).alias("outcome"),
        *[F.concat(F.lit("="), F.coalesce(c, F.lit(""))).alias(n) for n, c in labels.items()],  # indexed labels can't be empty
        *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in usable.items()],
        *[c.isNull().cast("double").alias(f"no_{n}") for n, c in usable.items()],
    )


def fit_default_model(settled: DataFrame) -> PipelineModel:
    """A model of ``outcome`` from settled loans with both outcomes among them."""
    indexed, encoded = [f"{c}_index" for c in _LABELS], [f"{c}_vector" for c in _LABELS]
    return Pipeline(stages=[
        StringIndexer(inputCols=_LABELS, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*_NUMBERS, *[f"no_{n}" for n in _NUMBERS], *encoded], outputCol="features"),
        LogisticRegression(labelCol="outcome", regParam=0.01, maxIter=50),
    ]).fit(settled)


def ranking_quality(settled: DataFrame) -> tuple[float | None, int]:
    """How well a model ranks settled loans it has not seen, and how many those are.

    The measure is the area under the ROC curve: the chance that a bad loan gets a
    higher probability than a closed one, 0.5 for guessing.  It is None when the loans
    kept out, or those left, share one outcome.
    """
    kept_out = F.pmod(F.xxhash64("loan_id"), F.lit(HELD_OUT)) == 0
    train, test = settled.where(~kept_out), settled.where(kept_out)
    outcomes = [df.agg(F.count("*"), F.count_distinct("outcome")).first() for df in (train, test)]
    if min(n for _, n in outcomes) < 2:
        return None, outcomes[1][0]
    return BinaryClassificationEvaluator(labelCol="outcome").evaluate(fit_default_model(train).transform(test)), outcomes[1][0]


def loan_default_scores(t: BankTables, warehouse: Warehouse) -> DataFrame:
    """``loan_id, branch_id, outcome, default_probability`` for every loan.

    With one outcome among the settled loans every probability equals it; with none
    settled it is NULL.  The ranking quality on loans kept out of training is stored as
    the table ``loan_default_model``; the scores come from a model of all settled loans.
    """
    facts = loan_facts(t)
    settled = facts.where("outcome is not null").persist()
    try:
        count, share = settled.agg(F.count("*"), F.avg("outcome")).first()
        mixed = count > 0 and 0 < share < 1
        quality, tested = ranking_quality(settled) if mixed else (None, 0)
        model = fit_default_model(settled) if mixed else None
    finally:
        settled.unpersist()
    report = [(count, share, tested, quality)]
    warehouse.write("loan_default_model", t.loans.sparkSession.createDataFrame(
        report, "settled_loans long, bad_share double, held_out_loans long, held_out_auc double"
    ))
    if model is None:
        return facts.select("loan_id", "branch_id", "outcome", F.lit(share).cast("double").alias("default_probability"))
    return model.transform(facts).select("loan_id", "branch_id", "outcome", vector_to_array("probability")[1].alias("default_probability"))
