"""A learned score for the upstream fraud flag of transactions.

A Spark ML pipeline of built-in feature stages and gradient-boosted trees:
training and scoring run distributed, and the fitted pipeline is saved so
new transactions can be scored later by loading it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "is_flagged"
# Training goes over all rows for every level of a tree; a task holds and reads about this many.
ROWS_PER_TASK = 200_000

CATEGORICAL = ["channel_key", "type_key", "category_key", "currency_key", "country_key"]
NUMERIC = ["amount_value", "amount_missing", "hour", "day_of_week", "day_of_month"]


def held_out(df: DataFrame) -> DataFrame:
    """Rows kept out of training: ids ending in the hex digit 0 or 1."""
    return df.where(F.col("transaction_id").rlike("[01]$"))


def training_rows(df: DataFrame) -> DataFrame:
    """Rows that may be trained on: every row not held out."""
    return df.where(~F.col("transaction_id").rlike("[01]$") | F.col("transaction_id").isNull())


def _key(c: str):
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(none)"))


def features(tx: DataFrame) -> DataFrame:
    """Model inputs from raw transactions; text fields lose case and edge-space variants."""
    return tx.select(
        "transaction_id",
        F.col(LABEL),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount_value"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.hour("transaction_date"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("transaction_date"), F.lit(0)).cast("double").alias("day_of_week"),
        F.coalesce(F.dayofmonth("transaction_date"), F.lit(0)).cast("double").alias("day_of_month"),
        _key("channel").alias("channel_key"),
        _key("transaction_type").alias("type_key"),
        _key("merchant_category").alias("category_key"),
        _key("currency").alias("currency_key"),
        _key("location_country").alias("country_key"),
    )


def pipeline(rows: DataFrame, seed: int = 42) -> Pipeline:
    """Index the text features, assemble one vector, and fit gradient-boosted trees.

    Trees need as many bins as the widest text feature of ``rows`` has values,
    and one for values not seen.
    """
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep").fit(rows)
    bins = max(32, *[len(labels) + 1 for labels in indexer.labelsArray])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_ix" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=5, maxBins=bins,
                        stepSize=0.3, seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt])


def dealt(rows: DataFrame) -> DataFrame:
    """The rows in parts of about ``ROWS_PER_TASK``, if they are more than that.

    Files compress transactions well, so one part of a file can hold millions.
    Rows are dealt by their values, so every run deals them alike.
    """
    count = rows.count()
    if count <= ROWS_PER_TASK:
        return rows
    parts = max(-(-count // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, *rows.columns)


def train(tx: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit on labelled rows that are not held out."""
    rows = dealt(features(training_rows(tx.where(F.col(LABEL).isNotNull()))))
    return pipeline(rows, seed).fit(rows.withColumn("label", F.col(LABEL).cast("double")))


def score(model: PipelineModel, tx: DataFrame) -> DataFrame:
    """``transaction_id`` and ``flag_score``, the probability of the flag, for every row of ``tx``."""
    scored = model.transform(features(tx))
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("flag_score"))


def train_and_score(tx: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """Train, save the fitted pipeline to ``model_path``, and score the held-out labelled rows with it."""
    train(tx, seed).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    return score(model, held_out(tx.where(F.col(LABEL).isNotNull())))
