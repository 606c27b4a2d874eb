"""Synthetic generators and the fraud-flag model."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bankflow.operators import fraud_model
from bankflow.sources.tables import read_table

AS_OF = dt.date(2026, 1, 1)


def _countries(spark):
    return spark.createDataFrame([("Japan", "JPY", ["Kobe", "Kyoto"]), ("India", "INR", ["Pune", "Surat", "Goa"])],
                                 "country string, currency string, cities array<string>")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_flag_model_beats_the_bar_on_held_out_rows(spark, sf001, tmp_path):
    tx = read_table(spark, sf001, "raw_transactions")
    scores = fraud_model.train_and_score(tx, str(tmp_path / "model"))
    labelled = fraud_model.held_out(tx.where(F.col("is_flagged").isNotNull()))
    assert scores.count() == labelled.count()
    assert scores.where((F.col("flag_score") < 0) | (F.col("flag_score") > 1)).count() == 0
    model = fraud_model.PipelineModel.load(str(tmp_path / "model"))
    scored = model.transform(fraud_model.features(labelled)).withColumn("label", F.col("is_flagged").cast("double"))
    assert BinaryClassificationEvaluator().evaluate(scored) >= 0.70


def test_flag_model_is_reproducible(spark, tmp_path):
    import os

    from tests.conftest import data_root

    tx = read_table(spark, os.path.join(data_root(), "sf0.001"), "raw_transactions")
    first = fraud_model.train_and_score(tx, str(tmp_path / "a"), seed=5).orderBy("transaction_id", "flag_score")
    second = fraud_model.train_and_score(tx, str(tmp_path / "b"), seed=5).orderBy("transaction_id", "flag_score")
    assert first.collect() == second.collect()


def test_generated_dataset_lands_consistent_feeds(spark):
    import os

    from bankflow.plans import synthetic
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    report = {r.feed: r for r in synthetic.generate_bank_dataset(spark, folder).collect()}
    assert set(report) == {"transactions", "customers", "accounts", "credits", "watchlists"}
    assert all(r.orphan_rows == 0 for r in report.values())
    for feed in ("transactions", "customers", "watchlists"):
        assert report[feed].rows == read_table(spark, folder, f"raw_{feed}").count()
        assert report[feed].distinct_keys == report[feed].rows
    assert report["credits"].rows == report["customers"].rows
    assert report["customers"].rows <= report["accounts"].rows <= 3 * report["customers"].rows
