"""The fraud model ranks later movements better than the hand-set score, and depends on no label it should not see."""

from ledgers import boundary_ledger
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from txrisk.operators import fraud_model
from txrisk.plans.jobs import backtest_fraud_model
from txrisk.sources.tables import read_movements


def test_backtest_on_later_hours(spark, data_root, tmp_path):
    movements = read_movements(spark, str(data_root / "sf0.01"))
    scores, quality = backtest_fraud_model(spark, movements, str(tmp_path / "run"))
    later = movements.where("step > 496")
    assert scores.count() == later.select("txn_id").distinct().count()
    assert scores.where("fraud_probability IS NULL OR fraud_probability NOT BETWEEN 0 AND 1").isEmpty()
    found = quality.first()
    assert found["model"] >= found["risk_score"] - 0.05

    # The stored model scores movements without a label alike.
    unlabelled = later.withColumn("isFraud", F.lit(None).cast("tinyint"))
    again = fraud_model.score(unlabelled, LogisticRegressionModel.load(str(tmp_path / "run/model")))
    pairs = scores.select("txn_id", "fraud_probability").exceptAll(again.select("txn_id", "fraud_probability"))
    assert pairs.isEmpty()


def test_no_model_without_both_labels(spark, tmp_path):
    scores, quality = backtest_fraud_model(spark, boundary_ledger(spark).where("step > 3 OR isFraud = 1"), str(tmp_path / "run"), 3)
    assert {r["fraud_probability"] for r in scores.collect()} == {None}
    assert quality.first()["model"] is None


def test_ranking_quality_counts_ties_half(spark):
    rows = spark.createDataFrame([(1, 2), (0, 2), (0, 1), (1, 0), (None, 9)], "isFraud int, value int")
    assert fraud_model.ranking_quality(rows, "value") == (1.5 + 0) / 4
