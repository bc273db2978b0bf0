"""A fraud model learnt from past movements, to score new ones and to test against the hand-set risk score.

A logistic regression over what a movement shows by itself: its type, hour of
the day, amount, balances, and the signals of the rule card. It reads no label
of the movements it scores and nothing that happens after them. Inputs are
column expressions and the model is Spark ML's, so learning and scoring are
passes over the ledger; missing values have an input of their own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.measures import MOVEMENT_TYPES
from txrisk.functions.scoring import DEFAULT_CARD, risk_score, signal_columns
from txrisk.operators.scoring import SCORE_INPUTS
from txrisk.sources.tables import once

MONEY_INPUTS = [name for name in SCORE_INPUTS if name != "type"]
#: Two thirds of a month.
LAST_TRAINING_STEP = 496


def _inputs() -> dict[str, Column]:
    inputs = {f"type_{name}": F.col("type") == name for name in MOVEMENT_TYPES}
    for name in MONEY_INPUTS:
        size = F.log1p(F.abs(F.col(name).cast("double")))
        inputs |= {f"{name}_size": size, f"{name}_zero": F.col(name) == 0, f"{name}_missing": F.col(name).isNull()}
    hour = F.pmod(F.col("step") - 1, F.lit(24))
    inputs |= {f"hours_from_{first}": hour.between(first, first + 3) for first in range(0, 24, 4)}
    inputs["takes_all"] = F.col("amount") == F.col("oldbalanceOrg")
    inputs["sender_adds_up"] = F.col("oldbalanceOrg") - F.col("amount") == F.col("newbalanceOrig")
    inputs["receiver_adds_up"] = F.col("oldbalanceDest") + F.col("amount") == F.col("newbalanceDest")
    inputs |= signal_columns(DEFAULT_CARD)
    return {f"input_{name}": F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in inputs.items()}


def with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``features``."""
    inputs = _inputs()
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows.withColumns(inputs)).drop(*inputs)


def learn(tx: DataFrame, last_step: int = LAST_TRAINING_STEP) -> LogisticRegressionModel | None:
    """Fit on all movements up to ``last_step`` that have a label; ``None`` without both frauds and legitimate ones."""
    known = once(tx.where((F.col("step") <= last_step) & F.col("isFraud").isin(0, 1)), "step", "isFraud", *SCORE_INPUTS)
    if len(known.select("isFraud").distinct().take(2)) < 2:
        return None
    rows = with_features(known).select("features", F.col("isFraud").cast("double").alias("label"))
    return LogisticRegression(regParam=1e-5, maxIter=50).fit(rows)


def score(tx: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Every movement of ``tx`` with its ``risk_score`` and ``fraud_probability`` (NULL without a model)."""
    rows = once(tx, "step", "isFraud", *SCORE_INPUTS).withColumn("risk_score", risk_score(DEFAULT_CARD))
    if model is None:
        return rows.select("txn_id", "isFraud", "risk_score", F.lit(None).cast("double").alias("fraud_probability"))
    scored = model.transform(with_features(rows))
    return scored.select("txn_id", "isFraud", "risk_score", vector_to_array("probability")[1].alias("fraud_probability"))


def ranking_quality(scored: DataFrame, value: str) -> float | None:
    """The share of pairs of a fraud and a legitimate movement in which the fraud has the higher ``value``; ties count half.

    ``None`` if there is no such pair.
    """
    known = scored.where(F.col("isFraud").isin(0, 1) & F.col(value).isNotNull())
    rows = known.select(F.col(value).cast("double").alias("value"), F.col("isFraud").cast("double").alias("label"))
    if len(rows.select("label").distinct().take(2)) < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="value", labelCol="label", numBins=0).evaluate(rows)
