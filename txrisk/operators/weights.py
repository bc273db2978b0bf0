"""Learn points for the rule signals from confirmed labels.

The five signals are binary, so a logistic regression on them only needs the
number of movements and frauds for each of the at most 2^5 combinations of
fired signals. Those counts are one grouped aggregate over the ledger; the
regression is then fitted by Spark ML on the few aggregated rows, weighted by
their counts, which is the same fit as on the whole ledger.

Each combination starts with half a fraud and half a regular movement. Without
them a signal that every fraud fires would get an endless weight, and leave no
points to the others.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.scoring import DEFAULT_CARD, Scorecard, rule_condition
from txrisk.operators.scoring import SCORE_INPUTS
from txrisk.sources.tables import once

PRIOR_WEIGHT = 0.5


def signal_combinations(tx: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Movements with a known label per combination of fired signals, with the label."""
    fired = {rule.output: F.coalesce(rule_condition(rule), F.lit(False)).cast("double") for rule in card.rules}
    rows = once(tx.where(F.col("isFraud").isin(0, 1)), "isFraud", *SCORE_INPUTS)
    return rows.groupBy(*[c.alias(n) for n, c in fired.items()], F.col("isFraud").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def _prior(tx: DataFrame, names: list[str]) -> DataFrame:
    """Every combination of fired signals with both labels, each weighing ``PRIOR_WEIGHT``."""
    number = F.col("id")
    bits = [F.shiftright(number, place + 1).bitwiseAND(F.lit(1)).cast("double").alias(name) for place, name in enumerate(names)]
    return tx.sparkSession.range(2 ** (len(names) + 1)).select(
        *bits, number.bitwiseAND(F.lit(1)).cast("double").alias("label"), F.lit(PRIOR_WEIGHT).alias("weight")
    )


def signal_weight_fit(tx: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """One row per signal: its hand-set points, fitted log-odds weight, odds ratio and fitted points.

    ``fitted_points`` rescales the positive weights so that the strongest
    signal gets the card's largest point value, rounded to whole points;
    signals that do not raise the odds get 0.
    """
    names = [rule.output for rule in card.rules]
    combos = signal_combinations(tx, card).unionByName(_prior(tx, names))
    data = combos.select(array_to_vector(F.array(*names)).alias("features"), "label", "weight")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=200
    ).fit(data)
    coefs = [float(c) for c in model.coefficients.toArray()]
    top_points = max((r.points for r in card.rules), default=0)
    top_weight = max((c for c in coefs if c > 0), default=0.0)
    rows = []
    for rule, coef in zip(card.rules, coefs):
        fitted = int(round(top_points * coef / top_weight)) if coef > 0 and top_weight > 0 else 0
        rows.append((rule.output, int(rule.points), coef, math.exp(coef), fitted))
    spark = tx.sparkSession
    return spark.createDataFrame(
        rows, "signal string, hand_points int, weight double, odds_ratio double, fitted_points int"
    ).withColumn("intercept", F.lit(float(model.intercept)))
