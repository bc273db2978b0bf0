"""Detector evaluation: confusion cells, recall, capture curves and signal lift.

Every measure is a conditional count in a single aggregate over the ledger.
Where rows per tier, score or cut-off are needed, the running totals are
computed with a window over those few aggregated rows, never over the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.measures import pct
from txrisk.functions.scoring import DEFAULT_CARD, Scorecard, signal_columns, tier_rank
from txrisk.functions.segments import outcome_label
from txrisk.operators.scoring import SCORE_INPUTS, tiered, watchlist
from txrisk.sources.tables import TOTAL, once


def confusion_matrix(tx: DataFrame, flag: str = "isFlaggedFraud") -> DataFrame:
    """Movements per (label, flag) pair that occurs, with the cell's name."""
    rows = once(tx, "isFraud", flag)
    agg = rows.groupBy("isFraud", flag).agg(F.count(F.lit(1)).alias("transaction_count"))
    return agg.select(
        "isFraud", flag, outcome_label("isFraud", flag).alias("classification"), "transaction_count"
    ).orderBy(F.col("isFraud").desc_nulls_last(), F.col(flag).desc_nulls_last())


def flag_by_type(tx: DataFrame, flag: str = "isFlaggedFraud") -> DataFrame:
    """The existing detector's confusion cells per type as stored, plus unknown labels."""
    rows = once(tx, "type", "isFraud", flag)
    t, f = F.col("isFraud"), F.col(flag)
    agg = rows.groupBy("type").agg(
        F.count_if((t == 1) & (f == 1)).alias("tp"),
        F.count_if((t == 1) & (f == 0)).alias("fn"),
        F.count_if((t == 0) & (f == 1)).alias("fp"),
        F.count_if((t == 0) & (f == 0)).alias("tn"),
        F.count_if(t.isNull() | f.isNull()).alias("unknown"),
    )
    return agg.orderBy(F.col("type").asc_nulls_last())


def detector_comparison(
    tx: DataFrame, card: Scorecard = DEFAULT_CARD, min_score: int = 4, flag: str = "isFlaggedFraud"
) -> DataFrame:
    """The existing flag against ``risk_score >= min_score``: four cells, recall and miss rate.

    Only movements with a 0/1 label and a known prediction count. One pass
    computes both detectors' cells; ``stack`` turns them into two rows.
    """
    rows = tiered(tx, "isFraud", flag, card=card)
    t = F.col("isFraud")
    known = t.isin(0, 1)
    flagged = F.col(flag)
    by_score = F.col("risk_score") >= min_score
    agg = rows.agg(
        F.count_if(known & (t == 1) & (flagged == 1)).alias("f_tp"),
        F.count_if(known & (t == 1) & (flagged == 0)).alias("f_fn"),
        F.count_if(known & (t == 0) & (flagged == 1)).alias("f_fp"),
        F.count_if(known & (t == 0) & (flagged == 0)).alias("f_tn"),
        F.count_if(known & (t == 1) & by_score).alias("s_tp"),
        F.count_if(known & (t == 1) & ~by_score).alias("s_fn"),
        F.count_if(known & (t == 0) & by_score).alias("s_fp"),
        F.count_if(known & (t == 0) & ~by_score).alias("s_tn"),
    )
    two = agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("existing_flag").alias("detector"), F.col("f_tp").alias("tp"), F.col("f_fn").alias("fn"),
                         F.col("f_fp").alias("fp"), F.col("f_tn").alias("tn")),
                F.struct(F.lit("risk_score").alias("detector"), F.col("s_tp").alias("tp"), F.col("s_fn").alias("fn"),
                         F.col("s_fp").alias("fp"), F.col("s_tn").alias("tn")),
            )
        )
    )
    positives = F.col("tp") + F.col("fn")
    return two.select(
        "detector", "tp", "fn", "fp", "tn",
        pct("tp", positives).alias("recall_pct"),
        pct("fn", positives).alias("miss_rate_pct"),
    )


def watchlist_recall(
    tx: DataFrame, card: Scorecard = DEFAULT_CARD, min_score: int = 4, k: int = 50
) -> DataFrame:
    """The watchlist against confirmed labels: listed, hits, false alarms, recall, precision.

    The ledger's fraud count is a scalar subquery next to the list's aggregate.
    """
    listed = watchlist(tx, card, min_score, k).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("confirmed_fraud") == 1).alias("hits"),
        F.count_if(F.col("confirmed_fraud") == 0).alias("false_positives"),
    )
    frauds = once(tx.where(F.col("isFraud") == 1)).agg(F.count(F.lit(1)))
    both = listed.withColumn("all_frauds", frauds.scalar())
    return both.select(
        "listed", "hits", "false_positives", "all_frauds",
        pct("hits", "all_frauds").alias("recall_pct"),
        pct("hits", "listed").alias("precision_pct"),
    )


def tier_capture(tx: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Reviewing tiers from the top down: cumulative share of rows, frauds and fraud value."""
    rows = tiered(tx, "isFraud", card=card)
    agg = rows.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
        F.sum(F.when(F.col("isFraud") == 1, F.col("amount")).otherwise(F.lit(0))).alias("value"),
    ).withColumn("rank", tier_rank(F.col("risk_tier"), card))
    agg = agg.withColumn("fraud_value", F.coalesce(F.col("value"), F.lit(0)).cast(TOTAL))
    down = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    out = agg.select(
        "risk_tier", "transactions", "frauds", "fraud_value", "rank",
        F.sum("transactions").over(down).alias("cum_rows"),
        F.sum("frauds").over(down).alias("cum_frauds"),
        F.sum("fraud_value").over(down).alias("cum_value"),
        F.sum("transactions").over(whole).alias("all_rows"),
        F.sum("frauds").over(whole).alias("all_frauds"),
        F.sum("fraud_value").over(whole).alias("all_value"),
    )
    return out.select(
        "risk_tier", "transactions", "frauds", "fraud_value",
        pct("cum_rows", "all_rows").alias("cum_reviewed_pct"),
        pct("cum_frauds", "all_frauds").alias("cum_frauds_caught_pct"),
        _money_pct("cum_value", "all_value").alias("cum_value_caught_pct"),
    ).orderBy(F.col("rank"))


def _money_pct(part: str, whole: str):
    """``round(100 * part / whole, 2)`` for money sums, exact, half away from zero."""
    p = F.col(part).cast(TOTAL)
    w = F.nullif(F.col(whole).cast(TOTAL), F.lit(0))
    hundredths = F.call_function("div", F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2)
    signed = F.when((p < 0) != (w < 0), -hundredths).otherwise(hundredths)
    return signed.cast("double") / F.lit(100.0)


def threshold_sweep(tx: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """For every cut-off from 0 to the card's maximum: rows flagged and frauds caught."""
    rows = tiered(tx, "isFraud", card=card)
    per_score = rows.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("isFraud") == 1).alias("f"),
    )
    spark = tx.sparkSession
    cutoffs = spark.range(0, card.max_score + 1).select(F.col("id").cast("int").alias("min_score"))
    # Both sides hold at most max_score + 1 rows.
    counts = cutoffs.join(F.broadcast(per_score), F.col("risk_score") == F.col("min_score"), "left")
    counts = counts.select(
        "min_score",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("f"), F.lit(0)).alias("f"),
    )
    # Every score lies in 0..max_score, so the per-score rows add up to the ledger.
    whole = Window.partitionBy(F.lit(1))
    from_top = Window.orderBy(F.col("min_score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = counts.select(
        "min_score",
        F.sum("n").over(from_top).alias("flagged"),
        F.sum("f").over(from_top).alias("hits"),
        F.sum("n").over(whole).alias("all_rows"),
        F.sum("f").over(whole).alias("all_frauds"),
    )
    return out.select(
        "min_score", "flagged", "hits",
        pct("flagged", "all_rows").alias("reviewed_pct"),
        pct("hits", "all_frauds").alias("recall_pct"),
        pct("hits", "flagged").alias("precision_pct"),
    ).orderBy("min_score")


def signal_lift(tx: DataFrame, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """For each signal: how often it fires, the fraud it catches and its lift over the base rate."""
    signals = signal_columns(card)
    rows = once(tx, "isFraud", *SCORE_INPUTS)
    fraud = F.col("isFraud") == 1
    aggs = [F.count(F.lit(1)).alias("all_rows"), F.count_if(fraud).alias("all_frauds")]
    for i, c in enumerate(signals.values()):
        aggs.append(F.count_if(c != 0).alias(f"fired_{i}"))
        aggs.append(F.count_if((c != 0) & fraud).alias(f"hits_{i}"))
    agg = rows.agg(*aggs)
    stacked = agg.select(
        "all_rows", "all_frauds",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("signal"),
                        F.col(f"fired_{i}").alias("fired"),
                        F.col(f"hits_{i}").alias("fired_frauds"),
                        F.lit(i).alias("pos"),
                    )
                    for i, name in enumerate(signals.keys())
                ]
            )
        ),
    )
    # (fired_frauds / fired) / (all_frauds / all_rows), with a single rounding.
    lift = (F.col("fired_frauds").cast("double") * F.col("all_rows").cast("double")) / F.nullif(
        F.col("fired").cast("double") * F.col("all_frauds").cast("double"), F.lit(0.0)
    )
    return stacked.select(
        "signal", "fired", "fired_frauds",
        pct("fired_frauds", "fired").alias("fired_rate_pct"),
        pct("fired_frauds", "all_frauds").alias("recall_pct"),
        lift.alias("lift"),
        "pos",
    ).orderBy("pos").drop("pos")
