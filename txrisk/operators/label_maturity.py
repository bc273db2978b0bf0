"""How the known fraud of each day grows and shrinks as decisions arrive.

A decision matters from the first whole week after its movement by which it was
made. Of a movement's decisions in one week the last one wins, so at most one
change per movement and week is left. Summed by day and week these changes are a
small table, and running totals over it give the known fraud at every point in
time from one pass over the ledger and one over the decisions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.measures import pct
from txrisk.operators.lateness import HOUR_MICROS, LEDGER_ORIGIN
from txrisk.sources.tables import once

WEEK_MICROS = 7 * 24 * HOUR_MICROS


def fraud_label_maturity(tx: DataFrame, updates: DataFrame, weeks: int = 12, origin: datetime = LEDGER_ORIGIN) -> DataFrame:
    """Per day and week after it, the day's movements and how many of them were known as fraud by then.

    Labels as delivered count as known from the start, and missing ones as no
    fraud. Decisions about unknown movements change nothing.
    """
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int")
    delivered = F.coalesce(F.col("isFraud") == 1, F.lit(False)).cast("int")
    rows = once(tx.where(F.col("step") >= 1), "step", "isFraud")
    days = rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("transactions"), F.sum(delivered).alias("delivered"))

    step_end = F.lit(int(origin.timestamp()) * 1_000_000) + F.col("step").cast("long") * HOUR_MICROS
    waited = F.greatest(F.unix_micros("decided_at") - step_end, F.lit(0))
    decided = rows.join(updates.select("txn_id", "update_id", "decided_at", "is_fraud"), "txn_id")
    weekly = (
        decided.groupBy("txn_id", "step", "isFraud", F.call_function("div", waited + (WEEK_MICROS - 1), F.lit(WEEK_MICROS)).alias("week"))
        .agg(F.max(F.struct("decided_at", "update_id", "is_fraud")).alias("last"))
        .where(F.col("week") <= weeks)
        .withColumn("label", F.coalesce(F.col("last.is_fraud") == 1, F.lit(False)).cast("int"))
    )
    label_before = F.lag("label").over(Window.partitionBy("txn_id").orderBy("week"))
    changes = weekly.select(day.alias("day"), "week", (F.col("label") - F.coalesce(label_before, delivered)).alias("change"))

    every = days.withColumn("weeks_after", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    by_week = changes.groupBy("day", F.col("week").cast("int").alias("weeks_after")).agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("weeks_after"))
    return (
        every.join(by_week, ["day", "weeks_after"], "left")
        .withColumn("fraud_cases", F.col("delivered") + F.coalesce(so_far, F.lit(0)))
        .select("day", "weeks_after", "transactions", "fraud_cases", pct("fraud_cases", "transactions").alias("fraud_rate_pct"))
    )
