"""Arrival lateness: how long after its hour a movement lands in the ledger.

Step ``s`` covers the hour ending at the ledger's origin plus ``s`` hours. The
lateness of a movement is its ``loaded_at`` minus that end, computed on epoch
microseconds, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.sources.tables import once

# The ledger's time origin: step s ends at this instant plus s hours.
LEDGER_ORIGIN = datetime(2026, 3, 1, tzinfo=timezone.utc)
HOUR_MICROS = 3_600_000_000


def _origin_micros(origin: datetime) -> int:
    return int(origin.timestamp()) * 1_000_000


def lateness_micros(origin: datetime = LEDGER_ORIGIN) -> Column:
    step_end = F.lit(_origin_micros(origin)) + F.col("step").cast("long") * F.lit(HOUR_MICROS)
    return F.unix_micros(F.col("loaded_at")) - step_end


def lateness_profile(tx: DataFrame, origin: datetime = LEDGER_ORIGIN) -> DataFrame:
    """Per day of steps: movements landing within 1 hour, 1 day, 7 days, or later; worst lateness."""
    rows = once(tx.where(F.col("step") >= 1), "step", "loaded_at")
    late = lateness_micros(origin)
    hour, day = F.lit(HOUR_MICROS), F.lit(24 * HOUR_MICROS)
    rows = rows.select(
        (F.floor((F.col("step") - 1) / 24) + 1).cast("int").alias("day"), late.alias("late")
    )
    agg = rows.groupBy("day").agg(
        F.count_if(F.col("late") <= hour).alias("within_1h"),
        F.count_if((F.col("late") > hour) & (F.col("late") <= day)).alias("within_1d"),
        F.count_if((F.col("late") > day) & (F.col("late") <= day * 7)).alias("within_7d"),
        F.count_if(F.col("late") > day * 7).alias("later"),
        F.max("late").alias("max_late"),
    )
    return agg.select(
        "day", "within_1h", "within_1d", "within_7d", "later",
        (F.col("max_late").cast("double") / F.lit(float(HOUR_MICROS))).alias("max_lateness_hours"),
    ).orderBy("day")


def hourly_counts_with_cutoff(
    tx: DataFrame, lateness_hours: float = 24, origin: datetime = LEDGER_ORIGIN
) -> DataFrame:
    """Per step: movements and frauds that arrived within the allowed lateness, and how many did not.

    This is what an event-time aggregation with a watermark of
    ``lateness_hours`` would keep, computed in batch for sizing the cut-off.
    """
    rows = once(tx.where(F.col("step") >= 1), "step", "loaded_at", "isFraud")
    on_time = lateness_micros(origin) <= F.lit(int(lateness_hours * HOUR_MICROS))
    agg = rows.groupBy(F.col("step").alias("hour")).agg(
        F.count_if(on_time).alias("on_time_transactions"),
        F.count_if(on_time & (F.col("isFraud") == 1)).alias("on_time_fraud_cases"),
        F.count_if(~on_time).alias("late_dropped"),
    )
    return agg.orderBy("hour")
