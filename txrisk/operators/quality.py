"""Ledger quality: validation rules, quarantine and re-delivered movements.

A movement is valid when its step is at least 1, its type is exactly one of
the five types (case, spaces and U+00A0 matter), its amount is known and not
negative, and its receiver is known. Balances, labels and flags may be NULL.
The first failing rule names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.measures import MOVEMENT_TYPES
from txrisk.sources.tables import MOVEMENT_COLUMNS, once


def rejection_reason(types: tuple[str, ...] = MOVEMENT_TYPES) -> Column:
    """First failing validation rule of a movement, NULL when it is valid."""
    return (
        F.when(F.col("step").isNull() | (F.col("step") < 1), F.lit("bad_step"))
        .when(F.col("type").isNull() | ~F.col("type").isin(list(types)), F.lit("bad_type"))
        .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit("bad_amount"))
        .when(F.col("nameDest").isNull(), F.lit("missing_receiver"))
    )


def classified_movements(tx: DataFrame) -> DataFrame:
    """Every movement once, all columns, with ``reason`` (NULL when valid)."""
    cols = [c for c in MOVEMENT_COLUMNS if c != "txn_id"]
    return once(tx, *cols).withColumn("reason", rejection_reason())


def valid_movements(tx: DataFrame) -> DataFrame:
    """The curated ledger: one row per valid movement, columns unchanged."""
    cols = [c for c in MOVEMENT_COLUMNS if c != "txn_id"]
    return once(tx.where(rejection_reason().isNull()), *cols)


def movement_quarantine(tx: DataFrame) -> DataFrame:
    """Movements failing validation, once each, with the first rule they break."""
    rows = tx.where(rejection_reason().isNotNull())
    rows = once(rows, "type", "step", "amount", "nameDest")
    return rows.select("txn_id", rejection_reason().alias("reason"), "type", "step", "amount")


def duplicate_deliveries(tx: DataFrame) -> DataFrame:
    """Movements delivered more than once, with their number of deliveries.

    Copies are identical, so grouping on the id together with the copied
    columns keeps a hash aggregate with map-side combining.
    """
    agg = tx.groupBy("txn_id", "loaded_at", "type", "amount", "step").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return agg.where(F.col("deliveries") >= 2).select(
        "txn_id", "deliveries", "loaded_at", "type", "amount", "step"
    )
