"""Balance behaviour: drained senders and receivers whose balance stays zero.

Both analyses restrict to the risky types first; the type filter is on a
stored column, so it reaches the Parquet scan (and prunes partitions when the
ledger is partitioned by type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.measures import RISKY_TYPES, mean_money, pct
from txrisk.sources.tables import once


def dest_unchanged():
    """Receiver balance zero before and after a positive amount; NULL when unknown."""
    return (F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0) & (F.col("amount") > 0)


def balance_drainage(tx: DataFrame, types: tuple[str, ...] = RISKY_TYPES) -> DataFrame:
    """Sender balances before and after, and how often they end at zero, per label.

    An already empty sender counts as drained here (only the closing balance
    is tested), unlike the scoring signal.
    """
    rows = once(tx.where(F.col("type").isin(list(types))), "isFraud", "oldbalanceOrg", "newbalanceOrig")
    agg = rows.groupBy("isFraud").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("oldbalanceOrg").alias("before_sum"),
        F.count("oldbalanceOrg").alias("before_n"),
        F.sum("newbalanceOrig").alias("after_sum"),
        F.count("newbalanceOrig").alias("after_n"),
        F.count_if(F.col("newbalanceOrig") == 0).alias("drained_to_zero_count"),
    )
    return agg.select(
        "isFraud",
        "transactions",
        mean_money("before_sum", "before_n").alias("avg_balance_before"),
        mean_money("after_sum", "after_n").alias("avg_balance_after"),
        "drained_to_zero_count",
        pct("drained_to_zero_count", "transactions").alias("drained_to_zero_pct"),
    ).orderBy(F.col("isFraud").asc_nulls_last())


def destination_anomaly(tx: DataFrame, types: tuple[str, ...] = RISKY_TYPES) -> DataFrame:
    """Per risky type, how often money goes to a receiver whose balance stays zero."""
    rows = once(
        tx.where(F.col("type").isin(list(types))),
        "type", "isFraud", "amount", "oldbalanceDest", "newbalanceDest",
    )
    agg = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("isFraud").alias("actual_fraud"),
        F.count_if(dest_unchanged()).alias("suspicious_dest_balance"),
    )
    return agg.withColumn(
        "suspicious_pct", pct("suspicious_dest_balance", "total_transactions")
    ).orderBy("type")


def unlabelled_suspects(tx: DataFrame, types: tuple[str, ...] = RISKY_TYPES) -> DataFrame:
    """Risky-type movements to a receiver whose balance stays zero, yet labelled legitimate."""
    rows = tx.where(F.col("type").isin(list(types)) & dest_unchanged() & (F.col("isFraud") == 0))
    return once(rows, "step", "type", "amount", "nameOrig", "nameDest")


def balance_errors(tx: DataFrame) -> DataFrame:
    """Per type, movements whose balances do not reconcile with the amount, and their fraud.

    The sender should close at ``oldbalanceOrg - amount`` and the receiver at
    ``oldbalanceDest + amount``; a CASH_IN moves both the other way. Merchants report no balances, so a receiver
    with both balances zero is not counted as an error. Comparisons are exact
    decimals; a movement with an unknown amount or balance is not counted.
    """
    rows = once(
        tx, "type", "isFraud", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"
    )
    paid = F.when(F.col("type") == "CASH_IN", -F.col("amount")).otherwise(F.col("amount"))
    sender_off = F.col("oldbalanceOrg") - paid != F.col("newbalanceOrig")
    dest_reported = ~((F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0))
    receiver_off = dest_reported & (F.col("oldbalanceDest") + paid != F.col("newbalanceDest"))
    fraud = F.col("isFraud") == 1
    agg = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(sender_off).alias("sender_errors"),
        F.count_if(sender_off & fraud).alias("sender_error_frauds"),
        F.count_if(receiver_off).alias("receiver_errors"),
        F.count_if(receiver_off & fraud).alias("receiver_error_frauds"),
        F.count_if(fraud).alias("frauds"),
    )
    return agg.select(
        "type", "total_transactions", "sender_errors",
        pct("sender_error_frauds", "sender_errors").alias("sender_error_fraud_pct"),
        "receiver_errors",
        pct("receiver_error_frauds", "receiver_errors").alias("receiver_error_fraud_pct"),
        pct("frauds", "total_transactions").alias("fraud_rate_pct"),
    ).orderBy(F.col("type").asc_nulls_last())
