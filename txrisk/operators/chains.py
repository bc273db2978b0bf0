"""Transfer-then-cash-out chains: money moved into an account and cashed out soon after.

The time condition is a range (cash-out step within ``window`` hours after the
transfer), which Spark would plan as a nested-loop join. Each transfer is
instead expanded to the ``window + 1`` steps it may pair with, turning the
range join into an equi-join on (account, step): both sides shuffle on that
key, and even an account with a large share of the traffic is spread over its
steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.tables import once


def transfer_cashout_chains(tx: DataFrame, window: int = 1) -> DataFrame:
    """Every (TRANSFER, CASH_OUT) pair where the receiver cashes out within ``window`` hours."""
    if window < 0:
        raise ValueError("window must be at least 0")
    transfers = once(
        tx.where((F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull() & F.col("step").isNotNull()),
        "nameDest", "step", "amount", "isFraud",
    ).select(
        F.col("txn_id").alias("transfer_txn_id"),
        F.col("nameDest").alias("account"),
        F.col("step").alias("transfer_step"),
        F.col("amount").alias("transfer_amount"),
        F.col("isFraud").alias("transfer_is_fraud"),
        F.explode(F.sequence(F.col("step"), F.col("step") + F.lit(window))).alias("pair_step"),
    )
    cashouts = once(
        tx.where((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull() & F.col("step").isNotNull()),
        "nameOrig", "step", "amount", "isFraud",
    ).select(
        F.col("txn_id").alias("cashout_txn_id"),
        F.col("nameOrig").alias("account"),
        F.col("step").alias("pair_step"),
        F.col("amount").alias("cashout_amount"),
        F.col("isFraud").alias("cashout_is_fraud"),
    )
    pairs = transfers.join(cashouts, ["account", "pair_step"], "inner")
    return pairs.select(
        "transfer_txn_id",
        "cashout_txn_id",
        "account",
        "transfer_step",
        F.col("pair_step").alias("cashout_step"),
        "transfer_amount",
        "cashout_amount",
        "transfer_is_fraud",
        "cashout_is_fraud",
    )
