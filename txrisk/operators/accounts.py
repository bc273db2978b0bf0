"""Account profiling: who sends fraud, who receives it, and who does both.

Accounts are plain strings in the sender (``nameOrig``) or receiver
(``nameDest``) column, compared exactly: a leading space makes another
account. Fraud rows are filtered before the copies are removed, so the label
filter reaches the Parquet scan and only fraud rows are shuffled.

One merchant may receive a large share of all movements. Every profile here
is a grouped aggregate with a map-side partial step, so that hot account is
combined before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.measures import RISKY_TYPES, mean_money, round_money
from txrisk.operators.scoring import watchlist
from txrisk.sources.tables import TOTAL, once

SENDER = "nameOrig"
RECEIVER = "nameDest"


def fraud_profile(tx: DataFrame, side: str) -> DataFrame:
    """Per account on one ``side``: fraud row count, value, mean and first/last step.

    Keeps the unrounded sum in ``raw_sum`` for ranking.
    """
    rows = once(tx.where(F.col("isFraud") == 1), side, "amount", "step")
    return rows.groupBy(F.col(side).alias("account")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("raw_sum"),
        F.count("amount").alias("n_amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def _sender_columns() -> list:
    return [
        F.col("account").alias("sender_account"),
        F.col("n").alias("fraud_transactions"),
        round_money("raw_sum").alias("total_fraud_value"),
        mean_money("raw_sum", "n_amount").alias("avg_fraud_amount"),
        F.col("first_step").alias("first_seen_at_hour"),
        F.col("last_step").alias("last_seen_at_hour"),
    ]


def _receiver_columns() -> list:
    return [
        F.col("account").alias("destination_account"),
        F.col("n").alias("fraud_receipts"),
        round_money("raw_sum").alias("total_received"),
        mean_money("raw_sum", "n_amount").alias("avg_received_per_transaction"),
        F.col("first_step").alias("first_seen_hour"),
        F.col("last_step").alias("last_seen_hour"),
    ]


def top_fraud_senders(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders of fraud with the largest fraud value (a NULL sender is one group)."""
    prof = fraud_profile(tx, SENDER)
    top = prof.orderBy(
        F.col("raw_sum").desc_nulls_last(), F.col("account").asc_nulls_last()
    ).limit(k)
    return top.select(*_sender_columns())


def top_fraud_receivers(tx: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` receivers of fraud with the most receipts, then the largest value."""
    prof = fraud_profile(tx, RECEIVER)
    top = prof.orderBy(
        F.col("n").desc(),
        F.col("raw_sum").desc_nulls_last(),
        F.col("account").asc_nulls_last(),
    ).limit(k)
    return top.select(*_receiver_columns())


def repeat_offenders(tx: DataFrame, min_cases: int = 2) -> DataFrame:
    """Every sender with at least ``min_cases`` frauds, with its active span; no top-k cut."""
    prof = fraud_profile(tx, SENDER).where(
        F.col("account").isNotNull() & (F.col("n") >= min_cases)
    )
    return prof.select(
        *_sender_columns(),
        (F.col("last_step") - F.col("first_step")).cast("int").alias("active_hours"),
    ).orderBy(F.col("total_fraud_value").desc_nulls_last(), "sender_account")


def mule_candidates(tx: DataFrame, min_receipts: int = 2) -> DataFrame:
    """Every receiver of at least ``min_receipts`` frauds; no top-k cut. May be empty."""
    prof = fraud_profile(tx, RECEIVER).where(
        F.col("account").isNotNull() & (F.col("n") >= min_receipts)
    )
    return prof.select(*_receiver_columns()).orderBy(
        F.col("fraud_receipts").desc(), "destination_account"
    )


def account_exposure(tx: DataFrame) -> DataFrame:
    """Every account touched by fraud, with what it sent and received in fraud.

    Both ends of each fraud row are stacked into one (account, direction)
    relation and aggregated once: one shuffle on the account, no join.
    """
    rows = once(tx.where(F.col("isFraud") == 1), SENDER, RECEIVER, "amount")
    ends = rows.select(
        F.inline(
            F.array(
                F.struct(F.col(SENDER).alias("account"), F.lit(True).alias("sent"), F.col("amount").alias("amount")),
                F.struct(F.col(RECEIVER).alias("account"), F.lit(False).alias("sent"), F.col("amount").alias("amount")),
            )
        )
    ).where(F.col("account").isNotNull())
    agg = ends.groupBy("account").agg(
        F.count_if(F.col("sent")).alias("sent_count"),
        F.sum(F.when(F.col("sent"), F.col("amount"))).alias("sent_value"),
        F.count_if(~F.col("sent")).alias("received_count"),
        F.sum(F.when(~F.col("sent"), F.col("amount"))).alias("received_value"),
    )
    return agg.select(
        "account",
        "sent_count",
        F.coalesce(F.col("sent_value"), F.lit(0)).cast(TOTAL).alias("sent_value"),
        "received_count",
        F.coalesce(F.col("received_value"), F.lit(0)).cast(TOTAL).alias("received_value"),
        F.when((F.col("sent_count") > 0) & (F.col("received_count") > 0), "both")
        .when(F.col("sent_count") > 0, "sender")
        .otherwise("receiver")
        .alias("role"),
    )


def sender_bursts(tx: DataFrame, min_count: int = 5, types: tuple[str, ...] = RISKY_TYPES) -> DataFrame:
    """Senders making at least ``min_count`` movements within one hour (step)."""
    rows = once(tx.where(F.col("step").isNotNull()), SENDER, "step", "amount", "type", "isFraud")
    agg = rows.groupBy(F.col(SENDER).alias("sender_account"), "step").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.count_if(F.col("type").isin(list(types))).alias("risky"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
    )
    return agg.where(F.col("movements") >= min_count).orderBy(
        F.col("movements").desc(), "sender_account", "step"
    )


def watchlist_sender_history(tx: DataFrame, min_score: int = 4, k: int = 50) -> DataFrame:
    """For each sender on the watchlist, their whole activity in the ledger.

    The watchlist has at most ``k`` rows, so its senders are broadcast (a
    proven size bound) and the ledger is filtered against them before the
    copies are removed and the activity is aggregated.
    """
    listed = watchlist(tx, min_score=min_score, k=k).where(F.col("sender").isNotNull())
    senders = listed.groupBy(F.col("sender").alias(SENDER)).agg(F.count(F.lit(1)).alias("listed"))
    rows = tx.join(F.broadcast(senders.select(SENDER)), SENDER, "left_semi")
    rows = once(rows, SENDER, RECEIVER, "amount", "step", "isFraud")
    agg = rows.groupBy(SENDER).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("amount").cast(TOTAL).alias("total_sent"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count_distinct(RECEIVER).alias("distinct_receivers"),
        F.count_if(F.col("isFraud") == 1).alias("known_frauds"),
    )
    out = agg.join(F.broadcast(senders), SENDER)
    return out.select(
        F.col(SENDER).alias("sender_account"),
        "movements", "total_sent", "first_step", "last_step", "distinct_receivers", "listed", "known_frauds",
    ).orderBy("sender_account")


def first_fraud_lag(tx: DataFrame) -> DataFrame:
    """Per sender of fraud: hours from its first movement to its first fraud.

    A long lag means the account behaved normally before it turned (or was
    taken over), so it could have been watched earlier; a zero lag means it
    sent fraud from its first hour. One grouped aggregate over all the
    sender's movements, so a hot sender is combined map-side.
    """
    rows = once(tx, SENDER, "step", "isFraud")
    fraud = F.col("isFraud") == 1
    agg = rows.groupBy(F.col(SENDER).alias("sender_account")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_if(fraud).alias("fraud_transactions"),
        F.min("step").alias("first_seen_hour"),
        F.min(F.when(fraud, F.col("step"))).alias("first_fraud_hour"),
    )
    return (
        agg.where(F.col("fraud_transactions") > 0)
        .withColumn("hours_to_first_fraud", F.col("first_fraud_hour") - F.col("first_seen_hour"))
        .orderBy(F.col("hours_to_first_fraud").desc_nulls_last(), F.col("sender_account").asc_nulls_last())
    )
