"""Rank accounts by how much money from known mules reaches them, directly or over others.

Suspicion spreads along the money: an account hands a damped part of its own
suspicion on to those it sent money to, by their share of what it sent. This is
repeated until it settles. Each repetition is one join and one grouping over
pairs of accounts, and only pairs whose sender received money itself take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.tables import once

DAMPING = 0.85
#: Repetitions before the state is stored and compared with the one before.
STEPS_AT_ONCE = 4
#: Largest relative change of any account that counts as settled. What is still to come may add up over the length
#: of the money's way, so this is far below the accuracy of 0.01% that results have.
SETTLED = 1e-6


def account_suspicion_rank(tx: DataFrame, partner: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Every account that sends or receives a transfer or cash-out, the most suspicious first.

    A known mule received a transfer labelled as fraud; it starts with a
    suspicion of 1, any other account with 0. ``partner`` holds movements that
    other banks report. Movements without a positive amount or a receiver, and
    those to oneself, are left out; hours play no part.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    # The comparison is unknown, and so not met, if a name is missing.
    counted = F.col("type").isin("TRANSFER", "CASH_OUT") & (F.col("amount") > 0) & (F.col("nameOrig") != F.col("nameDest"))
    columns = ["type", "amount", "nameOrig", "nameDest", "isFraud"]
    rows = once(tx.where(counted), *columns).drop("txn_id").unionAll(partner.where(counted).select(*columns))
    theft = (F.col("type") == "TRANSFER") & F.col("isFraud").eqNullSafe(1)
    pairs = rows.groupBy(F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst")).agg(
        F.sum("amount").cast("double").alias("amount"), F.max(theft).alias("theft")
    ).checkpoint()
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("account"), F.col("amount").alias("sent"), F.lit(False).alias("received"), F.lit(False).alias("theft")),
        F.struct(F.col("dst").alias("account"), F.lit(0.0).alias("sent"), F.lit(True).alias("received"), F.col("theft").alias("theft")),
    ))
    accounts = pairs.select(ends.alias("end")).groupBy("end.account").agg(
        F.sum("end.sent").alias("sent"), F.max("end.received").alias("received"), F.max("end.theft").alias("known_mule")
    ).checkpoint()
    # Nothing reaches an account that received no money, so it has nothing to hand on.
    senders = accounts.where("received and sent > 0").select(F.col("account").alias("src"), "sent")
    shares = pairs.join(senders, "src").select("src", "dst", (damping * F.col("amount") / F.col("sent")).alias("share")).checkpoint()
    mules = accounts.where("known_mule").select("account", F.lit(1.0).alias("suspicion"))
    spread = _settled(mules, shares)
    return (
        accounts.join(spread, "account", "left")
        .select("account", "known_mule", F.coalesce("suspicion", F.lit(0.0)).alias("suspicion"))
        .orderBy(F.desc("suspicion"), "account")
    )


def _settled(mules: DataFrame, shares: DataFrame) -> DataFrame:
    """``(account, suspicion)`` of all accounts that money from ``mules`` reaches."""
    current = mules.checkpoint()
    while True:
        following = current
        for _ in range(STEPS_AT_ONCE):
            handed_on = following.join(shares, F.col("account") == F.col("src")).select(
                F.col("dst").alias("account"), (F.col("suspicion") * F.col("share")).alias("suspicion")
            )
            following = mules.union(handed_on).groupBy("account").agg(F.sum("suspicion").alias("suspicion"))
        following = following.checkpoint()
        before = current.withColumnRenamed("suspicion", "before")
        # Accounts that were not reached before count as changed.
        change = F.abs(F.col("suspicion") - F.coalesce("before", F.lit(0.0))) > SETTLED * F.col("suspicion")
        settled = following.join(before, "account", "left").where(change).isEmpty()
        current = following
        if settled:
            return current
