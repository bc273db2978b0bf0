"""After how many confirmed fraud receipts should an account be frozen?

All choices are judged at once. What matters about a movement is how many fraud
receipts of its sender, or of its receiver if that has more, were known when its
hour began: every policy that asks for no more than these would have stopped it.
Movements are counted by that number, and sums from the top down give each policy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.lateness import HOUR_MICROS, LEDGER_ORIGIN
from txrisk.sources.tables import TOTAL, once


def freeze_policy(tx: DataFrame, origin: datetime = LEDGER_ORIGIN) -> DataFrame:
    """Per number of fraud receipts an account is frozen after: later fraud stopped and legitimate movements blocked.

    A receipt is known once it is loaded. A frozen account neither sends nor
    receives from the next hour on; movements without a step are never stopped.
    Stopped movements still count as receipts. There is a row for every number up
    to the most receipts of any account.
    """
    rows = once(tx, "step", "amount", "nameOrig", "nameDest", "isFraud", "loaded_at")
    late = F.unix_micros("loaded_at") - F.lit(int(origin.timestamp()) * 1_000_000)
    next_hour = F.call_function("div", late + F.pmod(-late, F.lit(HOUR_MICROS)), F.lit(HOUR_MICROS)) + 1
    receipts = (
        rows.where((F.col("isFraud") == 1) & F.col("nameDest").isNotNull())
        .groupBy(F.col("nameDest").alias("account"), next_hour.alias("step")).agg(F.count(F.lit(1)).alias("receipts"))
        .checkpoint()
    )
    # Hours of the accounts in question, at most one row for each, however many movements they make.
    ends = F.explode(F.array("nameOrig", "nameDest")).alias("account")
    active = rows.where("step is not null").select(ends, F.col("step").cast("long")).distinct().join(receipts, "account", "left_semi")
    so_far = F.sum("receipts").over(Window.partitionBy("account").orderBy("step"))
    known = (
        receipts.union(active.select("account", "step", F.lit(0).cast("long")))
        .groupBy("account", "step").agg(F.sum("receipts").alias("receipts"))
        .select("account", "step", so_far.alias("known")).where("known > 0")
        .checkpoint()
    )
    of_sender, of_receiver = (known.select(F.col("account").alias(name), "step", F.col("known").alias(f"of_{name}")) for name in ("nameOrig", "nameDest"))
    fraud = F.col("isFraud") == 1
    stopped = (
        rows.join(of_sender, ["nameOrig", "step"], "left").join(of_receiver, ["nameDest", "step"], "left")
        .withColumn("known", F.greatest("of_nameOrig", "of_nameDest")).where("known is not null")
        .groupBy("known").agg(
            F.lit(0).cast("long").alias("accounts"), F.count_if(fraud).alias("frauds"),
            F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("value"),
            F.count_if(F.col("isFraud") == 0).alias("legitimate"),
        )
    )
    sizes = receipts.groupBy("account").agg(F.sum("receipts").alias("known")).groupBy("known").agg(F.count(F.lit(1)).alias("accounts"))
    nothing = F.lit(0).cast("long")
    counts = stopped.union(sizes.select("known", "accounts", nothing, nothing.cast(TOTAL), nothing)).groupBy("known").agg(
        *[F.sum(name).alias(name) for name in ("accounts", "frauds", "value", "legitimate")]
    )
    # One row for each number of receipts that occurs, so no more than the result has.
    from_top = Window.orderBy(F.desc("known"))
    next_lower = F.coalesce(F.lead("known").over(from_top), nothing)
    totals = counts.select("known", next_lower.alias("next_lower"), *[F.sum(name).over(from_top).alias(name) for name in ("accounts", "frauds", "value", "legitimate")])
    return totals.select(
        F.explode(F.sequence((F.col("next_lower") + 1).cast("int"), F.col("known").cast("int"))).alias("min_receipts"), F.col("accounts").alias("accounts_frozen"),
        F.col("frauds").alias("frauds_stopped"), F.col("value").cast(TOTAL).alias("fraud_value_stopped"),
        F.col("legitimate").alias("legitimate_stopped"),
    ).orderBy("min_receipts")
