"""Everything that likely mule accounts sent and received, line by line, to report them.

Line numbers and running sums are taken over an account's totals per hour first,
then within each hour, so that even a very busy account is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.labels import apply_label_updates
from txrisk.sources.tables import TOTAL

MIN_RECEIPTS = 2
LAST = 2**31 - 1


def mule_account_reports(tx: DataFrame, updates: DataFrame, partner: DataFrame, min_receipts: int = MIN_RECEIPTS) -> DataFrame:
    """One row per movement of each account that received at least ``min_receipts`` transfers labelled as fraud.

    Labels are the latest decided ones; ``partner`` holds movements that other
    banks report, with their own labels. Lines are numbered by hour, unknown ones
    last, then by ``txn_id``. ``fraud_received`` is what the account has received
    by such transfers up to and including the line.
    """
    columns = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    moves = apply_label_updates(tx, updates).select(*columns).union(partner.select(*columns))
    receipt = (F.col("type") == "TRANSFER") & (F.col("isFraud") == 1)
    mules = moves.where(receipt & F.col("nameDest").isNotNull()).groupBy(F.col("nameDest").alias("account")).count()
    mules = mules.where(F.col("count") >= min_receipts)

    def end(account: str, direction: str, other: str) -> Column:
        return F.struct(F.col(account).alias("account"), F.lit(direction).alias("direction"), F.col(other).alias("other_account"))

    own = F.array(end("nameOrig", "own", "nameDest"))
    both = F.array(end("nameOrig", "sent", "nameDest"), end("nameDest", "received", "nameOrig"))
    stolen = F.when(receipt & (F.col("end.direction") != "sent"), F.col("amount"))
    lines = (
        moves.withColumn("end", F.explode(F.when(F.col("nameOrig") == F.col("nameDest"), own).otherwise(both)))
        .select("end.*", *columns[:4], "isFraud", F.coalesce("step", F.lit(LAST)).alias("hour"), F.coalesce(stolen, F.lit(0)).alias("stolen"))
        .join(mules, "account", "left_semi")
        .checkpoint()
    )
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = lines.groupBy("account", "hour").agg(F.count(F.lit(1)).alias("lines"), F.sum("stolen").alias("sum")).select(
        "account", "hour", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("stolen_before")
    )
    within = Window.partitionBy("account", "hour").orderBy("txn_id")
    so_far = F.sum("stolen").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return lines.join(hours, ["account", "hour"]).select(
        "account", (F.col("lines_before") + F.row_number().over(within)).alias("line_no"), *columns[:4],
        "direction", "other_account", "isFraud", (F.col("stolen_before") + so_far).cast(TOTAL).alias("fraud_received"),
    )
