"""Find transfers whose money comes back to its sender over other accounts.

All searches go on together, one transfer further in each round, until none can
still end. A search remembers only where and when the money may be, not every way
it may have come. Since each round adds one transfer, the first way found to an
account at some hour is a shortest one. A search ends where its sender last
receives anything, or where an earlier return is known.

Transfers between the same two accounts in the same hour share one search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.plans.workspace import new_run_dir, stored
from txrisk.sources.tables import once

WINDOW = 24


def round_trip_flows(tx: DataFrame, partner: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per transfer that begins a round trip: when the money is back first, and the fewest transfers it takes for that.

    Each further transfer is sent by the receiver of the one before, 1 to
    ``window`` hours after it; the last one reaches the sender of the first.
    ``trip`` lists the transfers of one such way. ``partner`` holds movements
    that other banks report; round trips run through both.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    # The comparison is unknown, and so not met, if a name is missing.
    counted = (F.col("type") == "TRANSFER") & F.col("step").isNotNull() & (F.col("nameOrig") != F.col("nameDest"))
    columns = ["step", "nameOrig", "nameDest"]
    transfers = once(tx.where(counted), *columns).union(partner.where(counted).select("txn_id", *columns))
    transfers = transfers.toDF("txn_id", "step", "src", "dst")
    # In a round trip every receiver sends, and every sender receives.
    receivers = transfers.groupBy(F.col("dst").alias("src")).agg(F.max("step").alias("last_receipt"))
    legs = (
        transfers.groupBy("src", "dst", "step").agg(F.min("txn_id").alias("leg"))
        .join(receivers, "src")
        .join(transfers.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    )
    run = new_run_dir(tx.sparkSession, "round_trips")
    returns = _first_returns(stored(legs, f"{run}/legs"), window, run)
    return transfers.join(returns, ["src", "dst", "step"]).select(
        "txn_id",
        F.col("src").alias("account"),
        F.col("step").alias("left_step"),
        F.col("way.at").alias("returned_step"),
        (F.size("way.legs") + 1).alias("hops"),
        F.concat(F.array("txn_id"), F.col("way.legs")).alias("trip"),
    )


def _first_returns(legs: DataFrame, window: int, run: str) -> DataFrame:
    """``(src, dst, step, way)`` of legs that begin a round trip; ``way`` has the hour of return and the further legs.

    Each round's results are stored in the folder ``run``.
    """
    spark, hops = legs.sparkSession, 1
    period = F.floor(F.col("step") / window)
    onward = legs.select(F.col("src").alias("account"), F.col("dst").alias("to"), F.col("step").alias("next"), "leg", period.alias("period"))
    searches = legs.where(F.col("last_receipt") > F.col("step")).select(
        F.col("leg").alias("start"), F.col("src").alias("home"), "last_receipt",
        F.col("dst").alias("account"), F.col("step").alias("at"), F.array().cast("array<bigint>").alias("legs"),
    )
    place = ["start", "account", "at"]
    searches = stored(searches, f"{run}/reached/1")
    seen, ends = searches.select(*place), None
    while not searches.isEmpty():
        hops += 1
        # The next hours lie in one or two periods, so that the join has keys for the time as well.
        periods = F.explode(F.sequence(F.floor((F.col("at") + 1) / window), F.floor((F.col("at") + window) / window)))
        reached = (
            searches.withColumn("period", periods).join(onward, ["account", "period"])
            .where((F.col("next") > F.col("at")) & (F.col("next") <= F.col("at") + window) & (F.col("next") <= F.col("last_receipt")))
            .groupBy("start", "home", "last_receipt", F.col("to").alias("account"), F.col("next").alias("at"))
            .agg(F.min(F.concat("legs", F.array("leg"))).alias("legs"))
            .join(seen, place, "left_anti")
        )
        reached = stored(reached, f"{run}/reached/{hops}")
        back = reached.where(F.col("account") == F.col("home")).select("start", F.struct("at", F.size("legs").alias("further"), "legs").alias("way"))
        ends = (back if ends is None else ends.union(back)).groupBy("start").agg(F.min("way").alias("way"))
        ends = stored(ends, f"{run}/ends/{hops}")
        seen = spark.read.schema(seen.schema).parquet(f"{run}/reached/*")
        searches = (
            reached.where((F.col("account") != F.col("home")) & (F.col("at") < F.col("last_receipt")))
            .join(ends, "start", "left")
            .where(F.col("way").isNull() | (F.col("at") < F.col("way.at")))
            .drop("way")
        )
        searches = stored(searches, f"{run}/searches/{hops}")
    if ends is None:
        return legs.select("src", "dst", "step", F.struct(F.col("step").alias("at"), F.array("leg").alias("legs")).alias("way")).limit(0)
    return legs.join(ends, F.col("leg") == F.col("start")).select("src", "dst", "step", "way")
