"""What the sender and the receiver of each movement did before it.

Earlier means an earlier hour, so an account's past is fully told by its totals
per hour. Running totals are taken over these totals, of which an account has at
most one for each hour of the ledger, however many movements it makes. The
movements then find their hour's totals by account and hour, so that even an
account with a third of all movements is spread over many tasks.

Only hours with a past are looked up: a movement that finds none has none. The
sender's totals are the widest and come last, so that no later join shuffles them.

All parts start from the same de-duplicated rows. Their steps are compared as
they are, NULLs included, so no part filters the ledger in a way of its own and
Spark can share the de-duplicated rows between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.tables import TOTAL, once

DAY = 24


def movement_history(tx: DataFrame) -> DataFrame:
    """One row per movement with running counts and sums over earlier hours.

    A movement without a step has no past and is in nobody's past. Names compare
    exactly.
    """
    rows = once(tx, "step", "nameOrig", "nameDest", "amount")
    # Rows without a step form an hour of their own that comes first and counts nothing.
    of_hour = [F.count("step").alias("movements"), F.sum(F.when(F.col("step").isNotNull(), F.col("amount"))).alias("amount")]
    # Keys are renamed while grouping: renamed later, the windows' shuffles would carry them twice.
    sender = Window.partitionBy("sender").orderBy(F.asc_nulls_first("sender_step"))
    sent = rows.groupBy(F.col("nameOrig").alias("sender"), F.col("step").alias("sender_step")).agg(*of_hour).select(
        "sender",
        "sender_step",
        F.sum("movements").over(_before(sender)).alias("sent_before"),
        F.sum("amount").over(_before(sender)).cast(TOTAL).alias("sent_amount_before"),
        F.sum("movements").over(sender.rangeBetween(-DAY, -1)).alias("sent_last_24h"),
        (F.col("sender_step") - F.max("sender_step").over(_before(sender))).alias("hours_since_sent"),
    )
    receiver = Window.partitionBy("receiver").orderBy(F.asc_nulls_first("receiver_step"))
    received = rows.groupBy(F.col("nameDest").alias("receiver"), F.col("step").alias("receiver_step")).agg(of_hour[0]).select(
        "receiver",
        "receiver_step",
        F.sum("movements").over(_before(receiver)).alias("received_before"),
    )
    contacts = rows.select(F.col("nameOrig").alias("from"), F.col("nameDest").alias("to"), F.col("step").alias("contact_step")).distinct()
    first_step = F.min("contact_step").over(Window.partitionBy("from", "to"))
    repeated = contacts.withColumn("first_step", first_step).where(F.col("contact_step") > F.col("first_step")).drop("first_step")
    known = F.col("step").isNotNull()
    return (
        rows.join(repeated, _same(nameOrig="from", nameDest="to", step="contact_step"), "left")
        .join(received.where(F.col("received_before") > 0), _same(nameDest="receiver", step="receiver_step"), "left")
        .select(
            "txn_id",
            "step",
            "nameOrig",
            _or_zero(known & F.col("nameDest").isNotNull(), "received_before"),
            F.when(known & F.col("nameDest").isNotNull(), F.col("contact_step").isNull()).alias("first_contact"),
        )
        .join(sent.where(F.col("sent_before") > 0), _same(nameOrig="sender", step="sender_step"), "left")
        .select(
            "txn_id",
            _or_zero(known, "sent_before"),
            _or_zero(known, "sent_amount_before").cast(TOTAL).alias("sent_amount_before"),
            _or_zero(known, "sent_last_24h"),
            "hours_since_sent",
            "received_before",
            "first_contact",
        )
    )


def _before(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _same(**names: str) -> Column:
    pairs = [F.col(left).eqNullSafe(F.col(right)) for left, right in names.items()]
    condition = pairs[0]
    for pair in pairs[1:]:
        condition = condition & pair
    return condition


def _or_zero(known: Column, name: str) -> Column:
    return F.when(known & F.col(name).isNotNull(), F.col(name)).otherwise(F.lit(0)).alias(name)
