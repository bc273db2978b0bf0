"""Where stolen money went: passed on, cashed out, or still on an account.

An account can give away stolen money only as far as it holds any, so what it
holds depends on all it received and sent before. No movement has to be followed
by itself for that: with ``net`` the running total of what came in less what was
asked for, the part of the demands that could not be met so far is the deepest
``net`` has been below zero. Running sums and maxima over an account's hours
therefore tell what it holds at the start of each.

What accounts receive depends in turn on what their senders held. It is first
taken to be the labelled thefts alone, then worked out anew from the holdings
until nothing is added, once for each account the money went through. More money
in never means less money out, so an unchanged total means an unchanged result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.tables import TOTAL, once

#: Accounts that money is followed through before the state is stored and compared.
HOPS_AT_ONCE = 4


def stolen_money_trace(tx: DataFrame, partner: DataFrame) -> DataFrame:
    """Per account that ever received stolen money: what it received, passed on, cashed out and still holds.

    ``partner`` holds movements that other banks report; money runs through both.
    Within an hour transfers come first, in order of ``txn_id``, then what they
    bring is credited, then cash-outs follow. Each takes as much stolen money as
    its amount allows. A transfer labelled as fraud delivers its whole amount as
    stolen, any other only what it took. Movements without a step or a positive
    amount are left out, as are transfers with a missing receiver or to oneself.
    """
    flows = _flows_of_receivers(tx, partner).checkpoint()
    wanted = flows.groupBy(F.col("src").alias("account"), "step").agg(
        _total(F.when(F.col("transfer"), F.col("amount"))).alias("to_send"),
        _total(F.when(~F.col("transfer"), F.col("amount"))).alias("to_cash_out"),
    ).checkpoint()
    thefts = flows.where("fraud").groupBy(F.col("dst").alias("account"), "step").agg(_total(F.col("amount")).alias("received"))
    thefts = thefts.checkpoint()
    others = flows.where("transfer and not fraud")
    received, total = thefts, _sum_of(thefts)
    while True:
        for _ in range(HOPS_AT_ONCE):
            received = _received(thefts, others, _holdings(received, wanted))
        received = received.checkpoint()
        before, total = total, _sum_of(received)
        if total == before:
            break
    passed_on = F.least("held", "to_send")
    cashed_out = F.least(F.col("held") - passed_on + F.col("received"), "to_cash_out")
    accounts = _holdings(received, wanted).groupBy("account").agg(
        _total(F.col("received")).alias("received"), _total(passed_on).alias("passed_on"), _total(cashed_out).alias("cashed_out")
    )
    held = (F.col("received") - F.col("passed_on") - F.col("cashed_out")).cast(TOTAL)
    return accounts.where(F.col("received") > 0).withColumn("held", held)


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def _sum_of(received: DataFrame) -> Decimal | None:
    return received.agg(F.sum("received")).first()[0]


def _flows_of_receivers(tx: DataFrame, partner: DataFrame) -> DataFrame:
    """Thefts, and all flows out of accounts that received a transfer before, the only ones that may hold stolen money.

    ``ahead`` is what the account's earlier transfers of the same hour ask for.
    """
    transfer = F.col("type") == "TRANSFER"
    # The comparison is unknown, and so not met, if a name is missing.
    counted = F.col("step").isNotNull() & (F.col("amount") > 0) & ((transfer & (F.col("nameOrig") != F.col("nameDest"))) | (F.col("type") == "CASH_OUT"))
    columns = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    rows = once(tx.where(counted), *columns).union(partner.where(counted).select("txn_id", *columns)).select(
        "txn_id", "step", "amount", F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"),
        transfer.alias("transfer"), (transfer & F.col("isFraud").eqNullSafe(1)).alias("fraud"),
    )
    since = rows.where("transfer").groupBy(F.col("dst").alias("account")).agg(F.min("step").alias("since"))
    may_hold = (F.col("since") < F.col("step")) | (~F.col("transfer") & (F.col("since") == F.col("step")))
    earlier = Window.partitionBy("src", "step", "transfer").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("amount").over(earlier), F.lit(0)).cast(TOTAL).alias("ahead")
    return (
        rows.join(since, F.col("src") == F.col("account"), "left")
        .where(F.col("fraud") | may_hold)
        .select("src", "dst", "step", "amount", "transfer", "fraud", ahead)
    )


def _holdings(received: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each account's hours with what came in, what was asked for, and the stolen money ``held`` when the hour began."""
    nothing = F.lit(0).cast(TOTAL)
    credits = received.select("account", "step", "received", nothing.alias("to_send"), nothing.alias("to_cash_out"))
    debits = wanted.select("account", "step", nothing.alias("received"), "to_send", "to_cash_out")
    hours = credits.union(debits).groupBy("account", "step").agg(
        *[_total(F.col(name)).alias(name) for name in ("received", "to_send", "to_cash_out")]
    )
    past = Window.partitionBy("account").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("received") - F.col("to_send") - F.col("to_cash_out")
    net = hours.withColumn("net", F.coalesce(F.sum(change).over(past), nothing).cast(TOTAL))
    after_transfers = F.col("net") - F.col("to_send")
    lowest = F.least(after_transfers, after_transfers + F.col("received") - F.col("to_cash_out"))
    unmet = F.greatest(F.max(-lowest).over(past), nothing)
    return net.withColumn("held", (F.col("net") + unmet).cast(TOTAL)).drop("net")


def _received(thefts: DataFrame, others: DataFrame, holdings: DataFrame) -> DataFrame:
    """Stolen money that each account receives in each hour, given what the senders hold."""
    senders = holdings.where("held > 0 and to_send > 0").select(F.col("account").alias("src"), "step", "held")
    left = F.col("held") - F.col("ahead")
    carried = others.join(senders, ["src", "step"]).where(left > 0).select(
        F.col("dst").alias("account"), "step", F.least("amount", left).cast(TOTAL).alias("received")
    )
    return thefts.union(carried).groupBy("account", "step").agg(_total(F.col("received")).alias("received"))
