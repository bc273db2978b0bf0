"""Fraud decisions reached after delivery, and how they change the ledger's labels.

A movement may collect several decisions (chargebacks, investigations,
customer reports, partner banks), which may disagree. The latest decision
wins; a tie in ``decided_at`` goes to the larger ``update_id``. The winner per
movement is a ``max`` over a (decided_at, update_id, ...) struct: an ordinary
aggregate with a map-side partial step, so a movement with very many
decisions is combined before the shuffle instead of sorted on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.measures import pct, round_money
from txrisk.sources.tables import MOVEMENT_COLUMNS, once


def winning_decisions(updates: DataFrame) -> DataFrame:
    """Per ``txn_id``: the winning decision's ``is_fraud``, ``source`` and ``decided_at``."""
    best = updates.groupBy("txn_id").agg(
        F.max(F.struct("decided_at", "update_id", "is_fraud", "source")).alias("w")
    )
    return best.select(
        "txn_id",
        F.col("w.is_fraud").alias("is_fraud"),
        F.col("w.source").alias("label_source"),
        F.col("w.decided_at").alias("label_decided_at"),
        F.col("w.update_id").alias("label_update_id"),
    )


def apply_label_updates(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """Every movement once, with ``isFraud`` replaced by its latest decision where it has one.

    Adds ``label_source`` and ``label_decided_at`` (NULL without a decision).
    Decisions for unknown movements change nothing; applying the same
    decisions again gives the same rows. The join is left to adaptive
    execution, which broadcasts the decisions only when their measured size
    allows it.
    """
    ledger = once(tx, *[c for c in MOVEMENT_COLUMNS if c != "txn_id"])
    wins = winning_decisions(updates)
    joined = ledger.join(wins, "txn_id", "left")
    cols = []
    for c in MOVEMENT_COLUMNS:
        if c == "isFraud":
            cols.append(
                F.when(F.col("label_decided_at").isNotNull(), F.col("is_fraud"))
                .otherwise(F.col("isFraud"))
                .cast("tinyint")
                .alias("isFraud")
            )
        else:
            cols.append(F.col(c))
    return joined.select(*cols, "label_source", "label_decided_at")


def orphan_label_updates(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """Decisions naming a movement absent from the ledger, all columns as stored.

    The ledger's ids are made distinct first (copies collapse map-side), so a
    movement delivered many times does not land whole in one join partition.
    """
    known = tx.select("txn_id").distinct()
    return updates.join(known, "txn_id", "left_anti").select(
        "update_id", "txn_id", "is_fraud", "decided_at", "source", "analyst_note"
    )


def label_conflicts(updates: DataFrame) -> DataFrame:
    """Movements whose decisions disagree: vote counts and the winning label."""
    agg = updates.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_votes"),
        F.count_if(F.col("is_fraud") == 0).alias("not_fraud_votes"),
        F.max(F.struct("decided_at", "update_id", "is_fraud")).alias("w"),
    )
    return agg.where((F.col("fraud_votes") > 0) & (F.col("not_fraud_votes") > 0)).select(
        "txn_id", "decisions", "fraud_votes", "not_fraud_votes",
        F.col("w.is_fraud").alias("final_is_fraud"),
    )


_DECISION_ORDER = ("txn_id", "decided_at", "update_id")


def label_history(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """Each movement's label as versions, each valid from one decision to the next change.

    A decision starts a version when it is the movement's first or its label
    differs from the previous decision's; re-sent and agreeing decisions
    start none.

    A movement may hold a large share of all decisions, so the decisions are
    not grouped by ``txn_id``. They are range-partitioned on the full order
    (``txn_id``, ``decided_at``, ``update_id``), which splits a hot movement
    over many ranges, and each range finds its version starts by comparing
    neighbouring rows. Only the edges of a range need the neighbouring
    ranges: a one-row summary per range (its first and last decision and its
    first change) settles whether a range's first row starts a version and
    when the version still open at a range's end closes.
    """
    ids = tx.select("txn_id").distinct()
    known = updates.join(ids, "txn_id", "left_semi")
    ranged = (
        known.select(*_DECISION_ORDER, "is_fraud", "source")
        .repartitionByRange(*_DECISION_ORDER)
        .withColumn("part", F.spark_partition_id())
    )
    in_range = Window.partitionBy("part").orderBy(*_DECISION_ORDER)
    marked = ranged.select(
        "*",
        F.lag("txn_id").over(in_range).alias("prev_txn"),
        F.lag("is_fraud").over(in_range).alias("prev_label"),
    )
    # A range's first row ("head") is only a candidate: its predecessor lies
    # in an earlier range.
    marked = marked.withColumn("head", F.col("prev_txn").isNull()).withColumn(
        "starts",
        F.col("head")
        | (F.col("prev_txn") != F.col("txn_id"))
        | (F.col("prev_label") != F.col("is_fraud")),
    )
    starts = marked.where("starts")
    next_start = Window.partitionBy("part").orderBy(*_DECISION_ORDER)
    starts = starts.select(
        "*",
        F.lead("txn_id").over(next_start).alias("next_txn"),
        F.lead("decided_at").over(next_start).alias("next_at"),
    )
    # Both the version rows and the range summary read the starts; the
    # checkpoint fixes one set of ranges for both (two separate range
    # shuffles could sample different bounds) and cuts the lineage.
    starts = starts.checkpoint()
    edges = _range_edges(starts)

    # One summary row per range: the broadcast is bounded by the partition count.
    joined = starts.join(F.broadcast(edges), "part")
    valid_to = (
        F.when(F.col("next_txn") == F.col("txn_id"), F.col("next_at"))
        .when(
            F.col("next_txn").isNull() & (F.col("txn_id") == F.col("last_txn")),
            F.col("open_until"),
        )
    )
    out = joined.where(~F.col("head") | F.col("head_starts")).select(
        "txn_id",
        "is_fraud",
        F.col("decided_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        "update_id",
        "source",
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def _range_edges(starts: DataFrame) -> DataFrame:
    """Per range of decisions: whether its head starts a version, and when its open version ends.

    ``starts`` holds each range's head and version starts. A range's last
    decision has the movement and label of its last start, since a new
    movement always starts a version.

    ``open_until`` closes the version still open at the range's last row
    (movement ``t``, label ``L``): the next range either starts another
    movement (the version never closes), opens with a different label or
    changes label inside (it closes there), or is all ``t`` with label ``L``
    (the answer comes from the range after it). The window runs over one row
    per range, never over the decisions.
    """
    order = F.struct(*_DECISION_ORDER, "is_fraud")
    summary = starts.groupBy("part").agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.min(F.when(~F.col("head"), F.struct(*_DECISION_ORDER))).alias("change"),
    )
    seq = Window.orderBy("part")
    summary = summary.withColumn("prev_last", F.lag("last").over(seq))
    prev_txn = F.col("prev_last.txn_id")
    prev_label = F.col("prev_last.is_fraud")
    head_starts = (
        F.col("prev_last").isNull()
        | (prev_txn != F.col("first.txn_id"))
        | (prev_label != F.col("first.is_fraud"))
    )
    never = F.struct(F.lit(None).cast("timestamp").alias("at"))
    # How this range ends the version left open by the range before it; NULL
    # when the version runs through the whole range.
    closes = (
        F.when(F.col("prev_last").isNull(), never)
        .when(F.col("first.txn_id") != prev_txn, never)
        .when(F.col("first.is_fraud") != prev_label, F.struct(F.col("first.decided_at").alias("at")))
        .when(F.col("change.txn_id") == prev_txn, F.struct(F.col("change.decided_at").alias("at")))
        .when(F.col("last.txn_id") == prev_txn, F.lit(None))
        .otherwise(never)
    )
    summary = summary.withColumn("closes", closes)
    later = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    return summary.select(
        "part",
        head_starts.alias("head_starts"),
        F.col("last.txn_id").alias("last_txn"),
        F.first("closes", ignorenulls=True).over(later).getField("at").alias("open_until"),
    )


def relabelled_overview(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """The fraud baseline after the decisions are applied, next to the delivered one."""
    ledger = once(tx, "isFraud", "amount")
    joined = ledger.join(winning_decisions(updates), "txn_id", "left")
    final = F.when(F.col("label_decided_at").isNotNull(), F.col("is_fraud")).otherwise(F.col("isFraud"))
    rows = joined.select(F.col("isFraud").alias("delivered"), final.alias("final"), "amount")
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("delivered"), F.lit(0)).cast("long").alias("delivered_fraud_cases"),
        F.coalesce(F.sum("final"), F.lit(0)).cast("long").alias("final_fraud_cases"),
        F.count_if(~F.col("final").eqNullSafe(F.col("delivered"))).alias("relabelled"),
        F.sum(F.when(F.col("final") == 1, F.col("amount")).otherwise(F.lit(0))).alias("value"),
    )
    return agg.select(
        "total_transactions", "delivered_fraud_cases", "final_fraud_cases", "relabelled",
        pct("final_fraud_cases", "total_transactions").alias("final_fraud_rate_pct"),
        round_money(F.coalesce(F.col("value"), F.lit(0))).alias("final_fraud_value"),
    )
