"""Compare two copies of the ledger movement by movement.

Two copies are mostly equal, so they are not joined whole. Movements are dealt
into groups by their id, and each copy is reduced to one checksum for each
group. Only groups whose checksums differ are read again and joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.sources.labels import apply_label_updates
from txrisk.sources.tables import MOVEMENT_COLUMNS

#: Groups at most. The more there are, the fewer unchanged movements are read again beside a changed one.
GROUPS = 1 << 20


def ledger_as_of(tx: DataFrame, updates: DataFrame, moment: datetime | None = None) -> DataFrame:
    """Every movement once as known at ``moment`` (with a time zone; None: now), under the latest label decided by then."""
    if moment is not None:
        latest = F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000 + moment.microsecond))
        tx, updates = tx.where(F.col("loaded_at") <= latest), updates.where(F.col("decided_at") <= latest)
    return apply_label_updates(tx, updates).select(*MOVEMENT_COLUMNS)


def _group() -> Column:
    return F.pmod(F.xxhash64("txn_id"), F.lit(GROUPS))


def changed_groups(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(group)`` for each group of movements that is not the same in both copies."""

    def checksums(ledger: DataFrame, name: str) -> DataFrame:
        # Hashes pass over NULLs, so where they stand is hashed too. Two hashes make 128 bits.
        row = [*first.columns, F.concat(*[F.col(c).isNull().cast("string") for c in first.columns])]
        sums = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit(1), *row)))
        return ledger.groupBy(_group().alias("group")).agg(sums.alias(name))

    both = checksums(first, "before").join(checksums(second, "after"), "group", "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("group")


def ledger_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per movement that only one copy holds or whose columns differ; equal copies give no rows.

    Both copies have the same columns and each ``txn_id`` once. ``change`` is
    'added' for movements of ``second`` alone, 'removed' for those of ``first``
    alone, else 'changed'; only then ``changed_columns`` has names. NULL equals
    NULL.
    """
    groups = changed_groups(first, second).checkpoint()

    def suspects(ledger: DataFrame, name: str) -> DataFrame:
        # There are never more than GROUPS numbers to send.
        rows = ledger.withColumn("group", _group()).join(F.broadcast(groups), "group", "left_semi")
        return rows.select("txn_id", F.struct(*first.columns).alias(name))

    both = suspects(first, "before").join(suspects(second, "after"), "txn_id", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")), F.lit(name)) for name in first.columns
    ]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return (
        both.select("txn_id", change.alias("change"), differing.alias("changed_columns"), "before.isFraud", F.col("after.isFraud").alias("fraud_after"))
        .where(F.size("changed_columns") > 0)
        .select(
            "txn_id", "change",
            F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.col("isFraud").alias("fraud_before"), "fraud_after",
        )
    )
