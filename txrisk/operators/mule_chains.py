"""The longest way stolen money took through each fraud ring before it was cashed out.

A chain is any number of transfers, each sent by the receiver of the one before
soon after it, and a cash-out at the end. Time only runs forward, so one pass
over a ring's movements in order of time finds its longest chain, whatever its
length: each account remembers the longest chain that reached it in each of the
last few hours.

Rings are independent, so they are spread over tasks whole. A ring too large for
one task is followed hop by hop instead, as joins over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.components import component_labels
from txrisk.sources.tables import once

#: Movements of a ring that one task goes through; they pass in batches.
RING_ROWS = 5_000_000


def _fraud_movements(tx: DataFrame) -> DataFrame:
    # The comparison is unknown, and so not met, if a name is missing.
    rows = once(tx.where((F.col("isFraud") == 1) & (F.col("nameOrig") != F.col("nameDest"))), "step", "type", "nameOrig", "nameDest")
    return rows.select("step", "type", F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"))


def mule_chain_depth(tx: DataFrame, partner: DataFrame, window: int = 1, ring_rows: int = RING_ROWS) -> DataFrame:
    """Per fraud ring: its smallest account name, its accounts, and the movements in its longest chain.

    ``partner`` holds movements that other banks report; chains and rings run
    through both. A further transfer comes 1 to ``window`` hours after the one
    before, the cash-out 0 to ``window`` hours after the last. Movements without
    a step join accounts but are in no chain. Rings without a chain have 0 hops.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    frauds = _fraud_movements(tx).union(_fraud_movements(partner)).distinct().checkpoint()
    labels = component_labels(frauds)
    hops = F.when(F.col("type") == "TRANSFER", F.col("dst"))
    moves = (
        frauds.where(F.col("step").isNotNull() & F.col("type").isin("TRANSFER", "CASH_OUT"))
        .join(labels, F.col("src") == F.col("node"))
        .select(F.col("label").alias("ring"), "step", "src", hops.alias("dst"))
        .distinct()
        .checkpoint()
    )
    sizes = moves.groupBy("ring").agg(F.count(F.lit(1)).alias("rows"))
    large = sizes.where(F.col("rows") > ring_rows).select("ring")
    depths = _in_order_of_time(moves.join(large, "ring", "left_anti"), window)
    if not large.isEmpty():
        depths = depths.union(_hop_by_hop(moves.join(large, "ring", "left_semi"), window))
    rings = labels.groupBy(F.col("label").alias("ring")).agg(F.count(F.lit(1)).alias("accounts"))
    return (
        rings.join(depths, "ring", "left")
        .select(F.col("ring").alias("ring_id"), "accounts", F.coalesce("hops", F.lit(0)).cast("int").alias("hops"))
        .orderBy(F.desc("hops"), "ring_id")
    )


def _in_order_of_time(moves: DataFrame, window: int) -> DataFrame:
    """``(ring, hops)`` of each ring, its movements read in order. Within an hour transfers come first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ring, longest, reached = None, 0, {}
        for batch in batches:
            done = []
            for own, step, src, dst in zip(batch["ring"], batch["step"], batch["src"], batch["dst"], strict=True):
                if own != ring:
                    done.append((ring, longest))
                    ring, longest, reached = own, 0, {}
                cash_out = dst is None
                latest = step if cash_out else step - 1
                before = [depth for at, depth in reached.get(src, {}).items() if step - window <= at <= latest]
                depth = max(before, default=0)
                if cash_out:
                    longest = max(longest, depth + 1) if depth else longest
                    continue
                own_hours = reached.setdefault(dst, {})
                own_hours[step] = max(own_hours.get(step, 0), depth + 1)
                if len(own_hours) > window + 1:
                    del own_hours[min(own_hours)]
            yield pd.DataFrame([row for row in done if row[0] is not None], columns=["ring", "hops"])
        if ring is not None:
            yield pd.DataFrame({"ring": [ring], "hops": [longest]})

    ordered = moves.repartition("ring").sortWithinPartitions("ring", "step", F.asc_nulls_last("dst"))
    return ordered.mapInPandas(run, "ring string, hops int")


def _hop_by_hop(moves: DataFrame, window: int) -> DataFrame:
    """The same for rings of any size, in one round of joins for each hop of the longest chain."""
    transfers = moves.where(F.col("dst").isNotNull())
    cash_outs = moves.where(F.col("dst").isNull()).select("ring", "src", "step")
    reached = transfers.select("ring", F.col("dst").alias("src"), "step").distinct().checkpoint()
    longest, hops = None, 1
    while not reached.isEmpty():
        hops += 1

        def soon(first: int, reached: DataFrame = reached) -> DataFrame:
            hours = F.explode(F.sequence(F.col("step") + first, F.col("step") + window))
            return reached.select("ring", "src", hours.alias("step")).distinct()

        ended = cash_outs.join(soon(0), ["ring", "src", "step"], "left_semi").select("ring", F.lit(hops).alias("hops"))
        longest = ended if longest is None else longest.union(ended)
        longest = longest.groupBy("ring").agg(F.max("hops").alias("hops")).checkpoint()
        onward = transfers.join(soon(1), ["ring", "src", "step"], "left_semi")
        reached = onward.select("ring", F.col("dst").alias("src"), "step").distinct().checkpoint()
    return longest if longest is not None else moves.select("ring", F.lit(0).alias("hops")).limit(0)
