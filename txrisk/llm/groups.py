"""Compare the members of groups of any size in tasks of bounded size.

A group's members are dealt into blocks, and every pair of blocks becomes a
group of its own, so that a group with a large share of all rows spreads over
many tasks and no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """``rows`` of groups with two members or more, once for each pair of blocks they belong to.

    Adds ``own_block``, ``block_a`` and ``block_b`` (``block_a <= block_b``).
    Two rows of a group meet in exactly one pair of blocks if pairs with
    ``block_a < block_b`` compare only rows with different ``own_block``.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows")).where(F.col("group_rows") > 1)
    blocks = F.ceil(F.col("group_rows") / block_rows)
    return (
        rows.join(sizes, keys)
        .withColumn("own_block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("block_a", F.least("own_block", "other_block"))
        .withColumn("block_b", F.greatest("own_block", "other_block"))
        .drop("group_rows", "other_block")
    )


def each_group(
    rows: DataFrame,
    keys: list[str],
    work: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray] | None],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the columns of every group of ``keys``, as arrays; groups must be small."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            starts = _starts(held, keys)
            yield from _worked(held, starts, work)
            held = held.iloc[starts[-1]:].reset_index(drop=True)
        if held is not None:
            yield from _worked(held, np.array([0, len(held)]), work)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    changed = np.ones(len(rows), dtype=bool)
    changed[1:] = False
    for key in keys:
        values = rows[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def _worked(rows: pd.DataFrame, starts: np.ndarray, work) -> Iterator[pd.DataFrame]:
    columns = {name: rows[name].to_numpy() for name in rows.columns}
    found = []
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        result = work({name: values[start:end] for name, values in columns.items()})
        if result is not None:
            found.append(result)
    if found:
        yield pd.DataFrame({name: np.concatenate([part[name] for part in found]) for name in found[0]})


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(root, member)`` of links that connect what the symmetric matrix ``near`` connects."""
    unseen = near.any(axis=1)
    roots, members = [], []
    while unseen.any():
        root = int(np.argmax(unseen))
        unseen[root] = False
        front = np.array([root])
        while front.size:
            front = np.flatnonzero(near[front].any(axis=0) & unseen)
            unseen[front] = False
            roots.append(np.full(front.size, root))
            members.append(front)
    if not roots:
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    return np.concatenate(roots), np.concatenate(members)
