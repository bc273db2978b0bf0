"""Near-duplicate embeddings with a forest of random-projection trees.

A tree splits the vectors again and again by their projection on a random
direction, at the median of a bounded sample; all branches of a level share
their direction. Vectors close to a split go down both sides (spill), so near
vectors seldom part, and the few that part in one tree meet in another.
Vectors are compared within leaves, by cosine in double precision.

A tight group with a large share of all vectors is cut by many splits, and the
more levels a tree has, the more of its pairs part. So the forest grows until
nearly all near pairs of the sample meet in it.

Because a level has one direction, a vector's leaves are known from two bit
sets: its sides, and the levels at which it spilled. So a pair that meets in
several leaves or trees is counted in the first of them alone, and links can be
counted where vectors are compared, without writing out any pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from txrisk.llm.groups import block_pairs, each_group, spanning_links
from txrisk.operators.components import component_labels

#: Trees of a forest, at least and at most.
TREES = 4
MOST_TREES = 16
#: Share of the sample's near pairs that must meet in a leaf.
MEETING = 0.99
LEAF_ROWS = 500
#: Width of the spill on either side of a split, in standard deviations of the projections.
SPILL = 0.1
SAMPLE_ROWS = 4096
#: Rows of the sample whose near pairs are looked at.
PAIR_ROWS = 2048
BLOCK_ROWS = 1000
SEED = 11


def comparable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors of each label: ``(label, embedding, first_id, copies)``.

    Rows whose label or vector is null, and vectors that are all zero or hold a
    null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return (
        vectors.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies"))
    )


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Forest(NamedTuple):
    """Directions, split points and margins of all levels, tree by tree."""

    trees: int
    depth: int
    directions: np.ndarray
    splits: np.ndarray
    margins: np.ndarray

    def routes(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``sides`` and ``spilled`` levels of each vector in each tree, as bit sets."""
        off = (units @ self.directions.T - self.splits).reshape(-1, self.trees, self.depth)
        levels = 1 << np.arange(self.depth, dtype=np.int64)
        return ((off > 0) * levels).sum(axis=2), ((np.abs(off) <= self.margins.reshape(self.trees, self.depth)) * levels).sum(axis=2)


def plant(units: np.ndarray, depth: int, trees: int, spill: float, min_cosine: float) -> Forest:
    """A forest in which the near pairs of the sample ``units`` meet, of ``trees`` trees or more.

    If that takes too many trees, they get fewer levels than ``depth``: larger leaves cost time, but no links.
    """
    some = units[:PAIR_ROWS]
    near = np.nonzero(np.triu(some @ some.T >= min_cosine, 1))
    most = max(trees, MOST_TREES)
    while True:
        directions = np.random.default_rng(SEED).normal(size=(most * depth, units.shape[1]))
        projected = units @ directions.T
        forest = Forest(most, depth, directions, np.median(projected, axis=0), spill * projected.std(axis=0))
        sides, spilled = forest.routes(some)
        a, b = near
        grown = 0
        while grown < trees or (grown < most and len(a) > (1 - MEETING) * len(near[0])):
            apart = ((sides[a, grown] ^ sides[b, grown]) & ~(spilled[a, grown] | spilled[b, grown])) != 0
            a, b = a[apart], b[apart]
            grown += 1
        if depth == 1 or len(a) <= (1 - MEETING) * len(near[0]):
            used = grown * depth
            return Forest(grown, depth, directions[:used], forest.splits[:used], forest.margins[:used])
        depth -= 1


def _routed(classes: DataFrame, depth: int, trees: int, spill: float, min_cosine: float) -> DataFrame:
    """``classes`` once for each leaf they fall into, with their ``sides`` and ``spilled`` levels in all trees."""
    sample = classes.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE_ROWS).select("embedding").toPandas()
    forest = plant(_unit(sample["embedding"]), depth, trees, spill, min_cosine)
    levels = 1 << np.arange(forest.depth, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sides, spilled = forest.routes(_unit(batch["embedding"]))
            row, tree, leaf = [], [], []
            for k in range(forest.trees):
                rows, leaves = np.arange(len(batch)), sides[:, k] & ~spilled[:, k]
                for level in levels:
                    both = np.flatnonzero(spilled[rows, k] & level)
                    rows, leaves = np.append(rows, rows[both]), np.append(leaves, leaves[both] | level)
                row.append(rows)
                tree.append(np.full(len(rows), k))
                leaf.append(leaves)
            row = np.concatenate(row)
            frame = batch.iloc[row].reset_index(drop=True)
            yield frame.assign(
                tree=np.concatenate(tree), leaf=np.concatenate(leaf), sides=list(sides[row]), spilled=list(spilled[row])
            )

    schema = classes.select("label", "embedding", "first_id", "copies").schema
    routes = (("tree", LongType()), ("leaf", LongType()), ("sides", ArrayType(LongType())), ("spilled", ArrayType(LongType())))
    for name, kind in routes:
        schema = schema.add(name, kind)
    return classes.select("label", "embedding", "first_id", "copies").mapInPandas(run, schema)


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    spill: float = SPILL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label are linked if their cosine is ``min_cosine`` or more;
    every link counted is verified, and a few may be missed; ``trees`` is the
    least number of trees, and more grow where links need them. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable, and ``kept`` marks it. Vectors that cannot be compared
    (see ``comparable``) have no links. All vectors must have one length.
    """
    classes = comparable(vectors).checkpoint()
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(1, largest) / leaf_rows)))

    def compare(group: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        units = _unit(group["embedding"])
        near = units @ units.T >= min_cosine
        np.fill_diagonal(near, False)
        if group["block_a"][0] != group["block_b"][0]:
            own = group["own_block"]
            near &= own[:, None] != own[None, :]
        a, b = np.nonzero(near)
        if not a.size:
            return None
        sides, spilled = np.stack(list(group["sides"])), np.stack(list(group["spilled"]))
        tree, leaf = int(group["tree"][0]), int(group["leaf"][0])
        # The pair's first meeting place: no earlier tree has them in one leaf, and of the
        # leaves they share in this tree it is the one on the low side wherever both spilled.
        apart = ((sides[a] ^ sides[b]) & ~(spilled[a] | spilled[b]))[:, :tree] != 0
        shared = (sides[a, tree] & ~spilled[a, tree]) | (sides[b, tree] & ~spilled[b, tree])
        first = apart.all(axis=1) & (shared == leaf)
        near[a[~first], b[~first]] = False
        links = near @ group["copies"].astype(np.int64)
        linked = np.flatnonzero(links)
        if not linked.size:
            return None
        roots, members = spanning_links(near)
        ids = group["first_id"]
        return {
            "src": np.append(ids[linked], ids[roots]),
            "dst": np.append(ids[linked], ids[members]),
            "links": np.append(links[linked], np.zeros(len(roots), dtype=np.int64)),
        }

    if largest > 1:
        dealt = block_pairs(_routed(classes, depth, trees, spill, min_cosine), ["label", "tree", "leaf"], "first_id", block_rows)
        found = each_group(dealt, ["label", "tree", "leaf", "block_a", "block_b"], compare, "src long, dst long, links long")
        found = found.checkpoint()
    else:
        found = vectors.sparkSession.createDataFrame([], "src long, dst long, links long")
    counts = found.where("src = dst").groupBy(F.col("src").alias("first_id")).agg(F.sum("links").alias("links"))
    labels = component_labels(found.where("src != dst")).select(
        F.col("node").alias("first_id"), F.col("label").alias("smallest")
    )
    linked = classes.join(counts, "first_id", "left").join(labels, "first_id", "left").select(
        F.col("label").alias("own_label"),
        F.col("embedding").alias("own_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "first_id").alias("component_id"),
    )
    rows = vectors.select("vec_id", "label", "embedding")
    same = (rows["label"] == linked["own_label"]) & (rows["embedding"] == linked["own_embedding"])
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
