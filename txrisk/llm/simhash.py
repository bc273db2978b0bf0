"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most four bits agree in at least four of their
eight bytes. The index lists fingerprints under the values of their bytes at
fixed positions, three positions to a key: the 20 chosen triples of positions
contain a triple out of any four, so every pair within reach meets under some
key, while a key is 24 bits wide and its list stays short. Pairs that meet are
counted byte by byte, those with fewer than the guaranteed four equal bytes
go, and the bit distance of the rest is verified.

Equal fingerprints are merged before the index is built, so copies cost
nothing, and long lists are compared in pairs of blocks that give back only the
links which connect them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.groups import block_pairs, each_group, spanning_links
from txrisk.operators.components import component_labels

HASH_SEED = 42
BLOCK_ROWS = 1000
HASHES_AT_ONCE = 1 << 18


def byte_triples() -> list[tuple[int, int, int]]:
    """20 triples of the byte positions 0 to 7 such that any four positions contain one of them.

    The positions fall into the classes 0, 1 and 2 by their remainder. A triple
    counts if it lies in one class, or has two positions in one class and the
    third in the next class.
    """
    chosen = []
    for triple in combinations(range(8), 3):
        counts = [sum(position % 3 == part for position in triple) for part in range(3)]
        if 3 in counts or any(counts[part] == 2 and counts[(part + 1) % 3] == 1 for part in range(3)):
            chosen.append(triple)
    return chosen


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    width = min(shingle_words, len(words))
    ends = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(ends), HASHES_AT_ONCE):
        last = min(first + HASHES_AT_ONCE, len(ends))
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[first:last], ends[first:last], strict=True)),
            dtype="<u8",
            count=last - first,
        )
        # One byte per bit, added eight at a time as 64-bit numbers: 255 rows fit before a byte overflows.
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view("<u8").reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = (ones * 2 > len(ends)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; a text without words has ``bits`` 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": np.array(bits, dtype=np.int64)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, bits long")


def _index_keys(bits: Column) -> Column:
    """One key for each triple of byte positions: the triple's number above the three bytes."""

    def byte(position: int) -> Column:
        return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255))

    return F.array(
        *[
            F.lit(number << 24)
            .bitwiseOR(F.shiftleft(byte(i), 16))
            .bitwiseOR(F.shiftleft(byte(j), 8))
            .bitwiseOR(byte(k))
            for number, (i, j, k) in enumerate(byte_triples())
        ]
    )


def fingerprint_links(classes: DataFrame, max_bits: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(src, dst)`` that connect all of ``classes`` (``first_id``, ``bits``) within ``max_bits``.

    They are enough to connect whatever a chain of near pairs connects; not
    every near pair is among them. ``bits`` must be distinct.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds fingerprints that differ in at most 4 bits")
    min_equal_bytes = 8 - max_bits

    def compare(group: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        bits, own = group["bits"].view(np.uint64), group["own_block"]
        differ = bits[:, None] ^ bits[None, :]
        equal_bytes = sum(((differ >> np.uint64(8 * i)) & np.uint64(255)) == 0 for i in range(8))
        near = (equal_bytes >= min_equal_bytes) & (np.bitwise_count(differ) <= max_bits)
        np.fill_diagonal(near, False)
        if group["block_a"][0] != group["block_b"][0]:
            near &= own[:, None] != own[None, :]
        if not near.any():
            return None
        roots, members = spanning_links(near)
        return {"src": group["first_id"][roots], "dst": group["first_id"][members]}

    listed = classes.select("first_id", "bits", F.explode(_index_keys(F.col("bits"))).alias("key"))
    dealt = block_pairs(listed, ["key"], "bits", block_rows)
    return each_group(dealt, ["key", "block_a", "block_b"], compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links. Null and
    empty texts have the fingerprint 0 and are linked like any other. A row
    without ``doc_id`` is fingerprinted and takes the smallest id it reaches,
    or null. Rows that repeat a ``doc_id`` each get a row.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(fingerprint_links(classes.where(F.col("first_id").isNotNull()), max_bits))
    components = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(
        "bits", F.coalesce("label", "first_id").alias("component_id")
    )
    return prints.join(components, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller ``doc_id``.

    Columns stay as they are. Rows without ``doc_id`` stay, as nothing tells
    them apart; so do rows that repeat the ``doc_id`` which is kept.
    """
    later = (
        near_duplicates(docs, shingle_words, max_bits)
        .where(F.col("doc_id") != F.col("component_id"))
        .select(F.col("doc_id").alias("later_id"))
        .distinct()
    )
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
