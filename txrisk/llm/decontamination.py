"""Find benchmark passages in documents, copied with a few edits.

The q-gram lemma: a passage of ``m`` characters with at most ``e`` edits keeps
``m - q + 1 - q * e`` of its q-grams, and keeps them on neighbouring diagonals
of the comparison matrix. Shared q-grams are counted in bands of diagonals that
overlap by half, so that all q-grams of a true match fall into one band. Bands
that reach the guaranteed count are verified by an alignment inside the band.

Benchmark items are the stated query set. They go to the executors in blocks of
a fixed size, and each block is compared with every whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 10
#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.08
BLOCK_BYTES = 4_000_000
TEXT_AT_ONCE = 4_000_000
#: ASCII letters in lower case, every white space a blank; bytes keep their places.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
MATCHES = "doc_id long, item_id long, start_char long, end_char long, edits int"


def folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(FOLD)


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    if len(text) < GRAM:
        return np.empty(0, dtype=np.uint64)
    eight = np.empty(len(text) - 7, dtype="<u8")
    for shift in range(8):
        part = np.frombuffer(text, dtype="<u8", count=(len(text) - shift) // 8, offset=shift)
        eight[shift::8] = part[: len(eight[shift::8])]
    mixed = eight[: 8 - GRAM] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= eight[GRAM - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def edit_budget(length: int) -> int:
    """Edits allowed for an item of ``length`` bytes: ``EDIT_SHARE`` of it, and few enough to keep one q-gram."""
    return min(int(EDIT_SHARE * length), (length - GRAM) // GRAM) if length >= GRAM else -1


class PassageIndex:
    """The q-grams of a block of benchmark items, and the search for the items in a text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, text) for item_id, raw in items if len(text := folded(raw).strip()) >= GRAM]
        self.lengths = np.array([len(text) for _, text in self.items], dtype=np.int64)
        self.budgets = np.array([edit_budget(length) for length in self.lengths], dtype=np.int64)
        self.least = self.lengths - GRAM + 1 - GRAM * self.budgets
        hashes = [gram_hashes(text) for _, text in self.items]
        grams = np.concatenate([np.empty(0, dtype=np.uint64), *hashes])
        item = np.repeat(np.arange(len(self.items)), [len(own) for own in hashes])
        place = np.concatenate([np.empty(0, dtype=np.int64), *[np.arange(len(own)) for own in hashes]])
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.times = np.unique(grams[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[(self.grams >> np.uint64(42)).astype(np.int64)] = True
        self.reach = int((self.lengths + 4 * self.budgets).max(initial=0)) + GRAM

    def search(self, text: bytes) -> set[tuple[int, int, int, int]]:
        """``(item number, start, end, edits)`` of the items found in a folded text."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        if not at.size or not self.grams.size:
            return set()
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[gram] == hashes[at]
        at, gram = at[same], gram[same]
        times = self.times[gram]
        each = np.repeat(self.first[gram] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[each], np.repeat(at, times) - self.place[each]
        # Cells as wide as the drift that the edits allow; two neighbouring cells are a band.
        width = self.budgets + 1
        cell = (diagonal + self.reach) // width[item]
        keys, counts = np.unique((item << 40) + cell, return_counts=True)
        after = np.append(np.where(keys[1:] == keys[:-1] + 1, counts[1:], 0), 0)
        before = np.append(0, np.where(keys[1:] == keys[:-1] + 1, counts[:-1], 0))
        found = set()
        for key in keys[(counts + np.maximum(after, before) >= self.least[keys >> 40])].tolist():
            number, low = key >> 40, (key & ((1 << 40) - 1))
            step, budget = int(width[number]), int(self.budgets[number])
            first = (low - 1) * step - self.reach - budget
            match = align(self.items[number][1], text, first, 3 * step + 2 * budget, budget)
            if match:
                found.add((number, *match))
        return found


def align(item: bytes, text: bytes, first: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """``(start, end, edits)`` of the best place for ``item`` on ``width`` diagonals from ``first`` on.

    None if it takes more than ``budget`` edits. Of equally good places the first counts.
    """
    begin, end = max(0, first), min(len(text), first + width + len(item))
    exact = text.find(item, begin, end)
    if exact >= 0:
        return exact, exact + len(item), 0
    if budget <= 0:
        return None
    edits, stop = _banded(item, text, first, width)
    if edits > budget:
        return None
    # Backwards from where the match ends, the same alignment tells where it starts.
    back = text[:stop][::-1]
    _, length = _banded(item[::-1], back, -budget, 2 * budget + 1, anchored=True)
    return stop - length, stop, edits


def _banded(item: bytes, text: bytes, first: int, width: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text`` on the given diagonals, and where the part ends."""
    steps = np.arange(width)
    padded = np.zeros(width + len(item), dtype=np.int16)
    low, high = max(0, first), min(len(text), first + width + len(item))
    padded[low - first: max(low, high) - first] = np.frombuffer(text, dtype=np.uint8)[low: max(low, high)]
    cost = np.abs(steps + first) if anchored else np.zeros(width, dtype=np.int64)
    if anchored:
        cost = np.where(steps + first < 0, 1 << 20, cost)
    for row, letter in enumerate(item):
        # An item character without partner comes from the next diagonal, an extra text character from the one before.
        moved = cost + (padded[row: row + width] != letter)
        moved[:-1] = np.minimum(moved[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(moved - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), min(len(text), max(0, first + best + len(item)))


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each benchmark item found in a document: ``MATCHES``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Case of ASCII letters and the kind of white space do not count as
    edits. Characters are counted from 0 and ``end_char`` is the first one
    behind the passage. Null and empty texts match nothing, nor do items of
    fewer than ten bytes, which ordinary text holds by chance. Repeated rows and
    items are reported each.
    """
    found = None
    for block in _blocks(benchmark, block_bytes):
        part = _search_block(docs, block)
        found = part if found is None else found.union(part)
    return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item_id, text))
        size += len(text or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _search_block(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if text:
                    rows += [(doc_id, *match) for match in _matches(index, text)]
            frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "start_char", "end_char", "edits"])
            yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, MATCHES)


def _matches(index: PassageIndex, text: str) -> list[tuple[int, int, int, int]]:
    whole, found = folded(text), set()
    # A very long text is searched in parts that overlap by more than any match.
    for first in range(0, len(whole), TEXT_AT_ONCE):
        part = whole[first: first + TEXT_AT_ONCE + 2 * index.reach]
        found |= {(number, start + first, end + first, edits) for number, start, end, edits in index.search(part)}
    best = {}
    for number, start, end, edits in sorted(found, key=lambda match: (match[0], match[3], match[1])):
        # Neighbouring bands find the same place again.
        if all(end <= other[0] or start >= other[1] for other in best.get(number, [])):
            best.setdefault(number, []).append((start, end, edits))

    def chars(end: int) -> int:
        return len(whole[:end].decode("utf-8", "ignore"))

    return [
        (index.items[number][0], chars(start), chars(end), edits)
        for number, places in best.items()
        for start, end, edits in sorted(places)
    ]


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay as they are."""
    leaked = find_passages(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
