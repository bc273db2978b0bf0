"""Rank all documents for each of a set of items by the terms they share.

A document's score for an item adds up, over the terms they share, the term's
weight (high for rare terms) times its impact, which grows with the term's
number of uses and shrinks with the document's normaliser. The normaliser is a
whole number that follows the document's length, so many documents share one.

Each task indexes its documents where they lie. Documents with an equal
normaliser form a stratum, and a term's postings are ordered by stratum and
number of uses. An impact is then worked out once for all documents of a stratum
that use a term equally often, and the highest one bounds what the stratum can
score. Strata are visited from the highest bound on, until no bound reaches the
scores already found, so the best documents are exact. Only these leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items whose texts together reach this size are searched in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Rankings of one item are first merged in so many groups.
MERGE_GROUPS = 64
FOUND = "item int, doc_id long, score long"
#: ASCII letters in lower case, other ASCII characters but digits as white space.
FOLDED = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII in a text, with repeats."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


@dataclass
class Items:
    """The terms asked for, and for each item the places of its terms among them."""

    ids: list[int | None]
    places: dict[bytes, int]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> Items:
        places: dict[bytes, int] = {}
        own = [np.array([places.setdefault(term, len(places)) for term in dict.fromkeys(terms(text))], dtype=np.int64) for _, text in rows]
        return cls([item_id for item_id, _ in rows], places, own)


@dataclass
class Corpus:
    """Number of documents with terms, number of all their terms, and a weight for each term asked for."""

    documents: int
    terms: int
    weights: np.ndarray

    def normaliser(self, own_terms: int) -> int:
        return 50 + 50 * own_terms * self.documents // self.terms


class Segment:
    """Documents indexed by term, stratum and number of uses."""

    def __init__(self, corpus: Corpus, doc_ids: np.ndarray, sizes: list[int], uses: tuple[np.ndarray, np.ndarray]):
        """``uses`` names the document and the term of every use of a term asked for."""
        self.doc_ids = doc_ids
        norms, strata = np.unique([corpus.normaliser(size) for size in sizes], return_inverse=True)
        self.strata = len(norms)
        docs, found = uses
        keys, times = np.unique(found * len(doc_ids) + docs, return_counts=True)
        term, doc = np.divmod(keys, len(doc_ids))
        order = np.lexsort((times, strata[doc], term))
        term, self.doc, times, stratum = term[order], doc[order], times[order], strata[doc[order]]
        alike = np.flatnonzero((np.diff(stratum, prepend=-1) != 0) | (np.diff(times, prepend=0) != 0))
        once = 1_000_000_000 * times[alike] // (1000 * times[alike] + 20 * norms[stratum[alike]])
        self.impact = np.repeat(once, np.diff(alike, append=len(times)))
        # A run holds one term's postings in one stratum; its last one has the highest impact.
        self.runs = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(stratum, prepend=-1) != 0))
        self.ends = np.append(self.runs[1:], len(term))
        self.run_stratum, self.run_highest = stratum[self.runs], self.impact[self.ends - 1]
        self.term_runs = np.searchsorted(term[self.runs], np.arange(len(corpus.weights) + 1))

    def best(self, wanted: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents among which are the ``k`` best that score ``least`` or more."""
        runs = _ranges(self.term_runs[wanted], self.term_runs[wanted + 1])
        weight = np.repeat(weights[wanted], self.term_runs[wanted + 1] - self.term_runs[wanted])
        bounds = np.zeros(self.strata, dtype=np.int64)
        np.add.at(bounds, self.run_stratum[runs], weight * self.run_highest[runs])
        visits = np.argsort(-bounds, kind="stable")
        scores, first, size = np.zeros(len(self.doc_ids), dtype=np.int64), 0, 8
        while first < self.strata and bounds[visits[first]] >= max(least, 1):
            now = np.zeros(self.strata, dtype=bool)
            now[visits[first: first + size]] = True
            chosen = now[self.run_stratum[runs]]
            starts, ends = self.runs[runs[chosen]], self.ends[runs[chosen]]
            postings = _ranges(starts, ends)
            np.add.at(scores, self.doc[postings], np.repeat(weight[chosen], ends - starts) * self.impact[postings])
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            first, size = first + size, 2 * size
        found = np.flatnonzero(scores >= max(least, 1))
        return self.doc_ids[found], scores[found]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end, one range behind the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each item with a score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Equal scores rank by ``doc_id``, those without one last. Null and empty texts
    have no terms. Rows with the same ``item_id`` are one item with the terms of
    all; rows that repeat in ``docs`` rank each. Items are searched in blocks,
    each of which reads the documents twice.
    """
    found = None
    for block in _blocks(items, block_bytes):
        part = _search(docs, Items.of(block), k)
        found = part if found is None else found.union(part)
    return found


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, str]]]:
    merged = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    block, size = [], 0
    for item_id, text in merged.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _corpus(docs: DataFrame, items: Items) -> Corpus:
    shared = docs.sparkSession.sparkContext.broadcast(items.places)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = shared.value
        holding, totals = np.zeros(len(places) + 2, dtype=np.int64), np.zeros(2, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                own = terms(text)
                totals += (bool(own), len(own))
                holding[[places[term] for term in places.keys() & set(own)]] += 1
        holding[-2:] = totals
        used = np.flatnonzero(holding)
        yield pd.DataFrame({"place": used, "number": holding[used]})

    counted = np.zeros(len(items.places) + 2, dtype=np.int64)
    for place, number in docs.select("text").mapInPandas(run, "place int, number long").groupBy("place").agg(F.sum("number")).collect():
        counted[place] = number
    documents, all_terms = int(counted[-2]), int(counted[-1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(holding) + 1))) for holding in counted[:-2]]
    return Corpus(documents, all_terms, np.array(weights, dtype=np.int64))


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, _corpus(docs, items)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, corpus = shared.value
        best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(items.ids)
        for batch in batches:
            segment = _segment(corpus, items, batch)
            if segment is None:
                continue
            for item, wanted in enumerate(items.terms):
                ids, scores = best[item]
                least = int(scores[-1]) if len(scores) == k else 1
                more_ids, more_scores = segment.best(wanted, corpus.weights, k, least)
                if len(more_ids):
                    ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more_scores])
                    order = np.lexsort((ids, -scores))[:k]
                    best[item] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in best]
        frame = pd.DataFrame({"item": np.repeat(np.arange(len(best)), sizes)})
        ids = np.concatenate([ids for ids, _ in best]) if best else np.empty(0, dtype=np.int64)
        frame["doc_id"] = pd.array(ids, dtype="Int64")
        frame.loc[ids == NO_ID, "doc_id"] = pd.NA
        frame["score"] = np.concatenate([scores for _, scores in best]) if best else ids
        yield frame

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, FOUND)
    first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    merged = found.withColumn("place", F.row_number().over(Window.partitionBy("item", group).orderBy(*first))).where(F.col("place") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*first))).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item int, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


#: Stands for a missing ``doc_id`` inside tasks; sorts last.
NO_ID = np.iinfo(np.int64).max


def _segment(corpus: Corpus, items: Items, batch: pd.DataFrame) -> Segment | None:
    find, docs, found, sizes, kept = items.places.get, [], [], [], []
    for row, text in enumerate(batch["text"]):
        own = terms(text)
        places = [place for place in map(find, own) if place is not None]
        if places:
            docs.append(np.full(len(places), len(kept)))
            found.append(places)
            sizes.append(len(own))
            kept.append(row)
    if not kept:
        return None
    doc_ids = batch["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(dtype=np.int64)[kept]
    return Segment(corpus, doc_ids, sizes, (np.concatenate(docs), np.concatenate(found)))
