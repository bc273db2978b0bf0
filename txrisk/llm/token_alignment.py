"""Align the tokens of two tokenizers on the same texts, and count which ids stand for each other.

Both tokenizers cut one byte string. Where a token of each ends at the same
byte, the string is cut into groups, and the two last tokens of a group are
linked. How often the corpus links an id pair tells which ids correspond, for
instance to carry embeddings over from one vocabulary to the other.

Most groups are one token on each side, with the same bytes. A table made once
from the vocabularies maps each id of the first to the id with the same bytes
in the second, so these links need no pair: they are counted in a vector with
one place for each id. Only the pairs of all other groups are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the first tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pair of ids as one number: the first id above this many bits of the second.
ID_BITS = 24
#: At most this many pairs are frequent; their counts go to every task. Each of the rest holds less than this share of links.
FREQUENT_PAIRS = 1 << 16
ALIGNED = (
    "row_id long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
    "same binary, pairs array<long>, pair_links array<long>"
)
SCORED = "row_id long, n_best long, count_sum long, pairs array<long>, pair_links array<long>"


class Vocabularies:
    """Both tokenizers, their tokens' bytes, and the id in the second for each id of the first with the same bytes."""

    def __init__(self, byte_bpe_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_bpe_path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["id"] for token in described["added_tokens"]}
        letters = _byte_letters()
        a_tokens = {
            index: bytes(letters[letter] for letter in token)
            for token, index in described["model"]["vocab"].items()
            if index not in special
        }
        ranks = {token: index for index, token in a_tokens.items()}
        self.a = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        b_tokens = {index: self._piece_bytes(index) for index in range(self.b.get_piece_size())}
        self.a_bytes, self.b_bytes = _by_id(a_tokens), _by_id(b_tokens)
        self.a_sizes = np.array([len(token) for token in self.a_bytes])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        of_bytes = {token: index for index, token in reversed(b_tokens.items())}
        self.same_b = np.array([of_bytes.get(token, -1) if token else -1 for token in self.a_bytes])
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.spelled = np.array([[f"{index}{mark}" for index in ids] for mark in ",|;"], dtype=object)

    def _piece_bytes(self, index: int) -> bytes:
        piece = self.b.id_to_piece(index)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(index) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple:
        """``ALIGNED`` from ``n_a`` on."""
        if not text:
            return NO_TOKENS
        whole = (" " + text).encode("utf-8", "replace")
        a = np.array(self.a.encode_ordinary(" " + text))
        b = np.array(self.b.encode(text), dtype=np.int64)
        if b"".join(self.a_bytes[a]) != whole or b"".join(self.b_bytes[b]) != whole:
            return NO_TOKENS
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros(len(whole) + 1, dtype=np.uint8)
        ends[a_ends] += 1
        ends[b_ends] += 1
        a_last, b_last = ends[a_ends] == 2, ends[b_ends] == 2
        a_at, b_at = np.flatnonzero(a_last), np.flatnonzero(b_last)
        linked_a, linked_b = a[a_at], b[b_at]
        single = (np.diff(a_at, prepend=-1) == 1) & (np.diff(b_at, prepend=-1) == 1)
        same = single & (self.same_b[linked_a] == linked_b)
        pairs, links = np.unique((linked_a[~same] << ID_BITS) | linked_b[~same], return_counts=True)
        groups = self._spell(a, b, a_last, b_last, a_at, b_at)
        return len(a), len(b), len(a_at), groups, linked_a[same].astype("<i4").tobytes(), pairs, links

    def _spell(self, a, b, a_last, b_last, a_at, b_at) -> str:
        """``a1,a2|b1;a3|b2,b3``: groups in order, each with its ids of both sides."""
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        parts = np.empty(len(a) + len(b), dtype=object)
        # Before a token of the first side stand the second side's tokens of earlier groups; likewise the other way round.
        parts[np.arange(len(a)) + np.concatenate([[0], b_at + 1])[a_group]] = self.spelled[a_last.astype(int), a]
        parts[np.arange(len(b)) + a_at[b_group] + 1] = self.spelled[2 * b_last, b]
        return "".join(parts)[:-1]


NO_TOKENS = (0, 0, 0, "", b"", np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}


def _by_id(tokens: dict[int, bytes]) -> np.ndarray:
    listed = np.full(max(tokens) + 1, b"", dtype=object)
    for index, token in tokens.items():
        listed[index] = token
    return listed


@lru_cache(maxsize=1)
def _vocabularies(byte_bpe_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(byte_bpe_path, piece_path)


def align_texts(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """One row for each row of ``docs``: its numbers of tokens and groups, the groups' ids and its links.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.
    ``byte_bpe_path`` is a byte-level BPE in JSON, which reads a space and the
    text; ``piece_path`` is a sentencepiece model that adds this space itself.
    Both files lie on every executor. Texts that are null, empty, or that a
    tokenizer doesn't give back byte for byte have no tokens. Strings that look
    like special tokens are plain text. Rows that repeat count each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _vocabularies(byte_bpe_path, piece_path)
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 500 + 1):
                rows = batch.iloc[part]
                frame = pd.DataFrame(
                    [both.align(text) for text in rows["text"]],
                    columns=["n_a", "n_b", "n_groups", "groups", "same", "pairs", "pair_links"],
                )
                frame["row_id"], frame["doc_id"] = rows["row_id"].to_numpy(), rows["doc_id"].astype("Int64").to_numpy()
                yield frame

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, ALIGNED)


def _same_links(aligned: DataFrame, ids: int) -> np.ndarray:
    """How many links join each id of the first vocabulary to the id with the same bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = np.zeros(ids, dtype=np.int64)
        for batch in batches:
            links += np.bincount(np.frombuffer(b"".join(batch["same"]), dtype="<i4"), minlength=ids)
        used = np.flatnonzero(links)
        yield pd.DataFrame({"a_id": used, "links": links[used]})

    total = np.zeros(ids, dtype=np.int64)
    counted = aligned.select("same").mapInPandas(run, "a_id int, links long").groupBy("a_id").agg(F.sum("links").alias("links"))
    for a_id, links in counted.collect():
        total[a_id] = links
    return total


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, links)`` of the pairs that do not have the same bytes on both sides."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("linked"))
    return pairs.groupBy(F.col("linked.pairs").alias("pair")).agg(F.sum("linked.pair_links").alias("links"))


def score_links(aligned: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` over each row's links, without the links themselves.

    ``aligned`` comes from ``align_texts`` and is stored, as it is read several
    times. A link's count is the number of links of its id pair in all rows.
    ``count_sum`` adds these counts, and ``n_best`` is the number of links whose
    count is the highest of any pair with the same second id, ties included.

    What tasks are sent is bounded by the vocabularies and ``FREQUENT_PAIRS``.
    The pairs left are joined with their counts, and none of them is frequent
    enough to overload a task.
    """
    both = _vocabularies(byte_bpe_path, piece_path)
    same_links = _same_links(aligned, len(both.a_bytes))
    counts = pair_counts(aligned).checkpoint()
    best = np.zeros(len(both.b_bytes), dtype=np.int64)
    mapped = np.flatnonzero(both.same_b >= 0)
    np.maximum.at(best, both.same_b[mapped], same_links[mapped])
    b_id = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).cast("int")
    for index, links in counts.groupBy(b_id.alias("b_id")).agg(F.max("links")).collect():
        best[index] = max(best[index], links)
    total = counts.agg(F.sum("links")).first()[0] or 0
    frequent = counts.where(F.col("links") * FREQUENT_PAIRS > total).orderBy("pair").toPandas()
    known = aligned.sparkSession.sparkContext.broadcast(
        (same_links, best, both.same_b, frequent["pair"].to_numpy(dtype=np.int64), frequent["links"].to_numpy(dtype=np.int64))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same_links, best, same_b, pairs, links = known.value
        is_best = same_links == best[same_b]
        for batch in batches:
            rows = []
            for same, own, times in zip(batch["same"], batch["pairs"], batch["pair_links"], strict=True):
                ids = np.frombuffer(same, dtype="<i4")
                place = np.searchsorted(pairs, own)
                found = np.zeros(len(own), dtype=bool)
                found[place < len(pairs)] = pairs[place[place < len(pairs)]] == own[place < len(pairs)]
                count, often = links[place[found]], times[found]
                top = count == best[own[found] & ((1 << ID_BITS) - 1)]
                rows.append((
                    int(is_best[ids].sum() + often[top].sum()), int(same_links[ids].sum() + (count * often).sum()),
                    own[~found], times[~found],
                ))
            frame = pd.DataFrame(rows, columns=["n_best", "count_sum", "pairs", "pair_links"])
            frame.insert(0, "row_id", batch["row_id"])
            yield frame

    # Written once: the rare pairs and the sums over all others come from the same pass.
    scored = aligned.select("row_id", "same", "pairs", "pair_links").mapInPandas(run, SCORED).checkpoint()
    highest = aligned.sparkSession.createDataFrame(list(enumerate(best.tolist())), "b_id int, highest long")
    rare = (
        scored.select("row_id", F.explode(F.arrays_zip("pairs", "pair_links")).alias("linked"))
        .select("row_id", F.col("linked.pairs").alias("pair"), F.col("linked.pair_links").alias("times"))
        .join(counts.where(F.col("links") * FREQUENT_PAIRS <= total), "pair")
        .join(F.broadcast(highest), b_id == F.col("b_id"))
        .select(
            "row_id",
            F.when(F.col("links") == F.col("highest"), F.col("times")).otherwise(0).alias("n_best"),
            (F.col("links") * F.col("times")).alias("count_sum"),
        )
    )
    sums = (
        scored.select("row_id", "n_best", "count_sum").union(rare)
        .groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    return aligned.drop("same", "pairs", "pair_links").join(sums, "row_id")
