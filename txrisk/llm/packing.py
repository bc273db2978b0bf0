"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares online packing: the open sequences are known only by how many of
them are filled to each level. A document goes where the sum of the squared
counts over all levels ends up smallest, which keeps the levels varied, so that
for most lengths a sequence that it completes is at hand.

Each task packs the documents of its own partition as they stream by, so no
document is shuffled. A document longer than a sequence first fills whole
sequences. What is still open at the end of a task is cut into full sequences,
and the last few tokens into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
MAX_OPEN = 4096
CACHED_WORDS = 500_000
ROWS_AT_ONCE = 512

PIECES = "doc_id long, start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, word by word, for a tokenizer that joins nothing across white space.

    The ids of words are kept, as most words repeat. New words that are plain
    letters, with or without ASCII punctuation behind them, go straight to the
    tokenizer's vocabulary model, in the form its normaliser and splitter would
    give them; every other word takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, _ByteLetters(self.tokenizer)
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        # Capital sigma lower-cases by its place in the word and dotted capital i to two characters.
        if not stem.isalpha() or "\u03a3" in stem or "\u0130" in stem or not unicodedata.is_normalized("NFC", stem):
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        lower, marks = stem.lower(), word[len(stem):]
        found = self.stems.get(lower)
        if found is None:
            tokens = self.model.tokenize(lower.translate(self.letters))
            found = self.stems[lower] = _packed([token.id for token in tokens])
        if marks and marks not in self.stems:
            self.stems[marks] = _packed(self.tokenizer.encode(marks, add_special_tokens=False).ids)
        return found + self.stems[marks] if marks else found

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        for kept in (self.words, self.stems):
            if len(kept) > CACHED_WORDS:
                kept.clear()
        words, out = self.words, []
        for word in text.encode("utf-8", "replace").split():
            found = words.get(word)
            if found is None:
                found = words[word] = self._word(word.decode("utf-8"))
            out.append(found)
        return b"".join(out)


class _ByteLetters(dict):
    """For ``str.translate``: the letters that stand for a character's UTF-8 bytes in the vocabulary."""

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Packer:
    """Places pieces of documents into sequences; ``done`` collects rows of finished sequences."""

    def __init__(self, sequence_tokens: int, first_sequence: int):
        self.size = sequence_tokens
        self.next_sequence = first_sequence
        self.counts = np.zeros(sequence_tokens + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.open_count = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while total - start >= self.size:
            self._close([(doc_id, start, ids[4 * start: 4 * (start + self.size)], total)])
            start += self.size
        if start < total:
            self._place((doc_id, start, ids[4 * start:], total))

    def _place(self, piece: tuple) -> None:
        length, counts = len(piece[2]) // 4, self.counts
        # Change of the sum of squares, halved: leaving level h takes counts[h] off it, reaching
        # h + length adds counts[h + length]. Level 0 (a new sequence) and a full one are not counted.
        change = counts[length:] - counts[: self.size - length + 1] + 1.0
        change[0] = counts[length] + 0.5
        change[-1] = 0.5 - counts[self.size - length]
        change[1:][counts[1: self.size - length + 1] == 0] = np.inf
        level = int(np.argmin(change))
        if level:
            sequence = self.open[level].pop()
            counts[level] -= 1
            self.open_count -= 1
        else:
            sequence = []
        sequence.append(piece)
        if level + length == self.size:
            self._close(sequence)
        else:
            self.open.setdefault(level + length, []).append(sequence)
            counts[level + length] += 1
            self.open_count += 1
            if self.open_count > MAX_OPEN:
                self.flush(last=False)

    def _close(self, sequence: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in sequence:
            self.done.append((doc_id, start, len(ids) // 4, ids, total, self.next_sequence, offset))
            offset += len(ids) // 4
        self.next_sequence += 1

    def flush(self, last: bool = True) -> None:
        """Cut what the open sequences hold into full ones; the ``last`` rest into powers of two."""
        pieces = [piece for level in sorted(self.open) for sequence in self.open[level] for piece in sequence]
        self.open, self.open_count = {}, 0
        self.counts[:] = 0
        left = sum(len(piece[2]) // 4 for piece in pieces)
        room, sequence = self._room(left), []
        for doc_id, start, ids, total in pieces:
            while ids:
                if not last and left < self.size:
                    self._place((doc_id, start, ids, total))
                    break
                part, ids = ids[: 4 * room], ids[4 * room:]
                sequence.append((doc_id, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    left -= sum(len(piece[2]) // 4 for piece in sequence)
                    self._close(sequence)
                    room, sequence = self._room(left), []

    def _room(self, left: int) -> int:
        return self.size if left >= self.size else 1 << max(0, left.bit_length() - 1)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``sequence_tokens`` tokens.

    ``docs`` has ``doc_id`` and ``text``. A document is its text's ids followed
    by ``end_id``; a null or empty text is ``end_id`` alone. Each id lies in
    exactly one piece (``start``, ``length``; ``token_bytes`` holds the ids as
    little-endian unsigned 32-bit numbers), and the pieces of a sequence follow
    each other from ``offset`` 0 without gaps. Rows without ``doc_id`` and rows
    that repeat one are packed like any other. ``tokenizer_file`` must be
    readable on every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        packer = Packer(sequence_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[first: first + ROWS_AT_ONCE]
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), tokenizer.ids(text or "") + end)
                yield _rows(packer)
        packer.flush()
        yield _rows(packer)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, PIECES)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks find its words."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _rows(packer: Packer) -> pd.DataFrame:
    names = [field.split()[0] for field in PIECES.split(", ")]
    done, packer.done = packer.done, []
    rows = pd.DataFrame(done, columns=names)
    return rows.astype({"doc_id": "Int64"})
