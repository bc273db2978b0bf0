"""Score texts with a hidden Markov language model trained on the corpus.

A text is its words, with ASCII letters in lower case, and one end. Behind the
words runs a chain of hidden states; each state prefers some words and some
next states. Training (Baum-Welch) alternates between two steps: tasks work out
how often each state is expected to emit each symbol and to follow each other
state, and the sums of these counts over all tasks become the next model. The
scaled forward recursion then gives the exact probability of a whole text.

The states see symbols, whose number is fixed: a very common word is a symbol of
its own, and all other words with the same ending share one. Which word stands
behind a shared symbol is told by word counts. These cover the whole corpus and
stay distributed: tasks are sent the counts of common words alone, and rare
words are joined with theirs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that make up more than this share of all tokens are symbols of their own, so there are fewer than 2^13 of them.
OWN_SYMBOL = 1 / (1 << 13)
#: Counts of words above this share go to every task. All of them together are as long as 2^16 average words at most.
COMMON = 1 / (1 << 16)
ENDINGS = 1 << 10
ENDING_BYTES = 3
#: An unseen word counts as half a use.
UNSEEN = 0.5
STATES = 8
ROUNDS = 4
#: Training cuts texts into windows of this many tokens, each a sequence of its own. Scoring never cuts.
WINDOW = 128
#: Tokens of short windows or texts that one recursion handles side by side.
TOKENS_AT_ONCE = 1 << 18
#: The counts of a round are summed in this many parts.
PARTS = 64
COUNTED_WORDS = 1 << 20
CODED = (
    "row_id long, doc_id long, n_tokens long, n_known long, base_score double, word_score double, "
    "symbols binary, rare array<binary>, rare_uses array<long>"
)


def words(text: str | None) -> list[bytes]:
    """The tokens of a text; the end is an empty word."""
    # On bytes these two treat ASCII letters and ASCII white space alone.
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, uses)`` of every word in the ``text`` of ``docs``, the end included."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words(text))
                if len(counts) >= COUNTED_WORDS:
                    yield _listed(counts)
                    counts.clear()
        yield _listed(counts)

    return docs.select("text").mapInPandas(run, "word binary, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def _listed(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": list(counts), "uses": np.fromiter(counts.values(), dtype=np.int64, count=len(counts))})


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


@dataclass
class Vocabulary:
    """What tasks know of the corpus: its totals, its common words, and how much of it each symbol makes up."""

    tokens: int
    distinct: int
    common: dict[bytes, int]
    uses: np.ndarray
    symbols: np.ndarray
    ending_uses: np.ndarray
    symbol_share: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From ``word_counts``, stored, as they are read several times."""
        distinct, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("uses"), F.lit(0))).first()
        listed = counts.where(F.col("uses") > tokens * COMMON).orderBy("word").collect()
        uses = np.array([row["uses"] for row in listed], dtype=np.int64)
        own = uses > tokens * OWN_SYMBOL
        symbols = np.array([_ending(row["word"]) for row in listed], dtype=np.int64)
        symbols[own] = ENDINGS + np.arange(own.sum())
        ending = F.pmod(F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)), F.lit(ENDINGS)).cast("int")
        shared = counts.where(F.col("uses") <= tokens * OWN_SYMBOL).groupBy(ending.alias("ending"))
        # An ending's words share its uses; one more word, unseen so far, always may turn up.
        ending_uses = np.full(ENDINGS, UNSEEN)
        for index, total, kinds in shared.agg(F.sum("uses"), F.count(F.lit(1))).collect():
            ending_uses[index] += total + UNSEEN * kinds
        share = np.concatenate([ending_uses, uses[own] + UNSEEN])
        common = {bytes(row["word"]): place for place, row in enumerate(listed)}
        return cls(tokens, distinct, common, uses, symbols, ending_uses, share / share.sum())

    def base(self, uses):
        """Log10 probability of words with these uses, whatever stands before them."""
        return np.log10((uses + UNSEEN) / (self.tokens + UNSEEN * (self.distinct + 1)))

    def code(self, text: str | None) -> tuple:
        """``CODED`` from ``n_tokens`` on, without what rare words add."""
        tokens = words(text)
        find = self.common.get
        places = np.array([find(word, -1) for word in tokens])
        known = places[places >= 0]
        symbols = np.empty(len(tokens), dtype="<u2")
        symbols[places >= 0] = self.symbols[known]
        rare = [tokens[place] for place in np.flatnonzero(places < 0)]
        symbols[places < 0] = [_ending(word) for word in rare]
        uses, shared = self.uses[known], self.symbols[known] < ENDINGS
        within = np.log10((uses[shared] + UNSEEN) / self.ending_uses[self.symbols[known][shared]])
        counts = Counter(rare)
        return (
            len(tokens), len(known), float(self.base(uses).sum()), float(within.sum()), symbols.tobytes(),
            list(counts), np.fromiter(counts.values(), dtype=np.int64, count=len(counts)),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``CODED`` of every row of ``docs`` (``doc_id``, ``text``): its symbols, and its rare words with their uses."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["n_tokens", "n_known", "base_score", "word_score", "symbols", "rare", "rare_uses"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = pd.DataFrame([shared.value.code(text) for text in batch["text"]], columns=names)
            frame["row_id"], frame["doc_id"] = batch["row_id"], batch["doc_id"].astype("Int64")
            yield frame

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, CODED)


class SideBySide:
    """Sequences of symbols in one array, the longest first, so that those still running at a step are the first ones."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(sequence) for sequence in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        self.symbols = np.concatenate(sequences)
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        rising = np.sort(lengths)
        self.running = len(lengths) - np.searchsorted(rising, np.arange(lengths.max()), side="right")

    def at(self, step: int) -> np.ndarray:
        return self.symbols[self.starts[: self.running[step]] + step]


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state, and of each symbol in each state (``(symbols, states)``)."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(cls, share: np.ndarray, states: int) -> HiddenMarkovModel:
        """States that last and differ a little, at random, in what they emit."""
        random = np.random.default_rng(0)
        moves = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
        return cls(np.full(states, 1 / states), moves, _normal(share[:, None] * random.uniform(0.5, 1.5, (len(share), states))))

    def next(self, counts: np.ndarray, share: np.ndarray) -> HiddenMarkovModel:
        """The model that fits the expected ``counts``. Each state keeps a little of the corpus' own ``share`` of symbols."""
        states = len(self.start)
        start, moves, emissions = np.split(counts, [states, states + states**2])
        return HiddenMarkovModel(
            _normal(start + 1), _normal(moves.reshape(states, states).T + 1).T, _normal(emissions.reshape(-1, states) + 10 * share[:, None])
        )

    def log10_probability(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Of each whole sequence, by the scaled forward recursion."""
        rows = SideBySide(sequences)
        logs, state = np.zeros(len(sequences)), self.start
        for step, running in enumerate(rows.running):
            ahead = state[:running] @ self.moves if step else state
            state = ahead * self.emissions[rows.at(step)]
            scale = state @ _ones(state)
            state /= scale
            logs[:running] += np.log10(scale[:, 0])
        result = np.empty(len(sequences))
        result[rows.order] = logs
        return result

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """How often each state comes first, follows another, and emits a symbol, given the sequences."""
        rows = SideBySide(sequences)
        forward, emitted, symbols = [], [], [rows.at(step) for step in range(len(rows.running))]
        state = self.start
        for step, running in enumerate(rows.running):
            emitted.append(self.emissions[symbols[step]])
            state = (state[:running] @ self.moves if step else state) * emitted[step]
            state /= state @ _ones(state)
            forward.append(state)
        moves, later = np.zeros_like(self.moves), np.empty((0, len(self.start)))
        for step in reversed(range(len(forward))):
            # ``later`` is what the symbols from the next step on say about each next state, up to a factor.
            ahead = np.ones_like(forward[step])
            ahead[: len(later)] = later @ self.moves.T
            here = forward[step] * ahead
            total = here @ _ones(here)
            moves += (forward[step][: len(later)] / total[: len(later)]).T @ later
            later = emitted[step] * ahead
            later /= later @ _ones(later)
            forward[step] = here / total
        states, flat = np.concatenate(forward), np.concatenate(symbols)
        emissions = [np.bincount(flat, weights=column, minlength=len(self.emissions)) for column in states.T]
        return np.concatenate([forward[0].sum(axis=0), (moves * self.moves).ravel(), np.stack(emissions, axis=1).ravel()])


def _ones(rows: np.ndarray) -> np.ndarray:
    """Multiplied with ``rows`` this adds up each row, faster than a sum over few columns."""
    return np.ones((rows.shape[1], 1), dtype=rows.dtype)


def _normal(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=0)


def _together(sequences: Iterator[np.ndarray], tokens: int) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for sequence in sequences:
        held.append(sequence)
        size += len(sequence)
        if size >= tokens:
            yield held
            held, size = [], 0
    if held:
        yield held


def fit(coded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Train on the ``symbols`` of all rows of ``coded``, which is stored, as every round reads it."""
    model = HiddenMarkovModel.untrained(vocabulary.symbol_share, states)
    for _ in range(rounds):
        counts = _summed_counts(coded, model)
        model = model.next(counts, vocabulary.symbol_share)
    return model


def _summed_counts(coded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    # Half the digits are enough to count with, and twice as fast.
    short = HiddenMarkovModel(*(part.astype(np.float32) for part in (model.start, model.moves, model.emissions)))
    shared = coded.sparkSession.sparkContext.broadcast(short)
    size = len(model.start) * (1 + len(model.start) + len(model.emissions))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in batches:
            for symbols in batch["symbols"]:
                whole = np.frombuffer(symbols, dtype="<u2")
                yield from (whole[first: first + WINDOW] for first in range(0, len(whole), WINDOW))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for sequences in _together(windows(batches), TOKENS_AT_ONCE):
            total += shared.value.expected_counts(sequences)
        yield pd.DataFrame({"part": range(PARTS), "counts": [part.tobytes() for part in np.array_split(total, PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts)
        yield pd.DataFrame({"part": list(totals), "counts": [part.tobytes() for part in totals.values()]})

    schema = "part int, counts binary"
    parts = coded.select("symbols").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).collect()
    if not parts:
        return np.zeros(size)
    return np.concatenate([np.frombuffer(row["counts"]) for row in sorted(parts, key=lambda row: row["part"])])


def score(coded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every row of ``coded``.

    ``n_known`` counts the tokens that the corpus holds, ``base_score`` is the
    log10 probability by word counts alone, ``score`` that of the model. Null and
    empty texts are one end. Rows that repeat are scored each.
    """
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences = (np.frombuffer(symbols, dtype="<u2") for symbols in batch["symbols"])
            logs = [shared.value.log10_probability(group) for group in _together(sequences, 8 * TOKENS_AT_ONCE)]
            yield batch.drop(columns="symbols").assign(score=np.concatenate([*logs, np.empty(0)]))

    sums = ["n_known", "base_score", "score"]
    by_states = coded.select("row_id", "n_known", "base_score", "symbols").mapInPandas(
        run, "row_id long, n_known long, base_score double, score double"
    )
    by_common = coded.select("row_id", F.lit(0).alias("n_known"), F.lit(0.0).alias("base_score"), F.col("word_score").alias("score"))
    by_rare = _rare_scores(coded, counts, vocabulary).select("row_id", *sums)
    total = by_states.union(by_common).union(by_rare).groupBy("row_id").agg(*[F.sum(name).alias(name) for name in sums])
    return coded.select("row_id", "doc_id", "n_tokens").join(total, "row_id").drop("row_id")


def _rare_scores(coded: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    found = coded.select("row_id", F.explode(F.arrays_zip("rare", "rare_uses")).alias("found"))
    rare = found.select("row_id", F.col("found.rare").alias("word"), F.col("found.rare_uses").alias("times"))
    uses = F.coalesce("uses", F.lit(0)) + UNSEEN
    known = counts.where(F.col("uses") <= vocabulary.tokens * COMMON)
    ending = F.pmod(F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)), F.lit(ENDINGS)).cast("int")
    return rare.join(known, "word", "left").select(
        "row_id",
        F.when(F.col("uses").isNull(), 0).otherwise(F.col("times")).alias("n_known"),
        (F.col("times") * F.log10(uses / (vocabulary.tokens + UNSEEN * (vocabulary.distinct + 1)))).alias("base_score"),
        (F.col("times") * F.log10(uses / F.get(_constant(vocabulary.ending_uses), ending))).alias("score"),
    )


def _constant(values: np.ndarray) -> Column:
    return F.lit(np.asarray(values, dtype=np.float64))
