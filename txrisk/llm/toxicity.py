"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of the embedding vectors of its character n-grams, and a
text is the average of its words; a linear softmax over that vector gives the
class. Vectors and softmax are trained jointly, in numpy, on a bounded sample
of labelled texts. A misspelt or inflected word that the sample never held
still shares most n-grams with the words it resembles.

Everything after the n-grams is linear, so for scoring each n-gram's vector and
the softmax fold into one number, and a word into the mean of its n-grams'
numbers. Those few numbers are all that the executors get.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: In bytes, with the marks at a word's ends.
GRAM_LENGTHS = (3, 4, 5, 6)
PUNCTUATION = string.punctuation.encode()
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 256
#: Texts of each class that a model is trained on, at most.
SAMPLE_PER_CLASS = 1500


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams of lower-case words with their ends marked, and each one's word.

    Punctuation around a word is left out; bare punctuation has no n-grams.
    """
    marked = [b"<" + word.strip(PUNCTUATION) + b">" for word in words]
    lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    text = b"".join(marked) + bytes(8)
    # The eight bytes from each position on as one number; an n-gram is its first n bytes.
    ahead = np.empty(len(text) - 7, dtype="<u8")
    for shift in range(8):
        part = np.frombuffer(text, dtype="<u8", count=(len(text) - shift) // 8, offset=shift)
        ahead[shift::8] = part[: len(ahead[shift::8])]
    owner = np.repeat(np.arange(len(marked)), lengths)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(owner))
    owners, buckets = [], []
    for size in GRAM_LENGTHS:
        at = np.flatnonzero(room >= size)
        gram = ahead[at] & np.uint64((1 << 8 * size) - 1)
        buckets.append(((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owners.append(owner[at])
    return np.concatenate(owners), np.concatenate(buckets)


def text_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights in the average over its words."""
    counts = Counter(text_words(text))
    owners, buckets = word_grams(list(counts))
    sizes = np.bincount(owners, minlength=len(counts))
    times = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
    weights = (times / np.maximum(sizes, 1))[owners] / max(1.0, times[sizes > 0].sum())
    used, place = np.unique(buckets, return_inverse=True)
    return used.astype(np.int32), np.bincount(place, weights=weights, minlength=len(used)).astype(np.float32)


def telling_buckets(features: DataFrame, sure: float = 6.5, least: float = 0.3, min_toxic: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Buckets whose rates in the two classes of ``features`` differ, and from 0 to 1 how far each is trusted.

    The many n-grams that say nothing about the class would only add noise to an
    average. A difference of ``sure`` standard deviations hardly ever comes by
    chance and is trusted in full. Few labels never show one that clear; the
    clearest one they show then takes its place. Trust falls with the fourth
    power, and below ``least`` a bucket counts for nothing. Rare insults never
    differ much, so buckets of ``min_toxic`` toxic texts and no clean one are
    trusted too.
    """
    texts = {row["toxic"]: row["count"] for row in features.groupBy("toxic").count().collect()}
    clean, toxic = texts.get(0, 0), texts.get(1, 0)
    if not clean or not toxic:
        return np.empty(0, dtype=np.int64), np.empty(0)
    found = features.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")
    )
    rate = F.col("texts") / (clean + toxic)
    spread = F.greatest(F.sqrt(rate * (1 - rate) * (1 / clean + 1 / toxic)), F.lit(1e-9))
    deviation = F.abs(F.col("toxic") / toxic - (F.col("texts") - F.col("toxic")) / clean) / spread
    rated = found.withColumn("deviation", deviation).checkpoint()
    clearest = min(sure, rated.agg(F.max("deviation")).first()[0] or sure)
    toxic_alone = (F.col("toxic") == F.col("texts")) & (F.col("toxic") >= min_toxic)
    trust = F.when(toxic_alone, 1.0).otherwise(F.least(F.lit(1.0), F.pow(F.col("deviation") / clearest, 4)))
    rows = rated.select("bucket", trust.alias("trust")).where(F.col("trust") >= least).orderBy("bucket").collect()
    return np.array([row["bucket"] for row in rows], dtype=np.int64), np.array([row["trust"] for row in rows])


@dataclass
class ToxicityModel:
    """``gram_scores``: what each bucket adds to the log-odds of toxic; ``bias``: the log-odds of an empty text."""

    gram_scores: np.ndarray
    bias: float


def train(
    telling: np.ndarray,
    trust: np.ndarray,
    buckets: list[np.ndarray],
    weights: list[np.ndarray],
    labels: np.ndarray,
    dimensions: int = 8,
    epochs: int = 20,
    batch_size: int = 64,
    rate: float = 0.05,
    gain: float = 50.0,
    seed: int = 7,
) -> ToxicityModel:
    """Train embeddings and softmax jointly with Adam on texts given as ``text_features``.

    The texts hold n-grams of the buckets ``telling`` alone; all others count for nothing.
    Each one's part in the average is scaled by its ``trust``.

    ``gain`` scales the averaged vector: a few telling words among hundreds
    move an average little.
    """
    random = np.random.default_rng(seed)
    buckets = [np.searchsorted(telling, own) for own in buckets]
    weights = [own * trust[used] for own, used in zip(weights, buckets, strict=True)]
    embeddings = np.zeros((len(telling), dimensions), dtype=np.float32)
    softmax = random.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    parameters = [embeddings, softmax, bias]
    means = [np.zeros_like(p) for p in parameters]
    squares = [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for first in range(0, len(order), batch_size):
            chosen = order[first: first + batch_size]
            lengths = np.array([len(buckets[i]) for i in chosen])
            own = np.concatenate([buckets[i] for i in chosen])
            weight = np.concatenate([weights[i] for i in chosen])[:, None] * gain
            row = np.repeat(np.arange(len(chosen)), lengths)
            vectors = np.stack(
                [np.bincount(row, (weight[:, 0] * embeddings[own, d]), len(chosen)) for d in range(dimensions)], axis=1
            ).astype(np.float32)
            logits = vectors @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            pull = (error @ softmax.T)[row] * weight
            used, place = np.unique(own, return_inverse=True)
            pulled = np.stack([np.bincount(place, pull[:, d], len(used)) for d in range(dimensions)], axis=1)
            step += 1
            for k, (rows, gradient) in enumerate(
                [(used, pulled), (slice(None), vectors.T @ error), (slice(None), error.sum(axis=0))]
            ):
                means[k][rows] = 0.9 * means[k][rows] + 0.1 * gradient
                squares[k][rows] = 0.99 * squares[k][rows] + 0.01 * gradient**2
                move = (means[k][rows] / (1 - 0.9**step)) / (np.sqrt(squares[k][rows] / (1 - 0.99**step)) + 1e-6)
                parameters[k][rows] -= rate * move
    toward = softmax[:, 1] - softmax[:, 0]
    gram_scores = np.zeros(BUCKETS, dtype=np.float32)
    gram_scores[telling] = embeddings @ toward * gain * trust
    return ToxicityModel(gram_scores, float(bias[1] - bias[0]))


class Scorer:
    """Scores texts with a model, keeping the scores of words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.kept: dict[bytes, float] = {}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if len(self.kept) > CACHED_WORDS:
            self.kept.clear()
        texts_words = [text_words(text) for text in texts]
        new = list(set().union(*texts_words).difference(self.kept))
        owners, buckets = word_grams(new)
        sizes = np.bincount(owners, minlength=len(new))
        sums = np.bincount(owners, weights=self.model.gram_scores[buckets], minlength=len(new))
        # Bare punctuation has no n-grams and stays out of the average.
        self.kept.update(zip(new, np.where(sizes > 0, sums / np.maximum(sizes, 1), np.nan).tolist(), strict=True))
        log_odds = np.full(len(texts), self.model.bias)
        for row, words in enumerate(texts_words):
            found = np.fromiter(map(self.kept.__getitem__, words), dtype=np.float64, count=len(words))
            found = found[~np.isnan(found)]
            if found.size:
                log_odds[row] += found.mean()
        return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``sample_per_class`` texts of each class, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is left out). The
    texts are turned into n-gram weights on the executors.
    """
    chosen = None
    for toxic in (0, 1):
        part = (
            labels.where(F.col("toxic") == toxic)
            .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("labelled_id"), "labelled_id")
            .limit(sample_per_class)
        )
        chosen = part if chosen is None else chosen.union(part)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [text_features(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "buckets": [buckets for buckets, _ in features],
                    "weights": [weights for _, weights in features],
                }
            )

    # The sample is bounded by its parameter, so it is sent to every executor.
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled_id"]).select("doc_id", "text", "toxic")
    schema = "doc_id long, toxic int, buckets array<int>, weights array<float>"
    features = texts.mapInPandas(run, schema).checkpoint()
    telling, trust = telling_buckets(features)
    if not telling.size:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), 0.0)

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [np.isin(buckets, telling) for buckets in batch["buckets"]]
            for name in ("buckets", "weights"):
                batch[name] = [values[keep] for values, keep in zip(batch[name], kept, strict=True)]
            yield batch

    rows = features.mapInPandas(narrow, schema).toPandas().sort_values("doc_id", kind="stable")
    return train(telling, trust, list(rows["buckets"]), list(rows["weights"]), rows["toxic"].to_numpy())


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the model's probability that the whole text is toxic.

    Null and empty texts, and texts of punctuation alone, get the probability
    that goes with the model's bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[first: first + TEXTS_AT_ONCE]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].astype("Int64"), "score": scorer.scores(part["text"].tolist())}
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, score double")


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
