"""Tell well-written documents from junk by their text and by the site they come from.

The text gives evidence: a few measures of how it is written, cut into classes,
and for each class the log-odds of good against junk among labelled documents.
The site gives the odds to start from. Every document's evidence alone yields a
probability; these are summed up per host and per path, and each rate is shrunk
toward the level above it, a path toward its host and a host toward the whole
corpus, the more so the fewer documents it has. How strongly, the spread of the
rates themselves tells (empirical Bayes by the method of moments).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("capitals", "symbols", "repeats")
#: A share above none, one, two or all of these is in class 0, 1, 2 or 3.
SHARE_LIMITS = (0.05, 0.2, 0.5)
#: Labelled documents that a class is given beforehand, good and junk as usual.
PRIOR_DOCUMENTS = 1.0
_LETTERS = np.array([bytes([code]).isalpha() for code in range(256)])
_CAPITALS = np.array([bytes([code]).isupper() for code in range(256)])
#: ASCII marks that running text has no use for in numbers.
_SYMBOLS = np.array([chr(code) in "#$%&*+/<=>@[\\]^_`{|}~" for code in range(256)])


def text_classes(text: str | None) -> tuple[int, int, int]:
    """A class for each of ``MEASURES``, by ``SHARE_LIMITS``.

    capitals: among ASCII letters; symbols: among all bytes but white space;
    repeats: words equal to the word before them. An empty text is in class 0 of all.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return 0, 0, 0
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    repeats = sum(map(bytes.__eq__, words[1:], words))
    shares = (
        counts[_CAPITALS].sum() / max(1, counts[_LETTERS].sum()),
        counts[_SYMBOLS].sum() / sum(map(len, words)),
        repeats / len(words),
    )
    return tuple(int(np.searchsorted(SHARE_LIMITS, share)) for share in shares)


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, host, path, capitals, symbols, repeats, length)``; ``docs`` has the first three and ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            classes = np.array([text_classes(text) for text in batch["text"]], dtype=np.int32).reshape(-1, len(MEASURES))
            frame = batch[["doc_id", "host", "path"]].astype({"doc_id": "Int64"})
            yield frame.assign(**{name: classes[:, k] for k, name in enumerate(MEASURES)})

    schema = "doc_id long, host string, path string, " + ", ".join(f"{name} int" for name in MEASURES)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "text",
    )
    return rows.mapInPandas(run, schema)


def evidence(measures: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    """The log-odds that a document's classes add, as a column, and the share of good labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk; null is left out).
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")
    )
    # At most one row for each measure and class: a few dozen, whatever the corpus.
    counted = (
        measures.join(known, "doc_id")
        .select("quality", F.explode(F.array(*[
            F.struct(F.lit(name).alias("measure"), F.col(name).alias("class")) for name in MEASURES
        ])).alias("at"))
        .groupBy("at.measure", "at.class")
        .agg(F.sum("quality").alias("good"), F.count(F.lit(1)).alias("all"))
        .collect()
    )
    good = sum(row["good"] for row in counted if row["measure"] == MEASURES[0])
    total = sum(row["all"] for row in counted if row["measure"] == MEASURES[0])
    if not 0 < good < total:
        return F.lit(0.0), (good + 1) / (total + 1)
    rate = good / total
    added = F.lit(0.0)
    for name in MEASURES:
        odds = [
            (row["class"], np.log(
                (row["good"] + PRIOR_DOCUMENTS * rate) / good / ((row["all"] - row["good"] + PRIOR_DOCUMENTS * (1 - rate)) / (total - good))
            ))
            for row in counted if row["measure"] == name
        ]
        table = F.create_map(*[F.lit(value) for pair in odds for value in (int(pair[0]), float(pair[1]))])
        added = added + F.coalesce(F.element_at(table, F.col(name)), F.lit(0.0))
    return added, rate


def _shrinkage(groups: DataFrame, toward: Column) -> float:
    """How many documents the level above counts for, from the spread of the groups' rates around it."""
    off = F.col("good") / F.col("documents") - toward
    row = groups.where(F.col("documents") > 1).agg(
        F.sum(F.col("documents") * off * off).alias("spread"),
        F.sum(toward * (1 - toward)).alias("by_chance"),
        F.sum("documents").alias("documents"),
        F.avg(toward * (1 - toward)).alias("variance"),
    ).first()
    if not row["documents"]:
        return 1.0
    between = (row["spread"] - row["by_chance"]) / row["documents"]
    return float(np.clip(row["variance"] / max(between, 1e-9), 1.0, 1e6))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, host, path, site_rate, text_log_odds, score, kept)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``host`` and ``path``. ``score`` is the
    probability of a good document, and ``kept`` whether it reaches
    ``threshold``. A null host or path counts as an empty one. An empty text is
    judged like other texts of its measures. Without labels of both kinds, the text adds
    nothing. Rows that repeat a ``doc_id`` are judged each.
    """
    measures = measured(docs).checkpoint()
    added, rate = evidence(measures, labels)
    rate = float(np.clip(rate, 1e-3, 1 - 1e-3))
    prior = float(np.log(rate / (1 - rate)))
    judged = measures.select("doc_id", "host", "path", added.alias("text_log_odds"))
    alone = 1 / (1 + F.exp(-(F.col("text_log_odds") + prior)))
    paths = judged.groupBy("host", "path").agg(F.sum(alone).alias("good"), F.count(F.lit(1)).alias("documents")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("documents").alias("documents"))
    host_prior = _shrinkage(hosts, F.lit(rate))
    host_rates = hosts.select(
        "host", ((F.col("good") + host_prior * rate) / (F.col("documents") + host_prior)).alias("host_rate")
    )
    paths = paths.join(host_rates, "host")
    path_prior = _shrinkage(paths, F.col("host_rate"))
    site_rate = (F.col("good") + path_prior * F.col("host_rate")) / (F.col("documents") + path_prior)
    # Kept off 0 and 1, so that a site can never outvote every text.
    site_rates = paths.select("host", "path", F.least(F.greatest(site_rate, F.lit(0.01)), F.lit(0.99)).alias("site_rate"))
    score = 1 / (1 + F.exp(-(F.col("text_log_odds") + F.log(F.col("site_rate") / (1 - F.col("site_rate"))))))
    return (
        judged.join(site_rates, ["host", "path"])
        .select("doc_id", "host", "path", "site_rate", "text_log_odds", score.alias("score"))
        .withColumn("kept", F.col("score") >= threshold)
    )


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``; columns stay, and so do rows without ``doc_id``."""
    sited = docs.select("doc_id", "text", host.alias("host"), path.alias("path"))
    rejected = (
        score_documents(sited, labels, threshold).where(~F.col("kept")).select(F.col("doc_id").alias("rejected_id")).distinct()
    )
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")
