"""Jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (
    decontamination,
    html_text,
    language_model,
    lexical_search,
    line_dedup,
    packing,
    simhash,
    site_quality,
    token_alignment,
    toxicity,
    url_rules,
    vector_neighbours,
    warc,
)
from txrisk.plans.workspace import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 1
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in WARC bundles, read all records back, and list what each one holds."""
    folder = new_run_dir(spark, "warc")
    index = warc.write_bundles(_table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens, and list each piece with its ids' checksum."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that has seen two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    known = _table(spark, tables_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scores = toxicity.score_texts(docs, toxicity.fit(docs, known))
    return scores.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the embeddings of each label whose cosine is 0.98 or more."""
    return vector_neighbours.near_vectors(_table(spark, tables_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take lines that repeat an earlier line out of all documents."""
    return line_dedup.without_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = html_text.extract_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its text and its source; a source's languages are its paths."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")
    )
    return site_quality.score_documents(docs, _table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and the edits it takes."""
    return decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most four bits."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by nested allow and block rules."""
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES)
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules, slices)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizers on every document, and tell how well its links agree with those of the whole corpus."""
    files = [tokenizer_path(name) for name in ALIGNED_TOKENIZERS]
    aligned = token_alignment.align_texts(_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = aligned.withColumn("groups_sha256", digest).drop("groups").checkpoint()
    return token_alignment.score_links(stored, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model that has seen four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    counts = language_model.word_counts(docs.where(~held_out)).checkpoint()
    vocabulary = language_model.Vocabulary.of(counts)
    coded = language_model.encode(docs, vocabulary).checkpoint()
    model = language_model.fit(coded.where(~held_out), vocabulary)
    return language_model.score(coded, counts, vocabulary, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=50)
