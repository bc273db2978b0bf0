"""Token alignment, the language model and lexical search against brute force. All texts are made up."""

import math
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import language_model, lexical_search, token_alignment

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " ", "a", "<s> <|endoftext|> </s>", "é ΑΣ 汉字 👩‍👩‍👧", "tab\tand\nlines  two   spaces ", "x" * 3000]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(["The", "river", "runs", "unbelievably", "fast", "in", "Kraków,", "they", "say.", "42"]) for _ in range(words))


def test_alignment_matches_all_token_pairs(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    both = token_alignment.Vocabularies(*files)
    texts = [*ODD_TEXTS, *(prose(i, 40) for i in range(12)), prose(1, 40)]
    links, per_text = Counter(), []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        if b"".join(both.a_bytes[a]) != b"".join(both.b_bytes[b]):
            a = b = []
        ends = [np.cumsum([len(tokens[i]) for i in ids]).tolist() for tokens, ids in ((both.a_bytes, a), (both.b_bytes, b))]
        own = [(a[i], b[j]) for i, j in product(range(len(a)), range(len(b))) if ends[0][i] == ends[1][j]]
        links.update(own)
        per_text.append((len(a), len(b), own))
    best = {b: max(count for (_, other), count in links.items() if other == b) for _, b in links}
    want = [(i, n_a, n_b, len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own)) for i, (n_a, n_b, own) in enumerate(per_text)]

    frame = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3).withColumn("row_id", F.lit("taken"))
    aligned = token_alignment.align_texts(frame, *files).checkpoint()
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_best", "count_sum"]
    for frequent in (token_alignment.FREQUENT_PAIRS, 20):
        token_alignment.FREQUENT_PAIRS, kept = frequent, token_alignment.FREQUENT_PAIRS
        try:
            got = token_alignment.score_links(aligned, *files).select(*columns).collect()
        finally:
            token_alignment.FREQUENT_PAIRS = kept
        assert sorted(tuple(r) for r in got) == want
    groups = {r["doc_id"]: r["groups"] for r in aligned.collect()}
    ids = [int(i) for group in groups[8].split(";") for i in group.split("|")[0].split(",")]
    assert ids == first.encode(" " + texts[8], add_special_tokens=False).ids


def test_forward_recursion_and_counts_match_all_state_paths():
    random_numbers = np.random.default_rng(3)
    states, symbols = 3, 5
    start, moves = random_numbers.dirichlet(np.ones(states)), random_numbers.dirichlet(np.ones(states), states)
    emissions = random_numbers.dirichlet(np.ones(symbols), states).T
    model = language_model.HiddenMarkovModel(start, moves, emissions)
    sequences = [np.array(s, dtype="<u2") for s in ([0], [1, 4, 2, 2], [3, 0, 1], [2, 2, 2, 1, 0])]
    counts, logs = np.zeros(states * (1 + states + symbols)), []
    for sequence in sequences:
        total, own = 0, np.zeros_like(counts)
        for path in product(range(states), repeat=len(sequence)):
            chance = start[path[0]] * math.prod(moves[i, j] for i, j in zip(path, path[1:]))
            chance *= math.prod(emissions[symbol, state] for symbol, state in zip(sequence, path, strict=True))
            total += chance
            own[path[0]] += chance
            for i, j in zip(path, path[1:]):
                own[states + states * i + j] += chance
            for symbol, state in zip(sequence, path, strict=True):
                own[states + states**2 + states * int(symbol) + state] += chance
        counts += own / total
        logs.append(math.log10(total))
    assert np.allclose(model.log10_probability(sequences), logs)
    assert np.allclose(model.expected_counts(sequences), counts)


def test_language_model_prefers_held_out_texts_of_its_kinds(spark):
    kinds = [[f"{stem}{k}" for k in range(40)] for stem in ("alpha", "beta", "gamma")]
    rng = random.Random(5)
    texts = [" ".join(rng.choices(kinds[i % 3], k=50)) for i in range(240)] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(4)
    learnt = docs.where("doc_id % 4 > 0")
    counts = language_model.word_counts(learnt).checkpoint()
    vocabulary = language_model.Vocabulary.of(counts)
    coded = language_model.encode(docs, vocabulary).checkpoint()
    model = language_model.fit(coded.where("doc_id % 4 > 0"), vocabulary)
    got = {r["doc_id"]: r for r in language_model.score(coded, counts, vocabulary, model).collect()}

    def words(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    uses = Counter(word for i, text in enumerate(texts) if i % 4 for word in words(text))
    total = sum(uses.values())
    for i, text in enumerate(texts):
        own = words(text)
        base = sum(math.log10((uses[word] + 0.5) / (total + 0.5 * (len(uses) + 1))) for word in own)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(word in uses for word in own))
        assert got[i]["base_score"] == pytest.approx(base)
    assert all(got[i]["score"] > got[i]["base_score"] + 5 for i in range(0, 240, 4))


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], DOCS)
    counts = language_model.word_counts(docs.limit(0)).checkpoint()
    vocabulary = language_model.Vocabulary.of(counts)
    coded = language_model.encode(docs, vocabulary).checkpoint()
    model = language_model.fit(coded.limit(0), vocabulary)
    got = {r["doc_id"]: r for r in language_model.score(coded, counts, vocabulary, model).collect()}
    assert got[1]["base_score"] == 0 and got[1]["n_known"] == 0 and math.isfinite(got[1]["score"])


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 1])
def test_search_matches_scores_of_all_documents(spark, block_bytes):
    texts = [*ODD_TEXTS, *(prose(i, 3 + i % 30) for i in range(150)), *[prose(3, 9)] * 20, prose(9, 5000)]
    items = [(1, "The RIVER runs"), (1, "unbelievably"), (2, None), (3, "nothing-shared"), (4, "42 é x-y they"), (None, "kraków")]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(5)
    rows = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 10, block_bytes).collect()

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = [Counter(terms(text)) for text in texts]
    documents, all_terms = sum(map(bool, found)), sum(own.total() for own in found)
    for item in (1, 2, 3, 4, None):
        asked = {term for item_id, text in items if item_id == item for term in terms(text)}
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in own for own in found) + 1))) for term in asked}
        scores = []
        for doc_id, own in enumerate(found):
            norm = 50 + 50 * own.total() * documents // all_terms
            scores.append((-sum(weights[t] * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * norm)) for t in asked if own[t]), doc_id))
        want = [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:10], 1)]
        assert sorted((r["rank"], r["doc_id"], r["score"]) for r in rows if r["item_id"] == item) == want


def test_no_rows_without_documents(spark):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.rank_documents(spark.createDataFrame([], DOCS), items).isEmpty()
    assert lexical_search.rank_documents(spark.createDataFrame([(1, "river")], DOCS), items.limit(0)).isEmpty()
