"""Each corpus operation against a brute-force version, an exact round trip or held-out accuracy.

All texts, pages and vectors are made up for the tests.
"""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from txrisk.llm import (
    decontamination,
    html_text,
    line_dedup,
    packing,
    simhash,
    site_quality,
    toxicity,
    url_rules,
    vector_neighbours,
    warc,
)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "rd", "v") for c in ("a", "el", "o", "um", "ix")]
DOCS = "doc_id long, text string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "u", ""), (None, "v", "z"),
             (5, "w", "q" * 5000), (5, "w", "q" * 5000)]
    index = warc.write_bundles(
        spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), frame_bytes=600, bundle_bytes=900
    )
    got = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_records(index, str(tmp_path / "a")).collect()}
    assert got == {(1, "revisit", 2, 9), (2, "response", None, 9), (3, "revisit", 4, 0), (4, "response", None, 0),
                   (None, "response", None, 1), (5, "response", None, 5000)}
    one = warc.read_records(index.where("page_id = 2"), str(tmp_path / "a")).first()
    assert bytes(one["payload"]).decode() == "<p>é</p>"
    assert index.count() == len(pages)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    texts = [(i, prose(i, 5 * i)) for i in range(60)] + [(60, None), (61, ""), (62, "Don't! É é ΑΣ, İx 12ab"), (63, prose(1, 3000))]
    rows = packing.pack(spark.createDataFrame(texts, DOCS).repartition(3), path, end_id=1, sequence_tokens=256).collect()
    for doc_id, text in texts:
        own = sorted((r["start"], bytes(r["token_bytes"])) for r in rows if r["doc_id"] == doc_id)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(size == 256 or size & (size - 1) == 0 for size in sequences.values())


def test_toxicity_finds_misspelt_words_in_held_out_texts(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = "zwogg" + rng.choice(WORDS)  # a made-up insult, never spelt the same way
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], DOCS)
    held = {i for i, _ in labels if zlib.crc32(str(i).encode()) % 3 == 1}
    known = spark.createDataFrame(labels, "doc_id long, toxic int").where(~toxicity.held_out(toxicity.F.col("doc_id")))
    assert {r["doc_id"] for r in known.collect()}.isdisjoint(held)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, toxicity.fit(docs, known)).collect()}
    assert len(scores) == 602 and 0 <= scores[900] == scores[901] < 0.7
    assert np.mean([(scores[i] >= 0.7) == bool(toxic) for i, toxic in labels if i in held]) >= 0.98


def test_toxicity_finds_an_insult_that_few_toxic_texts_hold(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(3000):
        words = prose(i, 60).split()
        if i % 2 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = "blurfix" if i % 200 == 0 else "zwogg"  # made-up insults
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 2 == 0)))
    rare = [(5000 + i, prose(5000 + i, 57) + " blurfix" * 3) for i in range(20)]
    clean = [(6000 + i, prose(6000 + i, 60)) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(spark.createDataFrame(rare + clean, DOCS), model).collect()}
    assert all(scores[i] >= 0.7 for i, _ in rare) and all(scores[i] < 0.7 for i, _ in clean)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 16))
    near = np.repeat(base[:20], 15, axis=0) + rng.normal(size=(300, 16)) * 0.08
    vectors = np.concatenate([base, near, near[:40]]).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, vectors[0].tolist(), None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_neighbours.near_vectors(frame, leaf_rows=60, block_rows=25).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(links, False)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.97 * links.sum() > 0
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in (2000, 2001, 2002, 2003))


def test_near_vectors_of_a_large_group_are_found_in_deep_trees(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2100, 64))
    vectors[::3] = vectors[0] + rng.normal(size=(700, 64)) * 0.13 * np.linalg.norm(vectors[0]) / 8
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_neighbours.near_vectors(frame, leaf_rows=1).agg({"n_links": "sum"}).first()[0]  # 12 levels
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum() - len(unit)
    assert links > 100_000 and 0.98 * links <= found <= links


@pytest.mark.parametrize("block_lines", [line_dedup.BLOCK_LINES, 2])
def test_repeated_lines_match_all_pairs(spark, monkeypatch, block_lines):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    long = prose(1, 60)
    edited = " ".join("changed" if k == 30 else word for k, word in enumerate(long.split()))
    texts = [(i, "\n".join(prose(100 * i + k, 12 + k) for k in range(4))) for i in range(20)]
    texts += [(30, f"{long}\n\nshort one"), (31, f"new {prose(7, 9)}\n{edited}"), (32, f"{edited}\nshort one\n{long}"),
              (33, None), (34, ""), (None, long), (35, "same\nsame"), (35, "same\nsame")]
    # Each copy has one more word changed, far from the rare words: the last is alike to the second alone.
    chain = [f"rare{k}" for k in range(20)] + prose(8, 40).split()
    for doc_id, place in ((40, None), (41, 32), (42, 47)):
        if place:
            chain[place] = WORDS[WORDS.index(chain[place]) - 1]
        texts.append((doc_id, " ".join(chain)))
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(texts, DOCS)).checkpoint()
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in cleaned.collect()}

    def shingles(line):
        words = line.lower().split()
        return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    lines = {(i, k): shingles(line) for i, text in texts for k, line in enumerate((text or "").split("\n"))}
    for r in cleaned.where("removed_lines IS NOT NULL").collect():
        for place, match in zip(r["removed_lines"], r["matches"], strict=True):
            own, other = lines[r["doc_id"], place], lines[tuple(match)]
            assert tuple(match) < (r["doc_id"], place) and len(own & other) >= 0.8 * len(own | other)

    before = []
    for doc_id, text in sorted((row for row in texts if row[0] is not None), key=lambda row: row[0]):
        removed = []
        for place, line in enumerate((text or "").split("\n")):
            own = shingles(line)
            if own and any(len(own & other) >= 0.8 * len(own | other) for (i, k), other in before if (i, k) < (doc_id, place)):
                removed.append(place)
            if own:
                before.append(((doc_id, place), own))
        assert (got[doc_id][1] or []) == removed, doc_id
    assert got[40][1] is None and got[41][1] == got[42][1] == [0]
    assert got[None] == (long, None) and got[32][0] == "" and got[33][0] is None
    # The result can be cleaned again, and its columns are not doubled.
    again = line_dedup.without_repeated_lines(cleaned)
    assert again.columns == cleaned.columns and again.count() == len(texts)


def test_few_copies_with_different_edits_are_compared_whole(spark, monkeypatch):
    compared, alike = [], line_dedup._alike
    monkeypatch.setattr(line_dedup, "_alike", lambda pairs, *more: compared.append(pairs.distinct().count()) or alike(pairs, *more))
    texts = []
    for k in range(60):
        words = [f"rare{n}" for n in range(30)] + prose(8, 60).split()
        # Two words changed in each copy: any two copies share more than half of their shingles, but too few.
        for place in (32 + k % 25, 60 + k * 7 % 27):
            words[place] = WORDS[WORDS.index(words[place]) - 1 - k // 25]
        texts.append((k, " ".join(words)))
    found = {row["doc_id"] for row in line_dedup.repeated_lines(spark.createDataFrame(texts, DOCS)).collect()}
    sets = [{tuple(text.split()[n: n + 5]) for n in range(86)} for _, text in texts]
    near = [(a, b) for a in range(60) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert found == {a for a, _ in near}
    assert sum(compared) < len(near) + 300  # of 1,770 pairs


def test_whole_sets_are_read_once_to_verify_pairs_of_lines(spark, tmp_path):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4, 5, 6]), (3, [1, 2, 3, 7, 8])]
    spark.createDataFrame(rows, "line_hash long, tokens array<long>").write.parquet(str(tmp_path / "sets"))
    pairs = spark.createDataFrame([(2, 1, 10), (2, 1, 10), (3, 1, 10), (3, 2, 20)], "line_hash long, earlier_hash long, earlier_first long")
    found = line_dedup._alike(pairs, spark.read.parquet(str(tmp_path / "sets")))
    assert [tuple(row) for row in found.collect()] == [(2, 10)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_simhash_groups_match_all_pairs(spark):
    assert all(any(set(t) <= set(four) for t in simhash.byte_triples()) for four in combinations(range(8), 4))
    texts = [(i, prose(i, 80)) for i in range(60)]
    texts += [(100 + i, prose(i % 5, 80) + " tail" * (i % 3)) for i in range(60)] + [(300, None), (301, " \t"), (302, "One two"), (None, prose(0, 80))]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()}
    prints = {}
    for doc_id, text in texts:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64(" ".join(words[k: k + 4]), seed=42).intdigest() for k in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert got[doc_id]["bits"] % (1 << 64) == prints[doc_id]
    root = {i: i for i in prints if i is not None}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in combinations(root, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert {i: got[i]["component_id"] for i in root} == {i: find(i) for i in root}
    assert got[None]["component_id"] == 0


def test_benchmark_passages_with_edits_are_found(spark):
    items = [(1, prose(501, 40)), (2, prose(502, 15)), (3, None), (4, "tiny")]
    edited = items[0][1].upper().replace("KA", "K", 2)
    docs = [(1, f"{prose(1, 90)} {items[0][1]} {prose(2, 20)}"), (2, edited), (3, prose(3, 400)), (4, None), (5, ""), (6, "tiny " + items[1][1])]
    rows = decontamination.find_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in rows} == {(1, 1, 0), (2, 1, 2), (6, 2, 0)}
    exact = next(r for r in rows if r["doc_id"] == 1)
    assert docs[0][1][exact["start_char"]: exact["end_char"]] == items[0][1]


def test_quality_rejects_junk_and_keeps_held_out_prose(spark):
    rows, labels = [], []
    for i in range(300):
        text = prose(i, 50)
        if i % 5 == 0:
            text = [text.upper() + "!!", text.replace(" ", "### "), " ".join(word + " " + word for word in text.split() for _ in range(3))][i % 3]
        rows.append((i, text, f"host{i % 4}", None if i % 7 == 0 else "en"))
        if i % 2:
            labels.append((i, int(i % 5 != 0)))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, host string, path string")
    got = site_quality.score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == 301
    assert all(r["kept"] == (r["doc_id"] % 5 != 0) for r in got if r["doc_id"] is not None)


def test_url_rules_match_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = ["http://a.example.com/en/1?q=/x", "https://WWW.Example.com/en/", "http://b.www.example.com/en/x#y", "http://example.com",
            "http://xexample.com/en/1", "http://q.net/es/2", "http://net/fr/", "http://example.com-x/en/", "example.com/en/", None, "", "x://?a"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_rules.judge_urls(frame, spark.createDataFrame(rules, url_rules.RULES), slices=3).collect()
    assert len(rows) == len(urls)
    for r in rows:
        url = urls[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host):].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host.lower(), path, rule, verdict)


def test_main_text_of_pages(spark):
    article = "<html><head><title>t</title></head><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>one<b>two</b>  three<br>four</article><footer>f"
    plain = "<body><div>Shop opening hours</div><p>{}</p><div>Imprint</div><div class='cookie-notice'>We use cookies</div></body>"
    pages = [(1, "http://a/1", article), (2, "http://b/1", plain.format("First story")), (3, "http://b/2", plain.format("Second story")),
             (4, None, None), (5, "http://c", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "A & B onetwo three four", 2: "First story", 3: "Second story", 4: "", 5: ""}


def test_pages_without_article_among_others(spark):
    """Menus go although the pages next in order have an article and so show none."""
    site = "<div>Opening hours</div>{}<div>Imprint</div>"
    pages = [(i, f"http://a/{i}", site.format(f"<article>{i}</article>" if i % 2 else f"<p>{i}</p>")) for i in range(8)]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: str(i) for i in range(8)}


def test_pages_with_article_are_compared_too(spark):
    """A teaser that all pages carry goes, though markup calls it an article; copies of a text stay."""
    teaser = "<article><h2>Our shop</h2><p>Buy now</article>"
    pages = [(i, f"http://a/{i}", f"{teaser}<article><p>Story {i}<p>The end</article>") for i in range(5)]
    pages += [(i, f"http://b/{i}", "<nav>Menu</nav><article>Copy</article>") for i in range(5, 9)]
    pages += [(9, "http://b/9", "<div>Menu</div><p>Plain</p>")]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r["page_id"]: r["text"] for r in got}
    assert {i: got[i] for i in range(1, 4)} == {i: f"Story {i} The end" for i in range(1, 4)}
    assert {i: got[i] for i in range(5, 10)} == {5: "Copy", 6: "Copy", 7: "Copy", 8: "Copy", 9: "Plain"}


def test_page_texts_do_not_depend_on_the_number_of_tasks(spark):
    pages = [(i, f"http://a/{i:02}", f"<div>Opening hours</div><p>Story {i}</p><div>Imprint</div>") for i in range(12)]
    frame = spark.createDataFrame([*pages, (20, "http://b/", "<p>Opening hours")], "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {r["page_id"]: r["text"] for r in html_text.extract_text(frame).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {i: f"Story {i}" for i in range(12)} | {20: "Opening hours"}


@pytest.mark.parametrize(("body", "text"), [
    ("<div class='content has-sidebar'><article>Story<p class='share-buttons'>Send</article></div><p>Imprint", "Story"),
    ("<div class='widget'><main>Story</main>Menu</div><p>Imprint", "Story"),
    ("<div class='no-sidebar'><p>Story</div><div class='site-footer'>Imprint</div>", "Story"),
    ("<div class='widget'><article>Other</article></div><article>Story</article>", "Story"),
    ("<div id='page'><p>One <b class='ad'>Buy</b> two</div><div class='cookie-notice'>Cookies</div>", "One two"),
    ("<div class='modal'><p>Story</div><nav>Menu</nav>", "Story"),
])
def test_class_names_do_not_cost_a_page_its_text(body, text):
    assert " ".join(html_text.page_lines(f"<body>{body}").lines) == text


@pytest.mark.parametrize("operation", ["simhash", "lines", "pack", "urls", "pages"])
def test_empty_tables(spark, operation):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    result = {
        "simhash": lambda: simhash.near_duplicates(docs),
        "lines": lambda: line_dedup.without_repeated_lines(docs),
        "pack": lambda: packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1),
        "urls": lambda: url_rules.judge_urls(pages, spark.createDataFrame([("com", "/", "allow")], url_rules.RULES), 2),
        "pages": lambda: html_text.extract_text(pages),
    }[operation]()
    assert result.count() == 0


def test_toxicity_with_few_labels(spark):
    """Nine toxic texts of 42; the insults are made up for the test."""
    insults = ["zorgwit", "blubnok", "krattel"]

    def text(i, toxic):
        return prose(i, 60) + (" " + " ".join(insults[:2] if i % 2 else insults[1:]) if toxic else "")

    rows = [(i, text(i, i < 9), int(i < 9)) for i in range(42)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    new = [text(100 + i, i < 10) for i in range(30)]
    scores = toxicity.Scorer(model).scores(new)
    assert (scores[:10] >= 0.7).all() and (scores[10:] < 0.7).all()


def test_urls_whose_host_holds_a_comma(spark):
    urls = spark.createDataFrame([(1, "http://net,a/es/2"), (2, "http://a.net/es/2")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/es/", "block")], url_rules.RULES)
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(urls, rules, slices=2).collect()}
    assert got == {1: "allow", 2: "block"}
