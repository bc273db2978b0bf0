"""Remove lines that repeat an earlier line, within a document or across documents.

An exact set-similarity join. A line is the set of its five-word shingles, and
two lines are alike if their sets' Jaccard similarity is 0.8 or more. Shingles
are put in order of rarity, a shingle being as rare as its rarest word. Alike
lines then share one of their first few shingles (prefix filter), have sets of
similar size (length filter), share it early enough for the rest to make up the
similarity (positional filter), and have sketches of all their shingles that
differ in few bits (sketch filter). The pairs left are verified on whole sets.

Equal lines are merged before they are compared. Of the lines that share a
shingle, each is first compared with the earliest alone; only those that are not
alike to it are compared with all the others before them, repeats included. So a
passage with very many slightly different copies never yields all pairs of them.

Everything is built from DataFrame functions. How common a word is, and whether
a line shares a shingle, is known by hash slots, in arrays of a fixed size. A
slot has the count of its most common word, so however many rare words share
slots, most of them still look rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
WORD_SLOTS = 1 << 17
LINE_SLOTS = 1 << 20
SKETCH = ("bits_0", "bits_1", "bits_2", "bits_3")
#: Lines with a shingle in common that are compared in one place; more are dealt into blocks.
BLOCK_LINES = 500
#: A token is a number: 9 bits of rarity, rare first, above 54 bits of hash.
HASH_BITS = 54
HASH_MASK = (1 << HASH_BITS) - 1
#: White space, the no-break space included.
BLANK = r"\x20\x09-\x0D\xA0"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), f"[{BLANK}]+"), "")


def _slot(value: Column, slots: int) -> Column:
    return F.pmod(value, F.lit(slots)).cast("int")


def word_rarity(docs: DataFrame) -> Column:
    """How often the words of each hash slot are used in all of ``docs``, on a logarithmic scale below 2^9.

    These numbers, as many for any corpus, become a constant of later queries: an array with one for each slot.
    """
    words = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("word")).count()
    slots = words.groupBy(_slot(F.col("word"), WORD_SLOTS).alias("slot")).agg(F.max("count").alias("most"))
    rarity = ["0"] * WORD_SLOTS
    for slot, value in slots.select("slot", F.round(8 * F.log2(F.col("most") + 1)).cast("int").cast("string")).collect():
        rarity[slot] = value
    # One text reaches Spark much faster than an array of numbers; Spark splits it once, when it plans a query.
    return F.split(F.lit(",".join(rarity)), ",").cast("array<int>")


def _listed_slots(hashes: DataFrame) -> Column:
    """For each of ``LINE_SLOTS`` slots whether a ``line_hash`` of ``hashes`` falls into it, as one array."""
    used = hashes.select(_slot(F.col("line_hash"), LINE_SLOTS).alias("slot")).distinct().withColumn("used", F.lit(True))
    every = hashes.sparkSession.range(LINE_SLOTS).select(F.col("id").cast("int").alias("slot")).join(used, "slot", "left")
    entries = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("used", F.lit(False)).alias("used"))))
    return every.agg(F.transform(entries, lambda entry: entry["used"]).alias("slots")).checkpoint().scalar()


def _has_words(line: Column) -> Column:
    return line.rlike(f"[^{BLANK}]")


def split_lines(docs: DataFrame) -> DataFrame:
    """``(position, line, line_hash)`` of every line; positions follow ``doc_id`` and the place in the text.

    A position is one number, so that the smallest one is found without sorting.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("decimal(20,0)").alias("doc"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = (F.col("doc") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("line_no")).cast("decimal(38,0)")
    return lines.select(position.alias("position"), "line", F.xxhash64(F.lower("line")).alias("line_hash"))


def _tokens(lines: DataFrame, rarity: Column) -> DataFrame:
    """``lines`` with ``tokens``: their distinct shingles, the rarest first. A line of fewer words is one shingle."""
    hashed = lines.where(_has_words(F.col("line"))).withColumn("words", F.transform(_words(F.col("line")), lambda word: F.xxhash64(word)))
    keyed = hashed.withColumn(
        "words",
        F.transform(
            "words",
            lambda word: F.shiftleft(F.get(rarity, _slot(word, WORD_SLOTS)).cast("long"), HASH_BITS).bitwiseOR(word.bitwiseAND(F.lit(HASH_MASK))),
        ),
    )
    # The rarest word is the smallest number.
    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))),
        lambda start: F.slice("words", start, SHINGLE_WORDS),
    )
    tokens = F.sort_array(F.array_distinct(F.transform(
        shingles,
        lambda words: F.array_min(words).bitwiseAND(F.lit(~HASH_MASK)).bitwiseOR(F.xxhash64(words).bitwiseAND(F.lit(HASH_MASK))),
    )))
    return keyed.withColumn("tokens", tokens).drop("words")


def _postings(lines: DataFrame) -> DataFrame:
    """One row for each distinct line and token of its prefix: ``(token, place, size, line_hash, first)``."""
    size = F.size("tokens")
    prefix = F.slice("tokens", 1, size - F.ceil(size * MIN_SIMILARITY - 1e-9).cast("int") + 1)
    classes = lines.groupBy("line_hash", size.alias("size"), prefix.alias("prefix")).agg(F.min("position").alias("first"))
    # A prefix is never empty. The inner explode would have Spark test that below, computing all tokens twice.
    return classes.select(F.posexplode_outer("prefix").alias("place", "token"), "size", "line_hash", "first")


def _sketch(tokens: Column) -> list[Column]:
    """256 bits of a set of tokens. Each token flips one, so sketches of two sets differ in no more bits than the sets in tokens."""

    def flip(bits: Column, token: Column) -> Column:
        place = F.shiftright(token, 2).bitwiseAND(F.lit(63)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    return [
        F.aggregate(F.filter(tokens, lambda token: token.bitwiseAND(F.lit(3)) == part), F.lit(0).cast("long"), flip).alias(name)
        for part, name in enumerate(SKETCH)
    ]


def _whole_sets(hashes: DataFrame, docs: DataFrame, rarity: Column) -> DataFrame:
    """``(line_hash, tokens)`` and the sketch of every line in ``hashes``."""
    hashes = hashes.select("line_hash").distinct().checkpoint()
    # Most lines are not asked for and go before they are shuffled; what passes by chance goes in the join.
    lines = split_lines(docs).where(F.get(_listed_slots(hashes), _slot(F.col("line_hash"), LINE_SLOTS)))
    lines = lines.dropDuplicates(["line_hash"]).join(hashes, "line_hash", "left_semi")
    sets = _tokens(lines, rarity).select("line_hash", "tokens").checkpoint()
    return sets.select("*", *_sketch(F.col("tokens")))


def _may_be_alike() -> Column:
    """Length, positional and sketch filter for a posting and the posting of an earlier line with the same token."""
    size, other = F.col("size"), F.col("earlier_size")
    small, large = F.least(size, other), F.greatest(size, other)
    shared = F.least(size - F.col("place"), other - F.col("earlier_place"))
    needed = F.ceil((small + large) * (MIN_SIMILARITY / (1 + MIN_SIMILARITY)) - 1e-9)
    differing = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"earlier_{name}"))) for name in SKETCH), F.lit(0))
    return (small >= large * MIN_SIMILARITY - 1e-9) & (shared >= needed) & (differing <= small + large - 2 * needed)


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(line_hash, match)`` of the lines in ``pairs`` that reach the similarity with an earlier one.

    ``pairs`` has ``line_hash``, ``earlier_hash`` and the earlier line's position; ``match`` is the first such position.
    """
    pair = ["line_hash", "earlier_hash", "earlier_first"]
    # Both lines of a pair are looked up in one join: there are far more sets than pairs, and they are shuffled once.
    members = pairs.distinct().select(*pair, F.explode(F.array("line_hash", "earlier_hash")).alias("member"))
    both = members.join(sets.select(F.col("line_hash").alias("member"), "tokens"), "member").groupBy(*pair).agg(F.collect_list("tokens").alias("both"))
    one, other = F.get("both", F.lit(0)), F.get("both", F.lit(1))
    shared = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - shared
    return (
        both.where(shared >= union * MIN_SIMILARITY - 1e-9)
        .groupBy("line_hash")
        .agg(F.min("earlier_first").alias("match"))
    )


def later_lines(docs: DataFrame) -> DataFrame:
    """``(line_hash, match)`` of the distinct lines that are alike, but not equal, to an earlier line.

    ``match`` is the position of an earlier line it is alike to. No two lines
    outside the result are alike.
    """
    rarity = word_rarity(docs)
    postings = _postings(_tokens(split_lines(docs), rarity))
    # The earliest line with the token; ties cannot occur, as a position holds one line. Most tokens belong to
    # one line alone and go before anything is stored.
    leaders = postings.groupBy("token").agg(
        F.min("first").alias("leader_first"), F.count(F.lit(1)).alias("lines")
    ).where(F.col("lines") > 1)
    shared = postings.join(leaders, "token").checkpoint()
    sets = _whole_sets(shared, docs, rarity)
    shared = shared.join(sets.drop("tokens"), "line_hash").checkpoint()
    columns = ("first", "size", "place", *SKETCH)
    as_earlier = [F.col("line_hash").alias("earlier_hash"), *[F.col(name).alias(f"earlier_{name}") for name in columns]]
    heads = shared.where(F.col("first") == F.col("leader_first")).select("token", *as_earlier)
    followers = shared.where(F.col("first") > F.col("leader_first"))
    pair = ["line_hash", "earlier_hash", "earlier_first"]
    near_leader = _alike(followers.join(heads, "token").where(_may_be_alike()).select(*pair), sets).checkpoint()
    # An earlier line counts even if it is a repeat itself: edits add up from copy to copy.
    blocks = F.ceil(F.col("lines") / BLOCK_LINES).cast("int")
    own_block, every_block = F.pmod("line_hash", blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    rest = followers.join(near_leader, "line_hash", "left_anti").select(
        "token", "line_hash", *columns, own_block.alias("block"), every_block.alias("earlier_block")
    )
    before = followers.select("token", *as_earlier, every_block.alias("block"), own_block.alias("earlier_block"))
    among = rest.join(before, ["token", "block", "earlier_block"]).where((F.col("earlier_first") < F.col("first")) & _may_be_alike())
    return near_leader.union(_alike(among.select(*pair), sets))


def _place(position: Column) -> tuple[Column, Column]:
    """``doc_id`` and ``line_no`` of a position."""
    step = F.lit(1 << 32).cast("decimal(10,0)")
    return F.floor(position / step).cast("long").alias("doc_id"), F.pmod(position, step).cast("int").alias("line_no")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, removed_lines, matches)`` for documents with lines that repeat an earlier one.

    ``removed_lines`` has the places of these lines, and ``matches`` for each the
    ``doc_id`` and place of an earlier line that it repeats.

    ``docs`` has ``doc_id`` and ``text``; places count from 0. Lines come in
    order of ``doc_id`` and of their place. Lines without words are never
    repeats. Rows without ``doc_id`` have no order and are left alone, and rows
    that repeat a ``doc_id`` count as one document.
    """
    lines = split_lines(docs).where(_has_words(F.col("line"))).drop("line")
    classes = lines.groupBy("line_hash").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    marked = classes.join(later_lines(docs), "line_hash", "left").where(F.col("match").isNotNull() | (F.col("first") < F.col("last")))
    removed = lines.join(marked, "line_hash").where(F.col("match").isNotNull() | (F.col("position") > F.col("first")))
    doc_id, line_no = _place(F.col("position"))
    found = F.struct(line_no, F.struct(*_place(F.coalesce("match", "first"))).alias("match"))
    return (
        removed.groupBy(doc_id)
        .agg(F.sort_array(F.collect_set(found)).alias("found"))
        .select("doc_id", F.col("found.line_no").alias("removed_lines"), F.col("found.match").alias("matches"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns of ``repeated_lines`` (null: none).

    A document whose lines are all repeats stays, with an empty text. Columns of
    ``docs`` that are named like new ones are replaced.
    """
    repeats = repeated_lines(docs).select(F.struct("*").alias("repeats_of_lines"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(repeats, F.col("row.doc_id") == F.col("repeats_of_lines.doc_id"), "left")
    removed = F.col("repeats_of_lines.removed_lines")
    kept = F.filter(F.split("row.text", "\n"), lambda line, place: ~F.array_contains(removed, place))
    text = F.when(removed.isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    added = ["removed_lines", "matches"]
    own = [text if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() not in added]
    return joined.select(*own, *[F.col("repeats_of_lines").getField(name).alias(name) for name in added])
