"""Judge URLs by nested allow and block rules with a sort-merge range join.

Hosts are written from the top-level domain down, each label followed by a
slash, which no host can hold: ``www.example.com`` becomes ``com/example/www/``. A host and all its
subdomains then share a prefix, and a prefix is an interval of sorted keys. In a
sweep over the sorted keys a rule's interval opens and closes; the rules open at
a key are a stack, because intervals of prefixes nest or do not meet. Among the
rules on a URL's stack, the longest whose path begins the URL's path wins.

Everything is built from DataFrame functions. The URLs are dealt into slices by
their id, whatever their host, and each slice is swept against all rules, so a
host with a large share of the pages slows no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with a slash behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: where the set of open rules changes, and the rules open from there on.

    A rule opens at its host's key and closes behind the last key with that
    prefix. A boundary's stack is found by looking up each of the prefixes of
    its key, as only their rules can be open there.
    """
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.concat("host", "path").alias("rule"),
        "path",
        "verdict",
    )
    hosts = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(host_key(F.col("host")).alias("open_key"))
        .agg(F.collect_set(rule).alias("rules"))
    )
    # '0' is the character after '/': no key with the prefix sorts behind it.
    closing = F.concat(F.expr("left(open_key, length(open_key) - 1)"), F.lit("0"))
    edges = hosts.select(
        F.explode(F.array(F.struct(F.col("open_key").alias("key"), F.lit(True).alias("opens")),
                          F.struct(closing.alias("key"), F.lit(False).alias("opens")))).alias("edge"),
        "open_key",
    )
    # What is open at a host's opening edge: its own rules and those of every shorter prefix.
    # Behind its closing edge its own rules are gone and the others go on.
    labels = F.split("open_key", "/")
    depth = F.size(labels) - 1
    prefixes = F.transform(
        F.sequence(F.lit(0), depth), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "/"), F.lit("/"))
    )
    reaching = edges.select(
        F.col("edge.key").alias("key"), F.col("edge.opens").alias("opens"), "open_key", F.explode(prefixes).alias("prefix")
    ).where(F.col("opens") | (F.col("prefix") != F.col("open_key")))
    return (
        reaching.join(hosts.select(F.col("open_key").alias("prefix"), "rules"), "prefix", "left")
        .groupBy("key")
        .agg(F.flatten(F.collect_set(F.coalesce("rules", F.expr("array()")))).alias("stack"))
    )


def judge_urls(urls: DataFrame, rules: DataFrame, slices: int, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``urls`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and
    all subdomains where the URL's path begins with the rule's, and the longest
    rule, counted over host and path, wins (of equally long ones the last in
    order of its text). Without a fitting rule ``rule`` is null and the verdict
    is ``default``. A null URL or one without ``://`` has an empty host and path.
    Each of the ``slices`` holds all rules, sorted, next to its share of URLs.
    """
    keyed = urls.select(
        F.col("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).select(
        F.pmod(F.xxhash64("page_id", "path"), F.lit(slices)).cast("int").alias("slice"),
        host_key(F.col("host")).alias("key"),
        F.lit(1).alias("kind"),
        "page_id",
        "host",
        "path",
    )
    boundaries = rule_boundaries(rules)
    stack_type = boundaries.schema["stack"].dataType
    edges = boundaries.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", F.lit(0).alias("kind"), "stack"
    )
    events = keyed.withColumn("stack", F.lit(None).cast(stack_type)).unionByName(edges, allowMissingColumns=True)
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where(F.col("kind") == 1)
    fitting = F.filter("stack", lambda rule: F.startswith(F.col("path"), rule["path"]))
    best = F.array_max(fitting)
    return swept.select(
        "page_id", "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(default)).alias("verdict")
    )
