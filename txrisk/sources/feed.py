"""The raw CSV ledger feed: parse lines into typed movements, set the rest aside.

The feed arrives as text files with a header line and eleven comma-separated
fields per data line. Each line is judged on its own, so parsing is a
projection over the lines with built-in string functions (``split``,
``rlike``, ``try_cast``): no Python per line, no shuffle.

A line is first stripped of one leading byte-order mark (U+FEFF) and of
trailing carriage returns. Lines then empty, or equal to the header, are
skipped. Fields are taken as written: no trimming, quoting or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.measures import MOVEMENT_TYPES
from txrisk.sources.tables import MONEY

# The header line of every feed file, in field order.
FEED_HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
FEED_FIELDS = tuple(FEED_HEADER.split(","))
MONEY_FIELDS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
# A plain decimal: optional minus, digits, at most two fraction digits.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
INTEGER = r"\A[0-9]+\z"

OUTCOME_VALID = "valid"
OUTCOME_HEADER = "header"
OUTCOME_BLANK = "blank"
OUTCOME_REJECTED = "rejected"


def cleaned_line(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r+\\z", "")


def _field(i: int) -> Column:
    return F.get(F.col("fields"), F.lit(i))


def judged_lines(feed: DataFrame) -> DataFrame:
    """Each feed line with ``outcome`` (valid, header, blank, rejected), ``reason`` and typed fields."""
    clean = cleaned_line(F.col("line"))
    base = feed.withColumn("clean", clean).withColumn("fields", F.split(F.col("clean"), ",", -1))
    idx = {name: i for i, name in enumerate(FEED_FIELDS)}
    step = _field(idx["step"])
    step_ok = step.rlike(INTEGER) & (step.try_cast("int") >= 1)
    type_ok = _field(idx["type"]).isin(list(MOVEMENT_TYPES))
    money_ok = F.lit(True)
    for name in MONEY_FIELDS:
        v = _field(idx[name])
        money_ok = money_ok & v.rlike(PLAIN_DECIMAL) & v.try_cast(MONEY).isNotNull()
    names_ok = (F.length(_field(idx["nameOrig"])) > 0) & (F.length(_field(idx["nameDest"])) > 0)
    labels_ok = _field(idx["isFraud"]).isin("0", "1") & _field(idx["isFlaggedFraud"]).isin("0", "1")

    def fails(check: Column) -> Column:
        # A check without an answer, such as a step too large for an integer, is not passed.
        return ~F.coalesce(check, F.lit(False))

    reason = (
        F.when(F.size("fields") != len(FEED_FIELDS), F.lit("field_count"))
        .when(fails(step_ok), F.lit("bad_step"))
        .when(fails(type_ok), F.lit("bad_type"))
        .when(fails(money_ok), F.lit("bad_number"))
        .when(fails(names_ok), F.lit("bad_name"))
        .when(fails(labels_ok), F.lit("bad_label"))
    )
    outcome = (
        F.when(F.col("clean") == "", F.lit(OUTCOME_BLANK))
        .when(F.col("clean") == FEED_HEADER, F.lit(OUTCOME_HEADER))
        .when(F.col("reason").isNull(), F.lit(OUTCOME_VALID))
        .otherwise(F.lit(OUTCOME_REJECTED))
    )
    judged = base.withColumn("reason", reason).withColumn("outcome", outcome)
    judged = judged.withColumn(
        "reason", F.when(F.col("outcome") == OUTCOME_REJECTED, F.col("reason"))
    )
    typed = {
        "step": _field(idx["step"]).try_cast("int"),
        "type": _field(idx["type"]),
        "nameOrig": _field(idx["nameOrig"]),
        "nameDest": _field(idx["nameDest"]),
        "isFraud": _field(idx["isFraud"]).try_cast("tinyint"),
        "isFlaggedFraud": _field(idx["isFlaggedFraud"]).try_cast("tinyint"),
    }
    for name in MONEY_FIELDS:
        typed[name] = _field(idx[name]).try_cast(MONEY)
    return judged.withColumns(typed)


TYPED_COLUMNS = (
    "line_id", "file_name", "line_no", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
    "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
)


def parsed_movements(judged: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines."""
    return judged.where(F.col("outcome") == OUTCOME_VALID).select(*TYPED_COLUMNS)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Rejected lines with the original text and the first failing check."""
    return judged.where(F.col("outcome") == OUTCOME_REJECTED).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def load_ledger_feed(feed: DataFrame) -> DataFrame:
    return parsed_movements(judged_lines(feed)).orderBy("line_id")


def feed_rejects(feed: DataFrame) -> DataFrame:
    return rejected_lines(judged_lines(feed))


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per file: lines by outcome, whether it starts with a byte-order mark, first arrival."""
    judged = judged_lines(feed)
    outcome = F.col("outcome")
    agg = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == OUTCOME_HEADER).alias("header_lines"),
        F.count_if(outcome == OUTCOME_BLANK).alias("blank_lines"),
        F.count_if(outcome == OUTCOME_VALID).alias("valid_lines"),
        F.count_if(outcome == OUTCOME_REJECTED).alias("rejected_lines"),
        F.coalesce(
            F.bool_or((F.col("line_no") == 1) & F.col("line").startswith("\ufeff")), F.lit(False)
        ).alias("has_bom"),
        F.min("file_loaded_at").alias("first_loaded_at"),
    )
    return agg.orderBy("file_name")
