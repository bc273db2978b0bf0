"""Search all combinations of movement traits for those with unusually much fraud.

A rule has to hold a minimum share of all fraud, so the search starts from the
few fraudulent movements: a value that is too rare among them is in no rule. The
ledger is then grouped once by the values that are left, which makes it as small
as their combinations are few, and only that summary is looked at rule by rule.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.segments import DEFAULT_BANDS, Band, amount_band
from txrisk.sources.tables import once

MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
TRAITS = ["type", "hour_of_day", *MONEY_COLUMNS]
MIN_SHARE = 0.05


def fraud_rule_mining(tx: DataFrame, bands: tuple[Band, ...] = DEFAULT_BANDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Every rule with a higher fraud rate than the ledger and than each rule that asks for only some of its traits.

    A rule asks for one to seven traits, at most one for each column: the type as
    stored, the hour of the day, and for the amount and each balance 'zero' or
    its band. NULL in a trait's column means that the rule does not ask for it; a
    movement's missing value meets no rule that does. Rules hold at least one
    fraud and ``min_share`` of all. ``lift`` is the rule's fraud rate over the
    ledger's.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    money = [F.when(F.col(name) == 0, "zero").when(F.col(name).isNotNull(), amount_band(bands, name)).alias(name) for name in MONEY_COLUMNS]
    fraud = F.col("isFraud").eqNullSafe(1)
    movements = once(tx, "type", "step", *MONEY_COLUMNS, "isFraud").select(
        "type", F.pmod(F.col("step") - 1, F.lit(24)).cast("int").alias("hour_of_day"), *money, fraud.cast("long").alias("fraud")
    )
    counts = [F.count(F.lit(1)).alias("movements"), F.sum("fraud").alias("frauds")]
    ledger = movements.agg(*counts).first()
    # In decimals, as a share times a count is not exact in binary fractions.
    least = max(1, ceil(Decimal(str(min_share)) * (ledger["frauds"] or 0)))
    frequent = _frequent_values(movements.where("fraud = 1"), least)
    kept = [F.when(F.col(name).isin(frequent[name]), F.col(name)).alias(name) for name in TRAITS]
    summary = movements.select(*kept, "fraud").groupBy(*TRAITS).agg(*counts)
    rules = summary.select(_asked_traits(), "movements", "frauds").groupBy("rule").agg(
        F.sum("movements").alias("movements"), F.sum("frauds").alias("frauds")
    ).where(F.col("frauds") >= least).checkpoint()
    # Whatever holds for a rule's fraud holds for each part of the rule, so all parts are among the rules.
    whole = F.struct(F.col("rule").alias("whole"), F.col("movements").alias("of"), F.col("frauds").alias("found"))
    parts = rules.select(whole.alias("w"), *[F.col("rule").getField(name).alias(name) for name in TRAITS]).select("w.*", _asked_traits())
    no_better = parts.where(F.col("rule") != F.col("whole")).join(rules, "rule").where(~_higher("found", "of", "frauds", "movements"))
    better = rules.join(no_better.select(F.col("whole").alias("rule")).distinct(), "rule", "left_anti")
    total, frauds = F.lit(ledger["movements"]), F.lit(ledger["frauds"] or 0)
    # Without fraud there is no rule, and no rate to compare with.
    lift = F.try_divide(F.col("frauds") / F.col("movements"), F.try_divide(frauds, total))
    above = better.withColumns({"all_movements": total, "all_frauds": frauds}).where(_higher("frauds", "movements", "all_frauds", "all_movements"))
    return above.select("rule.*", "movements", "frauds", lift.alias("lift")).orderBy(F.desc("lift"), F.desc("frauds"), *TRAITS)


def _frequent_values(frauds: DataFrame, least: int) -> dict[str, list]:
    """For each trait the values that ``least`` frauds have, so at most the inverse of the share of them."""
    found = frauds.select(F.posexplode(F.array(*[F.col(name).cast("string") for name in TRAITS])).alias("trait", "value"))
    rows = found.where("value is not null").groupBy("trait", "value").count().where(F.col("count") >= least).collect()
    return {name: [r["value"] for r in rows if r["trait"] == place] for place, name in enumerate(TRAITS)}


def _asked_traits() -> Column:
    """A row for each choice of one or more of the traits that are present, as the struct ``rule``."""
    present = sum((F.when(F.col(name).isNotNull(), 1 << place).otherwise(0) for place, name in enumerate(TRAITS)), F.lit(0))
    choices = F.filter(F.sequence(F.lit(1), F.lit((1 << len(TRAITS)) - 1)), lambda choice: choice.bitwiseAND(present) == choice)
    return F.explode(F.transform(choices, lambda choice: F.struct(*[
        F.when(choice.bitwiseAND(F.lit(1 << place)) != 0, F.col(name)).alias(name) for place, name in enumerate(TRAITS)
    ]))).alias("rule")


def _higher(frauds: str, movements: str, other_frauds: str, other_movements: str) -> Column:
    """Whether the first rate is higher, compared without dividing."""
    whole = "decimal(19,0)"
    return F.col(frauds).cast(whole) * F.col(other_movements).cast(whole) > F.col(other_frauds).cast(whole) * F.col(movements).cast(whole)
