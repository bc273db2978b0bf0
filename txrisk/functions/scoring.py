"""Rule signals, risk score, tier and review action as column expressions.

A :class:`Scorecard` holds named rules with points, tier cut-offs and action
labels. The default card is the case study's model: five signals adding up to
a score from 0 to 8, four tiers and three review actions. Every expression is
a plain projection, so scoring a table needs no shuffle and stays inside
whole-stage code generation.

A signal yields its points when its condition is true and 0 when it is false
or unknown through NULLs. The score never reads the labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.measures import RISKY_TYPES

# Review-action labels of the default card; the dash is U+2014 and the
# padding spaces are part of the labels.
ACTION_CRITICAL = "CRITICAL — Review immediately"
ACTION_HIGH = "HIGH     — Review within 1 hour"
ACTION_MEDIUM = "MEDIUM   — Review today"


@dataclass(frozen=True)
class Rule:
    """One scoring signal: a named condition worth ``points``.

    ``name`` selects the condition: ``risky_type`` (type exactly in
    ``types``), ``high_value`` (amount above ``threshold``), ``sender_drained``
    (sender opens above zero and closes at zero), ``dest_unchanged`` (amount
    positive, receiver balances both zero) or ``large_relative`` (sender opens
    above zero and sends more than ``threshold`` times it). A rule whose
    threshold or types are missing never fires.
    """

    name: str
    points: int
    threshold: Decimal | None = None
    types: tuple[str, ...] | None = None
    column: str | None = None

    @property
    def output(self) -> str:
        return self.column or SIGNAL_COLUMNS.get(self.name, f"signal_{self.name}")


@dataclass(frozen=True)
class Tier:
    name: str
    min_score: int
    action: str | None


@dataclass(frozen=True)
class Scorecard:
    rules: tuple[Rule, ...]
    tiers: tuple[Tier, ...]
    # Action for scores below every tier that carries an action of its own.
    fallback_action: str | None = None
    tier_actions: bool = field(default=False)

    @property
    def max_score(self) -> int:
        return sum(max(r.points, 0) for r in self.rules)


SIGNAL_COLUMNS = {
    "risky_type": "signal_type",
    "high_value": "signal_high_value",
    "sender_drained": "signal_drained",
    "dest_unchanged": "signal_dest_unchanged",
    "large_relative": "signal_large_relative",
}

DEFAULT_CARD = Scorecard(
    rules=(
        Rule("risky_type", 2, types=RISKY_TYPES),
        Rule("high_value", 2, threshold=Decimal("200000")),
        Rule("sender_drained", 2),
        Rule("dest_unchanged", 1),
        Rule("large_relative", 1, threshold=Decimal("0.8")),
    ),
    tiers=(
        Tier("Critical", 6, ACTION_CRITICAL),
        Tier("High", 4, ACTION_HIGH),
        Tier("Medium", 2, ACTION_MEDIUM),
        Tier("Low", 0, None),
    ),
    fallback_action=ACTION_MEDIUM,
)


def rule_condition(rule: Rule) -> Column:
    """The boolean condition of a rule; NULL when its inputs are unknown."""
    amount = F.col("amount")
    if rule.name == "risky_type":
        return F.col("type").isin(list(rule.types or ()))
    if rule.name == "high_value":
        return amount > F.lit(rule.threshold)
    if rule.name == "sender_drained":
        return (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)
    if rule.name == "dest_unchanged":
        return (F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0) & (amount > 0)
    if rule.name == "large_relative":
        # Multiply instead of dividing: exact in decimals and no zero divisor.
        return (F.col("oldbalanceOrg") > 0) & (amount > F.col("oldbalanceOrg") * F.lit(rule.threshold))
    raise ValueError(f"unknown rule {rule.name!r}")


def signal(rule: Rule) -> Column:
    return F.when(rule_condition(rule), F.lit(rule.points)).otherwise(F.lit(0))


def signal_columns(card: Scorecard = DEFAULT_CARD) -> dict[str, Column]:
    return {rule.output: signal(rule) for rule in card.rules}


def risk_score(card: Scorecard = DEFAULT_CARD) -> Column:
    total = F.lit(0)
    for rule in card.rules:
        total = total + signal(rule)
    return total.cast("int")


def _ordered_tiers(card: Scorecard) -> list[Tier]:
    return sorted(card.tiers, key=lambda t: t.min_score, reverse=True)


def risk_tier(score: Column, card: Scorecard = DEFAULT_CARD) -> Column:
    """The tier with the greatest ``min_score`` not above the score."""
    expr: Column | None = None
    for tier in _ordered_tiers(card):
        cond = score >= F.lit(tier.min_score)
        expr = F.when(cond, F.lit(tier.name)) if expr is None else expr.when(cond, F.lit(tier.name))
    return expr if expr is not None else F.lit(None).cast("string")


def tier_rank(tier: Column, card: Scorecard = DEFAULT_CARD) -> Column:
    """Position of a tier from the highest (1) down."""
    expr: Column | None = None
    for rank, t in enumerate(_ordered_tiers(card), start=1):
        cond = tier == F.lit(t.name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr if expr is not None else F.lit(None).cast("int")


def recommended_action(score: Column, card: Scorecard = DEFAULT_CARD) -> Column:
    """Review action of the score's tier.

    With ``tier_actions`` the action is exactly the tier's (NULL where the
    tier has none). Otherwise tiers without an action fall back to
    ``fallback_action``, which reproduces the case study's three labels.
    """
    expr: Column | None = None
    for tier in _ordered_tiers(card):
        if tier.action is None and not card.tier_actions:
            continue
        cond = score >= F.lit(tier.min_score)
        value = F.lit(tier.action).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = F.lit(card.fallback_action).cast("string")
    if expr is None:
        return fallback
    return expr.otherwise(fallback) if not card.tier_actions else expr


def scorecard_from_tables(rules: DataFrame, tiers: DataFrame) -> Scorecard:
    """Build a card from the ``risk_rules`` and ``risk_tiers`` settings tables.

    Settings are a handful of rows that people write, read once on the driver and compiled into column expressions, so scoring stays a
    shuffle-free projection however large the ledger is. Only enabled rules
    count. Tier actions are taken exactly as stored.
    """
    rule_rows = rules.where(F.col("enabled")).collect()
    tier_rows = tiers.collect()
    card_rules = tuple(
        Rule(
            name=r["rule_name"],
            points=int(r["points"]),
            threshold=r["threshold"],
            types=tuple(r["types"]) if r["types"] is not None else None,
        )
        for r in sorted(rule_rows, key=lambda r: r["rule_id"])
    )
    card_tiers = tuple(
        Tier(t["tier"], int(t["min_score"]), t["action"])
        for t in sorted(tier_rows, key=lambda t: (t["tier_rank"] is None, t["tier_rank"]))
    )
    return Scorecard(rules=card_rules, tiers=card_tiers, fallback_action=None, tier_actions=True)
