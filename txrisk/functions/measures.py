"""Exact measures: counts, fraud sums, percentages and means rounded to cents.

Rates and means are rounded half away from zero to two decimals from their
exact value. Doing the division in floating point first gets some cases wrong
(23 of 160 is 14.375%, which a double holds as 14.3749...), and Spark's decimal
``avg`` rounds to six places before the final rounding. So a percentage is
computed as an integer quotient of hundredths and a mean as an integer
quotient of cents; only the final value is converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.sources.tables import TOTAL

RISKY_TYPES = ("TRANSFER", "CASH_OUT")
MOVEMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``round(100 * numerator / denominator, 2)`` half away from zero, as a double.

    NULL when the denominator is 0 or NULL, or the numerator is NULL.
    """
    n = _col(numerator).cast("long")
    d = F.nullif(_col(denominator).cast("long"), F.lit(0))
    hundredths = _div(F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return signed.cast("double") / F.lit(100.0)


def round_money(value: str | Column) -> Column:
    """Round a decimal to cents, half away from zero, as DECIMAL(38,2)."""
    return F.round(_col(value), 2).cast(TOTAL)


def mean_money(total: str | Column, count: str | Column) -> Column:
    """Exact mean of a money sum over a count, rounded to cents half away from zero.

    ``total`` is the decimal sum of the non-NULL values and ``count`` their
    number; NULL when the count is 0.
    """
    s = _col(total).cast(TOTAL)
    c = F.nullif(_col(count).cast("long"), F.lit(0))
    cents = _div(F.abs(s) * 200 + c, c * 2)
    signed = F.when(s < 0, -cents).otherwise(cents)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast(TOTAL)


def is_fraud(col: str = "isFraud") -> Column:
    return F.col(col) == 1


def fraud_measures(
    rows: str = "total_transactions",
    cases: str = "fraud_cases",
    rate: str = "fraud_rate_pct",
    value: str = "fraud_value",
    label: str = "isFraud",
) -> list[Column]:
    """Aggregates for a fraud summary of a group of movements.

    Returns the raw aggregates (count, label sum, fraud-value sum); apply
    :func:`finish_fraud_measures` after the aggregation for the rate and the
    rounded value.
    """
    return [
        F.count(F.lit(1)).alias(rows),
        F.sum(F.col(label)).alias(cases),
        F.sum(F.when(F.col(label) == 1, F.col("amount")).otherwise(F.lit(0))).alias(value),
    ]


def finish_fraud_measures(
    rows: str = "total_transactions",
    cases: str = "fraud_cases",
    rate: str = "fraud_rate_pct",
    value: str = "fraud_value",
) -> dict[str, Column]:
    return {
        rate: pct(cases, rows),
        value: round_money(F.coalesce(F.col(value), F.lit(0))),
    }
