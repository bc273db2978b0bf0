"""Segment labels for movements: amount band, block of hours, confusion cell.

Bands and periods come from small settings tables (``amount_bands``,
``hour_periods``) or from the defaults below. Either way they are compiled into
a ``CASE WHEN`` chain, so labelling a table is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Band:
    band_no: int
    label: str
    lower_amount: Decimal | None
    upper_amount: Decimal | None


@dataclass(frozen=True)
class Period:
    period_no: int
    label: str
    first_step: int | None
    last_step: int | None


# Default amount bands: six bands cut at 10K, 50K, 100K, 500K and 1M; an edge
# belongs to the band above it.
DEFAULT_BANDS = (
    Band(1, "1. Under 10K", None, Decimal("10000")),
    Band(2, "2. 10K to 50K", Decimal("10000"), Decimal("50000")),
    Band(3, "3. 50K to 100K", Decimal("50000"), Decimal("100000")),
    Band(4, "4. 100K to 500K", Decimal("100000"), Decimal("500000")),
    Band(5, "5. 500K to 1M", Decimal("500000"), Decimal("1000000")),
    Band(6, "6. Above 1M", Decimal("1000000"), None),
)

# Default blocks of hours: steps 1-2, 3-4, 5-6, and a catch-all for the rest.
DEFAULT_PERIODS = (
    Period(1, "Hours 1 to 2", 1, 2),
    Period(2, "Hours 3 to 4", 3, 4),
    Period(3, "Hours 5 to 6", 5, 6),
    Period(4, "Hours 7 to 8", None, None),
)

# Names of the confusion-matrix cells of (confirmed label, detector flag); the
# dash is U+2014 and the double spaces are part of the labels.
OUTCOME_TP = "True Positive  — Caught correctly"
OUTCOME_FN = "False Negative — Fraud MISSED by system"
OUTCOME_FP = "False Positive — Wrongly flagged"
OUTCOME_TN = "True Negative  — Correctly ignored"


def bands_from_table(df: DataFrame) -> tuple[Band, ...]:
    rows = df.collect()
    return tuple(
        Band(r["band_no"], r["label"], r["lower_amount"], r["upper_amount"])
        for r in sorted(rows, key=lambda r: r["band_no"])
    )


def periods_from_table(df: DataFrame) -> tuple[Period, ...]:
    rows = df.collect()
    return tuple(
        Period(r["period_no"], r["label"], r["first_step"], r["last_step"])
        for r in sorted(rows, key=lambda r: r["period_no"])
    )


def _band_case(bands: tuple[Band, ...], pick, amount: str = "amount") -> Column:
    ordered = sorted(bands, key=lambda b: b.band_no)
    last = ordered[-1]
    expr: Column | None = None
    for band in ordered[:-1]:
        if band.upper_amount is None:
            continue
        cond = F.col(amount) < F.lit(band.upper_amount)
        expr = F.when(cond, pick(band)) if expr is None else expr.when(cond, pick(band))
    return pick(last) if expr is None else expr.otherwise(pick(last))


def amount_band(bands: tuple[Band, ...] = DEFAULT_BANDS, amount: str = "amount") -> Column:
    """Label of the first band whose upper edge is above the column ``amount``, else the last band.

    An edge belongs to the band above it, negatives fall in the first band and
    NULL amounts in the last.
    """
    return _band_case(bands, lambda b: F.lit(b.label), amount)


def amount_band_no(bands: tuple[Band, ...] = DEFAULT_BANDS) -> Column:
    return _band_case(bands, lambda b: F.lit(b.band_no))


def _period_case(periods: tuple[Period, ...], pick) -> Column:
    ordered = sorted(periods, key=lambda p: p.period_no)
    catch_all = [p for p in ordered if p.first_step is None and p.last_step is None]
    fallback = pick(catch_all[0]) if catch_all else None
    expr: Column | None = None
    for p in ordered:
        if p.first_step is None or p.last_step is None:
            continue
        cond = F.col("step").between(p.first_step, p.last_step)
        expr = F.when(cond, pick(p)) if expr is None else expr.when(cond, pick(p))
    if expr is None:
        return fallback if fallback is not None else F.lit(None)
    return expr.otherwise(fallback) if fallback is not None else expr


def time_period(periods: tuple[Period, ...] = DEFAULT_PERIODS) -> Column:
    """Label of the first period whose step range (ends included) holds the step.

    Any other step, 0 and NULL included, goes to the catch-all period (the one
    with no ends).
    """
    return _period_case(periods, lambda p: F.lit(p.label))


def time_period_no(periods: tuple[Period, ...] = DEFAULT_PERIODS) -> Column:
    return _period_case(periods, lambda p: F.lit(p.period_no))


def outcome_label(truth: str = "isFraud", flag: str = "isFlaggedFraud") -> Column:
    """Name of the confusion cell; NULL unless both inputs are 0 or 1."""
    t, f = F.col(truth), F.col(flag)
    return (
        F.when((t == 1) & (f == 1), F.lit(OUTCOME_TP))
        .when((t == 1) & (f == 0), F.lit(OUTCOME_FN))
        .when((t == 0) & (f == 1), F.lit(OUTCOME_FP))
        .when((t == 0) & (f == 0), F.lit(OUTCOME_TN))
    )
