"""Expressions over purchase rows: text normalization, validity, calendar.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and push down where the optimizer allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.config import IngestRules, UnitAdjustment

# Rejection reasons, in the order they are tested.
REASONS: tuple[str, ...] = (
    "missing_customer",
    "missing_product",
    "missing_region",
    "bad_date",
    "bad_units",
    "bad_price",
)


def normalized(col: str | Column) -> Column:
    """Trim surrounding spaces and lower-case, so spelling variants agree."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def blank(col: str) -> Column:
    """True when the value is null or empty after trimming spaces."""
    return F.col(col).isNull() | (F.trim(F.col(col)) == "")


def outside(col: str, low, high) -> Column:
    """True when the value is null or outside [low, high]; never null."""
    return F.coalesce(~F.col(col).between(F.lit(low), F.lit(high)), F.lit(True))


def price_bad(rules: IngestRules) -> Column:
    return outside("unit_price", rules.min_price, rules.max_price)


def units_bad(rules: IngestRules) -> Column:
    return outside("units", rules.min_units, rules.max_units)


def date_bad(rules: IngestRules) -> Column:
    return outside("purchase_date", rules.start_date, rules.end_date)


def rule_checks(rules: IngestRules) -> list[tuple[str, Column]]:
    """(reason, broken) pairs in rule order."""
    return [
        ("missing_customer", blank("customer_id")),
        ("missing_product", blank("product")),
        ("missing_region", blank("region")),
        ("bad_date", date_bad(rules)),
        ("bad_units", units_bad(rules)),
        ("bad_price", price_bad(rules)),
    ]


def first_broken_rule(rules: IngestRules) -> Column:
    """Name of the first rule a row breaks, or null for a valid row."""
    expr = None
    for reason, broken in rule_checks(rules):
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def is_invalid(rules: IngestRules) -> Column:
    out = None
    for _, broken in rule_checks(rules):
        out = broken if out is None else (out | broken)
    return out


def day_of_week(date_col: str = "purchase_date") -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(F.col(date_col))


def holiday_flag(adj: UnitAdjustment, date_col: str = "purchase_date") -> Column:
    return F.month(F.col(date_col)).isin(*adj.holiday_months).cast("int")


def month_text(date_col: str = "purchase_date") -> Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def unclipped_units(adj: UnitAdjustment, units_col: str = "units", date_col: str = "purchase_date") -> Column:
    """Raw units with the holiday, weekend and seasonal factors, in doubles.

    The additive uplift comes first, then one seasonal factor; the order of
    the double operations is fixed so results agree bit for bit.
    """
    holiday = holiday_flag(adj, date_col).cast("double")
    weekend = (day_of_week(date_col) > adj.last_weekday).cast("double")
    uplift = F.lit(1.0) + holiday * F.lit(adj.holiday_uplift) + weekend * F.lit(adj.weekend_uplift)
    base = F.col(units_col).cast("double") * uplift
    month = F.month(F.col(date_col))
    return (
        F.when(F.quarter(F.col(date_col)) == 4, base * F.lit(adj.q4_factor))
        .when(month.isin(*adj.summer_months), base * F.lit(adj.summer_factor))
        .otherwise(base)
    )


def clip_round(value: Column, adj: UnitAdjustment) -> Column:
    """Clip to the unit bounds and round half to even; null stays null."""
    clipped = F.greatest(F.lit(adj.min_units), F.least(F.lit(adj.max_units), value))
    return F.when(value.isNull(), F.lit(None)).otherwise(F.rint(clipped)).cast("int")
