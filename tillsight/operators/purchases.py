"""Purchase feed operators: keep the latest version, validate, enrich.

``latest_versions`` resolves re-deliveries with a per-sale top-1. Rows are
dealt out by sale before they are sorted, so the memory of a sort is bounded
by the size of a shuffle partition and not by that of an input file. Only
sales with very many deliveries are limited before the shuffle, so that one
delivered millions of times still ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import IngestRules, UnitAdjustment
from tillsight.functions import purchase as P

RAW_COLUMNS = (
    "txn_id",
    "customer_id",
    "purchase_date",
    "product",
    "region",
    "units",
    "unit_price",
    "ingested_at",
    "batch_file",
)

MANY_DELIVERIES = 10_000
DELIVERY_SLOTS = 1 << 20  # sales are counted in so many slots, whatever their number

CLEAN_COLUMNS = (
    "txn_id",
    "customer_id",
    "purchase_date",
    "product",
    "region",
    "units",
    "unit_price",
    "day_of_week",
    "is_holiday",
    "transaction_month",
    "total_spend",
    "purchase_number",
    "days_since_last_purchase",
)


def latest_versions(raw: DataFrame, many: int = MANY_DELIVERIES) -> DataFrame:
    """One row per ``txn_id``: latest ``ingested_at``, then greatest ``batch_file``.

    Remaining ties are broken by the greatest content (nulls lowest), so the
    choice is repeatable whatever the partitioning. For sales in slots with more
    than ``many`` deliveries the ``row_number() = 1`` filter plans a map-side group
    limit before the shuffle, so each task ships at most one version of them.
    """
    order = ["ingested_at", "batch_file"] + [c for c in RAW_COLUMNS if c not in ("txn_id", "ingested_at", "batch_file")]
    w = Window.partitionBy("txn_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    slotted = raw.withColumn("_slot", F.pmod(F.xxhash64("txn_id"), F.lit(DELIVERY_SLOTS)))
    often = F.broadcast(slotted.groupBy("_slot").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > many).select("_slot"))
    few = slotted.join(often, "_slot", "left_anti").select(*RAW_COLUMNS).repartition("txn_id")
    latest = [
        rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*RAW_COLUMNS)
        for rows in (few, slotted.join(often, "_slot", "left_semi"))
    ]
    return latest[0].union(latest[1])


def with_reason(versions: DataFrame, rules: IngestRules) -> DataFrame:
    """Add ``reason``: the first validity rule the row breaks, null if none."""
    return versions.withColumn("reason", P.first_broken_rule(rules))


def rejected(versions: DataFrame, rules: IngestRules) -> DataFrame:
    """Rows that break a rule, raw values unchanged, with the reason."""
    return with_reason(versions, rules).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def accepted(versions: DataFrame, rules: IngestRules) -> DataFrame:
    """Valid rows with product and region normalized."""
    return (
        versions.where(~P.is_invalid(rules))
        .withColumn("product", P.normalized("product"))
        .withColumn("region", P.normalized("region"))
    )


def enrich(valid: DataFrame, adj: UnitAdjustment) -> DataFrame:
    """Calendar columns, adjusted units and exact line spend.

    Keeps the raw units as ``raw_units`` and the unclipped adjustment as
    ``unclipped_units`` for the uplift report.
    """
    return (
        valid.withColumn("raw_units", F.col("units"))
        .withColumn("unclipped_units", P.unclipped_units(adj))
        .withColumn("day_of_week", P.day_of_week())
        .withColumn("is_holiday", P.holiday_flag(adj))
        .withColumn("transaction_month", P.month_text())
        .withColumn("units", P.clip_round(F.col("unclipped_units"), adj))
        .withColumn("total_spend", (F.col("units") * F.col("unit_price")).cast("decimal(38,2)"))
    )
