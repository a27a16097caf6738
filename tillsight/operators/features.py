"""Per-customer recency, frequency and monetary (RFM) features.

One (customer, day) table gives every feature, and its size per customer is
bounded by the date range. With whole-day dates the gaps between consecutive
purchases telescope, so their mean is ``customer_lifetime / (frequency - 1)``.
The spread of gaps across all customers comes from the days' squared gaps.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURE_COLUMNS = (
    "customer_id",
    "monetary",
    "frequency",
    "recency",
    "customer_lifetime",
    "avg_purchase_interval",
    "purchase_std_days",
)


def derived_features(grouped: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """From (first_date, last_date, frequency) add recency, lifetime and interval."""
    as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    lifetime = F.datediff(F.col("last_date"), F.col("first_date"))
    return (
        grouped.withColumn("recency", F.datediff(as_of_col, F.col("last_date")))
        .withColumn("customer_lifetime", lifetime)
        .withColumn(
            "avg_purchase_interval",
            F.when(F.col("frequency") > 1, lifetime.cast("double") / (F.col("frequency") - 1).cast("double"))
            .otherwise(F.lit(0.0)),
        )
    )


def purchase_totals(clean: DataFrame) -> DataFrame:
    """Per customer: spend, purchases, first and last date, and the sum of squared gaps between purchase days.

    The purchases are read once and collapse to one row per (customer, day), whose
    number per customer is bounded by the date range. Same-day repeats add zero gaps.
    Together with ``frequency - 1`` (the gap count) and ``customer_lifetime`` (the gap
    sum, by telescoping) the squares give every gap moment.
    """
    days = clean.where("customer_id is not null").groupBy("customer_id", "purchase_date").agg(
        F.sum("total_spend").alias("_spend"), F.count(F.lit(1)).alias("_n")
    )
    prev = F.lag("purchase_date").over(Window.partitionBy("customer_id").orderBy("purchase_date"))
    gap = F.datediff(F.col("purchase_date"), F.col("_prev")).cast("long")
    return (
        days.withColumn("_prev", prev)
        .groupBy("customer_id")
        .agg(
            F.sum("_spend").cast("decimal(38,2)").alias("monetary"),
            F.sum("_n").alias("frequency"),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
            F.coalesce(F.sum(gap * gap), F.lit(0)).cast("long").alias("gap_squares"),
        )
    )


def gap_moments(moments: DataFrame) -> tuple[int, int, int]:
    """Global gap count, sum and sum of squares from a per-customer table."""
    row = moments.agg(
        F.sum(F.col("frequency") - 1).alias("count"),
        F.sum(F.col("customer_lifetime").cast("long")).alias("s1"),
        F.sum("gap_squares").alias("s2"),
    ).first()
    return int(row["count"] or 0), int(row["s1"] or 0), int(row["s2"] or 0)


def sample_std(count: int, s1: int, s2: int) -> float:
    """Sample standard deviation from exact integer moments; 0 below two values."""
    if count < 2:
        return 0.0
    numerator = count * s2 - s1 * s1
    return math.sqrt(max(numerator, 0) / (count * (count - 1)))


def features_with_moments(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer features plus ``gap_squares``, without the global spread."""
    return derived_features(purchase_totals(clean), as_of)


def with_gap_spread(features: DataFrame) -> DataFrame:
    """Add ``purchase_std_days``: sample std of all gaps, same on every row."""
    std = sample_std(*gap_moments(features))
    return features.withColumn("purchase_std_days", F.lit(std))


def customer_features(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """The clustering input table: one row per customer, no null feature."""
    moments = features_with_moments(clean, as_of).persist()
    return with_gap_spread(moments).select(*FEATURE_COLUMNS)
