"""Customer feature jobs: full history, training window, month-end snapshots
and the incremental merge of newly arrived purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.operators import features as feat
from tillsight.plans.ingest import CLEAN_PURCHASES_SQL, enriched_purchases
from tillsight.plans.upserts import feature_state, upsert_features
from tillsight.sources import storage
from tillsight.sources.batches import BatchTables
from tillsight.sources.tables import read_purchases


def clean_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Features of every customer over all clean purchases, as of the as-of date."""
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    return feat.customer_features(clean, settings.dates.as_of)


def customer_feature_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Write and return the clustering input table."""
    tables = storage.store(spark, output_dir)
    tables.write("customer_features", clean_features(spark, data_dir, settings))
    return tables.read("customer_features")


def train_window_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Features from the months before the split only, as of the last training day."""
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    train = clean.where(F.col("transaction_month") < F.lit(settings.dates.split_month))
    return feat.customer_features(train, settings.dates.train_as_of)


def rfm_features_train_window(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return train_window_features(spark, data_dir, settings)


def month_ends(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """First and last month-end snapshot dates covering [start, end]."""
    first = (dt.date(start.year, start.month, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    last = (dt.date(end.year, end.month, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return first, last


def monthly_snapshots(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every customer's cumulative features at each month end after their first purchase.

    Purchases collapse to one row per (customer, month) — at most one per
    month of the date range — and a running window per customer gives the
    cumulative state. Each state row then covers the month ends until the
    customer's next buying month, expanded with a bounded ``sequence``.
    """
    _, last_end = month_ends(settings.rules.start_date, settings.rules.end_date)
    monthly = clean.groupBy("customer_id", F.trunc("purchase_date", "month").alias("month")).agg(
        F.sum("total_spend").alias("_spend"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("purchase_date").alias("_first"),
        F.max("purchase_date").alias("_last"),
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    stop_first = F.add_months(F.trunc(F.lit(last_end), "month"), 0)
    state = (
        monthly.withColumn("monetary", F.sum("_spend").over(running).cast("decimal(38,2)"))
        .withColumn("frequency", F.sum("_rows").over(running))
        .withColumn("first_date", F.min("_first").over(running))
        .withColumn("last_date", F.max("_last").over(running))
        .withColumn(
            "_until",
            F.coalesce(F.add_months(F.lead("month").over(w), -1), stop_first),
        )
    )
    expanded = state.withColumn(
        "snapshot_date",
        F.explode(F.transform(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m))),
    )
    return feat.derived_features(expanded, F.col("snapshot_date")).select(
        "snapshot_date",
        "customer_id",
        "monetary",
        "frequency",
        "recency",
        "customer_lifetime",
        "avg_purchase_interval",
    )


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Write the month-end snapshots partitioned by snapshot date and return them."""
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    tables = storage.store(spark, output_dir)
    tables.write("rfm_monthly_snapshots", monthly_snapshots(clean, settings), partition_by=["snapshot_date"])
    return tables.read("rfm_monthly_snapshots").select(
        F.col("snapshot_date").cast("date"),
        "customer_id",
        "monetary",
        "frequency",
        "recency",
        "customer_lifetime",
        "avg_purchase_interval",
    )


def incremental_feature_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Publish features of the rows that arrived before the cutoff, then merge the rest and publish again.

    The merge computes only the customers again that the new arrivals touch. The merged
    table is committed as a new version once it is complete, so an interrupted merge
    leaves the previous one readable.
    """
    raw = read_purchases(spark, data_dir)
    cutoff = F.lit(settings.dates.merge_cutoff).cast("timestamp_ntz")
    tables = storage.store(spark, output_dir)
    state = BatchTables(storage.TableStore(spark, f"{tables.root}/merge-{storage.new_version()}"))
    for batch_id, arrived in enumerate((F.col("ingested_at") < cutoff, F.col("ingested_at") >= cutoff)):
        upsert_features(state, batch_id, raw.where(arrived), settings)
        tables.write("customer_features", feat.with_gap_spread(feature_state(state)).select(*feat.FEATURE_COLUMNS))
    return tables.read("customer_features")


_CLEAN_CTE = f"clean AS ({CLEAN_PURCHASES_SQL})"

# DuckDB statement of the customer feature table over ``purchases``.
CUSTOMER_FEATURES_SQL = f"""
WITH {_CLEAN_CTE},
per_customer AS (
  SELECT customer_id, CAST(sum(total_spend) AS DECIMAL(38, 2)) AS monetary, CAST(count(*) AS BIGINT) AS frequency,
         CAST(DATE '2024-12-31' - max(purchase_date) AS INTEGER) AS recency,
         CAST(max(purchase_date) - min(purchase_date) AS INTEGER) AS customer_lifetime,
         coalesce(avg(days_since_last_purchase), 0.0) AS avg_purchase_interval
  FROM clean GROUP BY customer_id
)
SELECT *, coalesce((SELECT stddev_samp(days_since_last_purchase) FROM clean), 0.0) AS purchase_std_days
FROM per_customer
"""

# DuckDB statement of the training-window features: gaps are recomputed
# inside the window before their spread is taken.
TRAIN_WINDOW_FEATURES_SQL = f"""
WITH {_CLEAN_CTE},
train AS (SELECT * FROM clean WHERE transaction_month < '2024-07'),
gaps AS (SELECT purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date, txn_id) AS g FROM train),
per_customer AS (
  SELECT customer_id, CAST(sum(total_spend) AS DECIMAL(38, 2)) AS monetary, CAST(count(*) AS BIGINT) AS frequency,
         CAST(DATE '2024-06-30' - max(purchase_date) AS INTEGER) AS recency,
         CAST(max(purchase_date) - min(purchase_date) AS INTEGER) AS customer_lifetime,
         CASE WHEN count(*) > 1 THEN CAST(max(purchase_date) - min(purchase_date) AS DOUBLE) / (count(*) - 1) ELSE 0.0 END
           AS avg_purchase_interval
  FROM train GROUP BY customer_id
)
SELECT *, coalesce((SELECT stddev_samp(g) FROM gaps), 0.0) AS purchase_std_days FROM per_customer
"""

# The merged table must equal the full build, so its statement is the same.
INCREMENTAL_MERGE_SQL = CUSTOMER_FEATURES_SQL
