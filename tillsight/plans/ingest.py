"""Ingest jobs: clean purchase table, quarantine, quality gate, feed audits.

Every job reads the raw feed with its declared schema. The clean table is
the basis of all later jobs: one row per sale (latest delivery wins), only
valid rows, product and region normalized, calendar columns, adjusted
units, exact spend, and the customer's purchase sequence.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import DEFAULT, Settings
from tillsight.functions import purchase as P
from tillsight.operators import purchases as ops
from tillsight.operators.sequence import purchase_sequence
from tillsight.sources import storage
from tillsight.sources.tables import read_purchases

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_holiday", T.IntegerType()),
        T.StructField("total_spend", T.DecimalType(38, 2)),
        T.StructField("purchase_number", T.IntegerType()),
        T.StructField("days_since_last_purchase", T.IntegerType()),
        T.StructField("transaction_month", T.StringType()),
    ]
)


def enriched_purchases(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid latest versions, normalized and enriched, without the sequence."""
    versions = ops.latest_versions(raw)
    return ops.enrich(ops.accepted(versions, settings.rules), settings.adjustment)


def clean_purchases(raw: DataFrame, settings: Settings = DEFAULT, keep_raw_units: bool = False) -> DataFrame:
    """The clean purchase table as a lazy DataFrame.

    The enriched rows are persisted because numbering first measures the
    (customer, day) groups and then numbers the rows.
    """
    rows = enriched_purchases(raw, settings).persist(StorageLevel.MEMORY_AND_DISK)
    numbered = purchase_sequence(rows, settings.sequence)
    extra = ["raw_units", "unclipped_units"] if keep_raw_units else []
    return numbered.select(*ops.CLEAN_COLUMNS, *extra)


def load_clean(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, keep_raw_units: bool = False) -> DataFrame:
    return clean_purchases(read_purchases(spark, data_dir), settings, keep_raw_units)


def quarantine_rows(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest versions that break a validity rule, with the first rule broken."""
    return ops.rejected(ops.latest_versions(raw), settings.rules)


def purchase_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Write the clean purchase table (partitioned by month) and the quarantine.

    Returns the committed clean table as read back from storage.
    """
    versions = ops.latest_versions(read_purchases(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    tables = storage.store(spark, output_dir)
    tables.write("purchase_quarantine", ops.rejected(versions, settings.rules))
    rows = ops.enrich(ops.accepted(versions, settings.rules), settings.adjustment)
    clean = purchase_sequence(rows, settings.sequence).select(*ops.CLEAN_COLUMNS)
    tables.write("clean_purchases", clean, partition_by=["transaction_month"])
    versions.unpersist()
    return tables.read("clean_purchases", schema=CLEAN_SCHEMA).select(*ops.CLEAN_COLUMNS)


def purchase_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Write and return the rejected rows, each with its first broken rule."""
    tables = storage.store(spark, output_dir)
    tables.write("purchase_quarantine", quarantine_rows(read_purchases(spark, data_dir), settings))
    return tables.read("purchase_quarantine")


def temporal_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Label each clean sale 'train' (month before the cutoff) or 'test'.

    Writes the two splits as separate tables; the split is computed on the
    enriched rows, so no sequence numbering is needed.
    """
    cutoff = settings.dates.split_month
    rows = enriched_purchases(read_purchases(spark, data_dir), settings).select(
        "txn_id",
        "transaction_month",
        F.when(F.col("transaction_month") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
    tables = storage.store(spark, output_dir)
    tables.write("purchases_train", rows.where(F.col("split") == "train"))
    tables.write("purchases_test", rows.where(F.col("split") == "test"))
    return tables.read("purchases_train").unionByName(tables.read("purchases_test"))


class QualityGateError(RuntimeError):
    """Raised when the raw feed breaks a quality rule."""


def quality_report(raw: DataFrame, settings: Settings = DEFAULT, row_columns: list[str] | None = None) -> DataFrame:
    """Violations per rule over the raw feed, in one pass.

    Grouping by the whole row gives the duplicate count, and the partial
    aggregate also carries each rule's violation count, weighted by the
    number of copies of the row.
    """
    rules = settings.rules
    flags = {
        "price_range": P.price_bad(rules),
        "units_range": P.units_bad(rules),
        "date_range": P.date_bad(rules),
    }
    grouped = raw.groupBy(*(row_columns or ops.RAW_COLUMNS)).agg(F.count(F.lit(1)).alias("_copies"))
    totals = grouped.agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        *[F.sum(F.when(flag, F.col("_copies")).otherwise(0)).alias(name) for name, flag in flags.items()],
    )
    order = ["duplicate_rows", "price_range", "units_range", "date_range"]
    stacked = ", ".join(f"{i + 1}, '{name}', `{name}`" for i, name in enumerate(order))
    return totals.selectExpr(f"stack({len(order)}, {stacked}) as (rule_order, rule, violations)").select(
        F.col("rule_order").cast("int"),
        "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )


def enforce_quality_gate(report_rows: list) -> None:
    """Raise naming the first failed rule in rule order."""
    for row in sorted(report_rows, key=lambda r: r["rule_order"]):
        if not row["passed"]:
            raise QualityGateError(f"quality rule {row['rule']} failed with {row['violations']} violations")


def purchase_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT,
    enforce: bool = True,
) -> DataFrame:
    """Write the quality report, then raise if a rule failed; without ``enforce`` return the report."""
    tables = storage.store(spark, output_dir)
    tables.write("quality_report", quality_report(read_purchases(spark, data_dir), settings).coalesce(1))
    report = tables.read("quality_report")
    if enforce:
        enforce_quality_gate(report.collect())
    return report


def purchase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the quality gate, which lets the run go on."""
    return purchase_quality_gate(spark, data_dir, enforce=False)


def feed_file_quality(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each feed file's raw rows that break an ingest validity rule."""
    raw = read_purchases(spark, data_dir)
    return (
        raw.groupBy("batch_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(P.is_invalid(settings.rules)).alias("invalid_rows"),
        )
        .withColumn("invalid_share", F.col("invalid_rows").cast("double") / F.col("rows").cast("double"))
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales delivered more than once and how many distinct versions they carry.

    Deliveries, distinct contents and distinct files are three partially
    aggregated counts per sale, joined at one row per sale, so a sale
    delivered millions of times never gathers its copies in one task.
    """
    raw = read_purchases(spark, data_dir)
    content = ["customer_id", "purchase_date", "product", "region", "units", "unit_price"]
    deliveries = (
        raw.groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") > 1)
    )
    versions = raw.groupBy("txn_id", *content).agg(F.count(F.lit(1)).alias("_n")).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    files = raw.groupBy("txn_id", "batch_file").agg(F.count(F.lit(1)).alias("_n")).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("files")
    )
    return deliveries.join(versions, "txn_id").join(files, "txn_id").select(
        "txn_id", "deliveries", "versions", "first_ingested_at", "last_ingested_at", "files"
    )


def late_arrival_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, late_after_days: int = 2) -> DataFrame:
    """Delay from sale day to arrival per purchase month, with the exact p99.

    Delays are whole days, so the exact percentile comes from a histogram
    of (month, delay) counts, which stays small however many rows arrive.
    """
    versions = ops.latest_versions(read_purchases(spark, data_dir))
    clean = ops.enrich(ops.accepted(versions, settings.rules), settings.adjustment)
    delays = clean.select(
        "transaction_month",
        F.datediff(F.to_date(F.col("ingested_at")), F.col("purchase_date")).alias("delay_days"),
    )
    hist = delays.groupBy("transaction_month", "delay_days").agg(F.count(F.lit(1)).alias("n"))
    by_month = Window.partitionBy("transaction_month")
    running = by_month.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("total", F.sum("n").over(by_month)).withColumn("cum", F.sum("n").over(running))
    return hist.groupBy("transaction_month").agg(
        F.first("total").alias("rows"),
        F.sum(F.when(F.col("delay_days") > late_after_days, F.col("n")).otherwise(0)).cast("long").alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 99, F.col("delay_days"))).cast("int").alias("p99_delay_days"),
    ).select("transaction_month", F.col("rows").cast("long"), "late_rows", "max_delay_days", "p99_delay_days")


def uplift_impact_by_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Raw against adjusted units per month, and rows the clip changed."""
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    adj = settings.adjustment
    clipped = (F.col("unclipped_units") < adj.min_units) | (F.col("unclipped_units") > adj.max_units)
    return (
        clean.groupBy("transaction_month")
        .agg(
            F.sum(F.col("raw_units").cast("long")).alias("raw_units"),
            F.sum(F.col("units").cast("long")).alias("adjusted_units"),
            F.count_if(clipped).alias("clipped_rows"),
        )
        .select(
            "transaction_month",
            "raw_units",
            "adjusted_units",
            (F.col("adjusted_units").cast("double") / F.col("raw_units").cast("double")).alias("ratio"),
            "clipped_rows",
        )
    )


# DuckDB statement of the clean purchase table over the raw ``purchases``
# view, used by the tests as an independent statement of the same rules.
CLEAN_PURCHASES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, batch_file DESC, customer_id DESC NULLS LAST,
           purchase_date DESC NULLS LAST, product DESC NULLS LAST, region DESC NULLS LAST, units DESC NULLS LAST,
           unit_price DESC NULLS LAST) AS _rn
  FROM purchases
), valid AS (
  SELECT txn_id, customer_id, purchase_date, lower(trim(product)) AS product,
         lower(trim(region)) AS region, units AS raw_units, unit_price, ingested_at
  FROM ranked
  WHERE _rn = 1
    AND customer_id IS NOT NULL AND trim(customer_id) <> ''
    AND product IS NOT NULL AND trim(product) <> ''
    AND region IS NOT NULL AND trim(region) <> ''
    AND purchase_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    AND units BETWEEN 1 AND 50
    AND unit_price BETWEEN 10 AND 5000
), calendar AS (
  SELECT *, CAST(isodow(purchase_date) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN month(purchase_date) IN (12, 1) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
         strftime(purchase_date, '%Y-%m') AS transaction_month
  FROM valid
), uplift AS (
  SELECT *, CAST(raw_units AS DOUBLE) * (CAST(1.0 AS DOUBLE) + CAST(is_holiday AS DOUBLE) * CAST(0.3 AS DOUBLE)
         + CAST(CASE WHEN day_of_week > 4 THEN 1 ELSE 0 END AS DOUBLE) * CAST(0.2 AS DOUBLE)) AS _base
  FROM calendar
), seasonal AS (
  SELECT *, CASE WHEN quarter(purchase_date) = 4 THEN _base * CAST(1.4 AS DOUBLE)
                 WHEN month(purchase_date) IN (6, 7, 8) THEN _base * CAST(0.8 AS DOUBLE)
                 ELSE _base END AS unclipped_units
  FROM uplift
), adjusted AS (
  SELECT *, CAST(round_even(greatest(CAST(1.0 AS DOUBLE), least(CAST(50.0 AS DOUBLE), unclipped_units)), 0) AS INTEGER) AS units
  FROM seasonal
)
SELECT txn_id, customer_id, purchase_date, product, region, units, unit_price, day_of_week, is_holiday,
       transaction_month, CAST(units * unit_price AS DECIMAL(38, 2)) AS total_spend,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date, txn_id) AS INTEGER) AS purchase_number,
       CAST(purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date, txn_id) AS INTEGER)
         AS days_since_last_purchase,
       raw_units, unclipped_units, ingested_at
FROM adjusted
"""

# DuckDB statement of the four-rule quality report over ``purchases``.
QUALITY_REPORT_SQL = """
WITH totals AS (
  SELECT (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS duplicate_rows,
         count_if(unit_price IS NULL OR unit_price NOT BETWEEN 10 AND 5000) AS price_range,
         count_if(units IS NULL OR units NOT BETWEEN 1 AND 50) AS units_range,
         count_if(purchase_date IS NULL OR purchase_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS date_range
  FROM purchases
)
SELECT rule_order, rule, violations, violations = 0 AS passed FROM (
  SELECT 1 AS rule_order, 'duplicate_rows' AS rule, CAST(duplicate_rows AS BIGINT) AS violations FROM totals
  UNION ALL SELECT 2, 'price_range', CAST(price_range AS BIGINT) FROM totals
  UNION ALL SELECT 3, 'units_range', CAST(units_range AS BIGINT) FROM totals
  UNION ALL SELECT 4, 'date_range', CAST(date_range AS BIGINT) FROM totals
)
"""

# DuckDB statement of the quarantine: latest versions with their first broken rule.
QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, batch_file DESC, customer_id DESC NULLS LAST,
           purchase_date DESC NULLS LAST, product DESC NULLS LAST, region DESC NULLS LAST, units DESC NULLS LAST,
           unit_price DESC NULLS LAST) AS _rn
  FROM purchases
), reasons AS (
  SELECT txn_id, customer_id, purchase_date, product, region, units, unit_price, ingested_at, batch_file,
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_customer'
         WHEN product IS NULL OR trim(product) = '' THEN 'missing_product'
         WHEN region IS NULL OR trim(region) = '' THEN 'missing_region'
         WHEN purchase_date IS NULL OR purchase_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'bad_date'
         WHEN units IS NULL OR units NOT BETWEEN 1 AND 50 THEN 'bad_units'
         WHEN unit_price IS NULL OR unit_price NOT BETWEEN 10 AND 5000 THEN 'bad_price'
    END AS reason
  FROM ranked WHERE _rn = 1
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

# DuckDB statement of the committed clean table's columns.
PURCHASE_INGEST_SQL = f"""
SELECT txn_id, customer_id, purchase_date, product, region, units, unit_price, day_of_week, is_holiday,
       transaction_month, total_spend, purchase_number, days_since_last_purchase
FROM ({CLEAN_PURCHASES_SQL})
"""

# DuckDB statement of the train/test labels.
TEMPORAL_SPLIT_SQL = f"""
SELECT txn_id, transaction_month, CASE WHEN transaction_month < '2024-07' THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_PURCHASES_SQL})
"""

_VALIDITY_BROKEN = """(customer_id IS NULL OR trim(customer_id) = '' OR product IS NULL OR trim(product) = ''
   OR region IS NULL OR trim(region) = ''
   OR purchase_date IS NULL OR purchase_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
   OR units IS NULL OR units NOT BETWEEN 1 AND 50 OR unit_price IS NULL OR unit_price NOT BETWEEN 10 AND 5000)"""

# DuckDB statement of the per-file validity report over raw ``purchases``.
FEED_FILE_QUALITY_SQL = f"""
SELECT batch_file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({_VALIDITY_BROKEN}) AS BIGINT) AS invalid_rows,
       CAST(count_if({_VALIDITY_BROKEN}) AS DOUBLE) / count(*) AS invalid_share
FROM purchases GROUP BY batch_file
"""

# DuckDB statement of the re-delivery report over raw ``purchases``.
REDELIVERY_REPORT_SQL = """
SELECT txn_id, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT (customer_id, purchase_date, product, region, units, unit_price)) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       CAST(count(DISTINCT batch_file) AS BIGINT) AS files
FROM purchases GROUP BY txn_id HAVING count(*) > 1
"""

# DuckDB statement of the arrival-delay report.
LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT transaction_month, CAST(CAST(ingested_at AS DATE) - purchase_date AS INTEGER) AS delay_days
           FROM ({CLEAN_PURCHASES_SQL}))
SELECT transaction_month, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(delay_days > 2) AS BIGINT) AS late_rows,
       max(delay_days) AS max_delay_days, CAST(quantile_disc(delay_days, 0.99) AS INTEGER) AS p99_delay_days
FROM d GROUP BY transaction_month
"""

# DuckDB statement of the uplift report.
UPLIFT_IMPACT_BY_MONTH_SQL = f"""
SELECT transaction_month, CAST(sum(raw_units) AS BIGINT) AS raw_units, CAST(sum(units) AS BIGINT) AS adjusted_units,
       CAST(sum(units) AS DOUBLE) / sum(raw_units) AS ratio,
       CAST(count_if(unclipped_units < 1 OR unclipped_units > 50) AS BIGINT) AS clipped_rows
FROM ({CLEAN_PURCHASES_SQL}) GROUP BY transaction_month
"""
