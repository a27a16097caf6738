"""Reporting jobs over clean purchases, features and segments.

Row-level tables are pre-aggregated to the customer (or customer-day)
grain before they meet a customer-level table, so a hot account shrinks to
a handful of rows before any join or shuffle by customer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.operators import segments as seg
from tillsight.plans import segments as segment_plans
from tillsight.plans import star as star_plans
from tillsight.plans.features import CUSTOMER_FEATURES_SQL, clean_features, monthly_snapshots
from tillsight.plans.ingest import CLEAN_PURCHASES_SQL, enriched_purchases
from tillsight.plans.segments import assign_features, load_latest_model
from tillsight.plans.star import customer_dim, region_dim, star_schema, with_deciles
from tillsight.sources import storage
from tillsight.sources.tables import read_purchases, read_region_facts


def _clean(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return enriched_purchases(read_purchases(spark, data_dir), settings)


def monthly_spend_by_region(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rows, units, spend and distinct buyers per (month, region), all regions."""
    return _clean(spark, data_dir, settings).groupBy("transaction_month", "region").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("units").cast("long")).alias("units"),
        F.sum("total_spend").cast("decimal(38,2)").alias("spend"),
        F.countDistinct("customer_id").alias("customers"),
    )


def product_monthly_sales(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rows, units, spend and mean unit price per (month, normalized product)."""
    return _clean(spark, data_dir, settings).groupBy("transaction_month", "product").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("units").cast("long")).alias("units"),
        F.sum("total_spend").cast("decimal(38,2)").alias("spend"),
        (F.sum("unit_price").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_unit_price"),
    )


def weekday_spend_profile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sales per (weekday, holiday flag)."""
    return (
        _clean(spark, data_dir, settings)
        .groupBy("day_of_week", "is_holiday")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("units").cast("long")).alias("units"),
            F.sum("total_spend").cast("decimal(38,2)").alias("spend"),
        )
        .withColumn("avg_units", F.col("units").cast("double") / F.col("purchases").cast("double"))
    )


def _customer_months(clean: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs: at most one per month per customer."""
    return clean.groupBy("customer_id", "transaction_month").agg(F.count(F.lit(1)).alias("_rows"))


def monthly_active_customers(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact distinct buyers per month and those buying for the first time."""
    months = _customer_months(_clean(spark, data_dir, settings))
    first = Window.partitionBy("customer_id")
    return (
        months.withColumn("_first", F.min("transaction_month").over(first))
        .groupBy("transaction_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("_first") == F.col("transaction_month")).alias("new_customers"),
        )
    )


def approx_monthly_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, relative_error: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per month; one sketch per month."""
    return (
        _clean(spark, data_dir, settings)
        .groupBy("transaction_month")
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("long").alias("active_customers"))
    )


def _month_start(month: F.Column) -> F.Column:
    return F.to_date(F.concat(month, F.lit("-01")))


def cohort_retention(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Active share of each first-purchase cohort by months since the first purchase."""
    months = _customer_months(_clean(spark, data_dir, settings))
    first = Window.partitionBy("customer_id")
    tagged = months.withColumn("cohort_month", F.min("transaction_month").over(first)).withColumn(
        "months_since",
        F.months_between(_month_start(F.col("transaction_month")), _month_start(F.col("cohort_month"))).cast("int"),
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").withColumn(
        "retention", F.col("active_customers").cast("double") / F.col("cohort_size").cast("double")
    )


def purchase_gap_histogram(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distribution of days between consecutive purchases, seven fixed buckets.

    Gaps come from the (customer, day) table: a day with n purchases adds
    n - 1 zero gaps and one gap to the customer's previous day.
    """
    clean = _clean(spark, data_dir, settings)
    days = clean.groupBy("customer_id", "purchase_date").agg(F.count(F.lit(1)).alias("n"))
    gap = F.datediff(F.col("purchase_date"), F.lag("purchase_date").over(Window.partitionBy("customer_id").orderBy("purchase_date")))
    days = days.withColumn("gap", gap)
    bucket_of = (
        F.when(F.col("gap") == 0, 1)
        .when(F.col("gap") <= 7, 2)
        .when(F.col("gap") <= 30, 3)
        .when(F.col("gap") <= 90, 4)
        .when(F.col("gap") <= 180, 5)
        .when(F.col("gap") <= 365, 6)
        .otherwise(7)
    )
    positive = days.where(F.col("gap").isNotNull()).groupBy(bucket_of.alias("bucket_order")).agg(F.count(F.lit(1)).alias("g"))
    zeros = days.agg(F.sum(F.col("n") - 1).alias("z")).select(F.lit(1).alias("bucket_order"), F.col("z").alias("g"))
    labels = ["0", "1-7", "8-30", "31-90", "91-180", "181-365", "366+"]
    buckets = spark.createDataFrame(list(enumerate(labels, start=1)), "bucket_order int, bucket string")
    counted = positive.unionByName(zeros).groupBy("bucket_order").agg(F.sum("g").alias("gaps"))
    joined = buckets.join(F.broadcast(counted), "bucket_order", "left").withColumn(
        "gaps", F.coalesce(F.col("gaps"), F.lit(0)).cast("long")
    )
    total = joined.agg(F.sum("gaps")).first()[0] or 0
    share = F.col("gaps").cast("double") / F.lit(float(total)) if total else F.lit(0.0)
    return joined.select("bucket_order", "bucket", "gaps", share.alias("share"))


def repeat_purchase_funnel(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, steps: int = 10) -> DataFrame:
    """Customers reaching their n-th purchase, n = 1..steps, with step conversion."""
    features = clean_features(spark, data_dir, settings)
    reached = (
        features.select(F.explode(F.sequence(F.lit(1), F.least(F.col("frequency").cast("int"), F.lit(steps)))).alias("n"))
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    ns = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("n"))
    funnel = ns.join(F.broadcast(reached), "n", "left").withColumn("customers", F.coalesce(F.col("customers"), F.lit(0)).cast("long"))
    prev = F.lag("customers").over(Window.orderBy("n"))
    return funnel.select(
        "n",
        "customers",
        F.when(prev.isNull(), F.lit(None).cast("double")).otherwise(F.try_divide(F.col("customers").cast("double"), prev.cast("double"))).alias("conversion"),
    )


def decile_grid(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Customers and spend per (recency decile, monetary decile)."""
    features = clean_features(spark, data_dir, settings).persist()
    return (
        with_deciles(features)
        .groupBy("recency_decile", "monetary_decile")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(38,2)").alias("monetary"))
    )


def product_mix_by_cluster(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each segment's spend per product; every clean row of an assigned customer counts."""
    clean = _clean(spark, data_dir, settings)
    model = load_latest_model(spark, data_dir)
    assigned = assign_features(clean_features(spark, data_dir, settings), model).select("customer_id", "cluster")
    per_customer = clean.groupBy("customer_id", "product").agg(
        F.sum("total_spend").alias("_spend"), F.count(F.lit(1)).alias("_rows")
    )
    mix = (
        per_customer.join(assigned, "customer_id")
        .groupBy("cluster", "product")
        .agg(F.sum("_spend").cast("decimal(38,2)").alias("spend"), F.sum("_rows").alias("purchases"))
    )
    total = F.sum("spend").over(Window.partitionBy("cluster"))
    return mix.withColumn("spend_share", F.col("spend").cast("double") / total.cast("double"))


def region_spend_per_capita(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Spend and buyers per resident for regions with facts."""
    clean = _clean(spark, data_dir, settings)
    regions = region_dim(clean, read_region_facts(spark, data_dir), settings)
    per_region = clean.groupBy("region").agg(
        F.sum("total_spend").cast("decimal(38,2)").alias("spend"), F.countDistinct("customer_id").alias("customers")
    )
    spc = F.col("spend").cast("double") / F.col("population").cast("double")
    return (
        regions
        .join(per_region, "region", "left")
        .select(
            "region",
            F.coalesce(F.col("spend"), F.lit(0).cast("decimal(38,2)")).alias("spend"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.coalesce(spc, F.lit(0.0)).alias("spend_per_capita"),
            (F.lit(1000.0) * F.coalesce(F.col("customers"), F.lit(0)).cast("double") / F.col("population").cast("double")).alias(
                "customers_per_1000"
            ),
            (F.coalesce(spc, F.lit(0.0)) / F.col("gdp_per_capita").cast("double")).alias("spend_to_gdp"),
        )
    )


def monetary_by_region_cluster(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Spend, rows and buyers per (region, segment) from the fact table."""
    star = star_schema(spark, data_dir, settings)
    names = star["region_dimension"].select("region_id", "region")
    return (
        star["fact"]
        .join(names, "region_id")
        .groupBy("region", "cluster")
        .agg(
            F.sum("total_spend").cast("decimal(38,2)").alias("spend"),
            F.count(F.lit(1)).alias("purchases"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def _customers_with_strategy(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    model = load_latest_model(spark, data_dir)
    dim, _ = customer_dim(spark, clean_features(spark, data_dir, settings), model, settings)
    return dim


def campaign_audiences(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """One row per customer with strategy and RFM; written one folder per strategy."""
    audiences = _customers_with_strategy(spark, data_dir, settings).select(
        "customer_id", "targeting_strategy", "cluster", "recency", "frequency", "monetary"
    )
    tables = storage.store(spark, output_dir)
    tables.write("campaign_audiences", audiences, partition_by=["targeting_strategy"])
    return tables.read("campaign_audiences").select(
        "customer_id", "targeting_strategy", "cluster", "recency", "frequency", "monetary"
    )


def strategy_revenue_share(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Customers, spend and revenue share per targeting strategy."""
    dim = _customers_with_strategy(spark, data_dir, settings)
    grouped = dim.groupBy("targeting_strategy").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(38,2)").alias("monetary")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    total = grouped.agg(F.sum("monetary")).first()[0]
    return grouped.withColumn("revenue_share", F.col("monetary").cast("double") / F.lit(float(total)))


def segment_size_trend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Segment sizes at each month end under the latest model."""
    model = load_latest_model(spark, data_dir)
    snaps = monthly_snapshots(_clean(spark, data_dir, settings), settings)
    sizes = seg.assign(snaps, model).groupBy("snapshot_date", "cluster").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("snapshot_date"))
    return sizes.withColumn("share", F.col("customers").cast("double") / total.cast("double"))


_CLEAN_CTE = f"clean AS ({CLEAN_PURCHASES_SQL})"

# DuckDB statements of the purchase reports over ``purchases``.
MONTHLY_SPEND_BY_REGION_SQL = f"""
WITH {_CLEAN_CTE}
SELECT transaction_month, region, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(total_spend) AS DECIMAL(38, 2)) AS spend, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean GROUP BY ALL
"""

PRODUCT_MONTHLY_SALES_SQL = f"""
WITH {_CLEAN_CTE}
SELECT transaction_month, product, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(total_spend) AS DECIMAL(38, 2)) AS spend, CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_unit_price
FROM clean GROUP BY ALL
"""

WEEKDAY_SPEND_PROFILE_SQL = f"""
WITH {_CLEAN_CTE}
SELECT day_of_week, is_holiday, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(total_spend) AS DECIMAL(38, 2)) AS spend, CAST(sum(units) AS DOUBLE) / count(*) AS avg_units
FROM clean GROUP BY ALL
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_CLEAN_CTE},
firsts AS (SELECT customer_id, min(transaction_month) AS first_month FROM clean GROUP BY customer_id)
SELECT c.transaction_month, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT CASE WHEN f.first_month = c.transaction_month THEN c.customer_id END) AS BIGINT) AS new_customers
FROM clean c JOIN firsts f USING (customer_id) GROUP BY c.transaction_month
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN_CTE},
cm AS (SELECT DISTINCT customer_id, transaction_month FROM clean),
tagged AS (
  SELECT customer_id, transaction_month, min(transaction_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
),
counts AS (
  SELECT cohort_month,
         CAST(datediff('month', CAST(cohort_month || '-01' AS DATE), CAST(transaction_month || '-01' AS DATE)) AS INTEGER) AS months_since,
         CAST(count(*) AS BIGINT) AS active_customers
  FROM tagged GROUP BY ALL
)
SELECT c.*, s.active_customers AS cohort_size, CAST(c.active_customers AS DOUBLE) / s.active_customers AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""

PURCHASE_GAP_HISTOGRAM_SQL = f"""
WITH {_CLEAN_CTE},
buckets AS (SELECT * FROM (VALUES (1, '0'), (2, '1-7'), (3, '8-30'), (4, '31-90'), (5, '91-180'), (6, '181-365'), (7, '366+'))
            AS t(bucket_order, bucket)),
gaps AS (
  SELECT CASE WHEN d = 0 THEN 1 WHEN d <= 7 THEN 2 WHEN d <= 30 THEN 3 WHEN d <= 90 THEN 4 WHEN d <= 180 THEN 5
              WHEN d <= 365 THEN 6 ELSE 7 END AS bucket_order
  FROM (SELECT days_since_last_purchase AS d FROM clean WHERE days_since_last_purchase IS NOT NULL)
),
counted AS (SELECT bucket_order, count(*) AS n FROM gaps GROUP BY ALL)
SELECT b.bucket_order, b.bucket, CAST(coalesce(n, 0) AS BIGINT) AS gaps,
       coalesce(CAST(coalesce(n, 0) AS DOUBLE) / nullif((SELECT count(*) FROM gaps), 0), 0.0) AS share
FROM buckets b LEFT JOIN counted USING (bucket_order)
"""

REPEAT_PURCHASE_FUNNEL_SQL = f"""
WITH {_CLEAN_CTE},
freq AS (SELECT customer_id, count(*) AS f FROM clean GROUP BY customer_id),
steps AS (SELECT CAST(n AS INTEGER) AS n FROM range(1, 11) t(n)),
reached AS (SELECT s.n, CAST((SELECT count(*) FROM freq WHERE f >= s.n) AS BIGINT) AS customers FROM steps s)
SELECT n, customers, CAST(customers AS DOUBLE) / lag(customers) OVER (ORDER BY n) AS conversion FROM reached
"""


# DuckDB statements of the segment reports.
DECILE_GRID_SQL = f"""
WITH d AS ({star_plans.RFM_DECILES_SQL}), f AS ({CUSTOMER_FEATURES_SQL})
SELECT recency_decile, monetary_decile, CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DECIMAL(38, 2)) AS monetary
FROM d JOIN f USING (customer_id) GROUP BY ALL
"""

STRATEGY_REVENUE_SHARE_SQL = f"""
WITH cd AS ({star_plans.CUSTOMER_DIMENSION_SQL}), f AS ({CUSTOMER_FEATURES_SQL}),
g AS (SELECT targeting_strategy, count(*) AS customers, sum(monetary) AS monetary FROM cd JOIN f USING (customer_id) GROUP BY ALL)
SELECT targeting_strategy, CAST(customers AS BIGINT) AS customers, CAST(monetary AS DECIMAL(38, 2)) AS monetary,
       CAST(monetary AS DOUBLE) / CAST(sum(monetary) OVER () AS DOUBLE) AS revenue_share
FROM g
"""

CAMPAIGN_AUDIENCES_SQL = f"""
WITH cd AS ({star_plans.CUSTOMER_DIMENSION_SQL}), f AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, targeting_strategy, cluster, recency, frequency, monetary FROM cd JOIN f USING (customer_id)
"""

REGION_SPEND_PER_CAPITA_SQL = f"""
WITH {_CLEAN_CTE}, rd AS ({star_plans.REGION_DIMENSION_SQL}),
g AS (SELECT region, sum(total_spend) AS spend, count(DISTINCT customer_id) AS customers FROM clean GROUP BY region)
SELECT rd.region, CAST(coalesce(g.spend, 0) AS DECIMAL(38, 2)) AS spend, CAST(coalesce(g.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(g.spend, 0) AS DOUBLE) / rd.population AS spend_per_capita,
       1000.0 * coalesce(g.customers, 0) / rd.population AS customers_per_1000,
       CAST(coalesce(g.spend, 0) AS DOUBLE) / rd.population / rd.gdp_per_capita AS spend_to_gdp
FROM rd LEFT JOIN g USING (region)
"""

MONETARY_BY_REGION_CLUSTER_SQL = f"""
WITH f AS ({star_plans.FACT_SQL}), rd AS ({star_plans.REGION_DIMENSION_SQL})
SELECT rd.region, f.cluster, CAST(sum(f.total_spend) AS DECIMAL(38, 2)) AS spend, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM f JOIN rd USING (region_id) GROUP BY ALL
"""

PRODUCT_MIX_SQL = f"""
WITH {_CLEAN_CTE}, a AS ({segment_plans.ASSIGNMENT_SQL}),
g AS (SELECT a.cluster, c.product, sum(c.total_spend) AS spend, count(*) AS purchases
      FROM clean c JOIN a USING (customer_id) GROUP BY ALL)
SELECT cluster, product, CAST(spend AS DECIMAL(38, 2)) AS spend, CAST(purchases AS BIGINT) AS purchases,
       CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY cluster) AS DOUBLE) AS spend_share
FROM g
"""

RFM_MONTHLY_SNAPSHOTS_SQL = f"""
WITH {_CLEAN_CTE},
ends AS (SELECT CAST(last_day(d) AS DATE) AS snapshot_date
         FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(d)),
g AS (
  SELECT e.snapshot_date, c.customer_id, CAST(sum(c.total_spend) AS DECIMAL(38, 2)) AS monetary, CAST(count(*) AS BIGINT) AS frequency,
         CAST(e.snapshot_date - max(c.purchase_date) AS INTEGER) AS recency,
         CAST(max(c.purchase_date) - min(c.purchase_date) AS INTEGER) AS customer_lifetime
  FROM ends e JOIN clean c ON c.purchase_date <= e.snapshot_date GROUP BY e.snapshot_date, c.customer_id
)
SELECT *, CASE WHEN frequency > 1 THEN CAST(customer_lifetime AS DOUBLE) / (frequency - 1) ELSE 0.0 END AS avg_purchase_interval
FROM g
"""

SEGMENT_SIZE_TREND_SQL = f"""
WITH a AS ({segment_plans._nearest_sql(RFM_MONTHLY_SNAPSHOTS_SQL, "snapshot_date, customer_id", "snapshot_date, customer_id")}),
g AS (SELECT snapshot_date, cluster, count(*) AS customers FROM a GROUP BY ALL)
SELECT snapshot_date, cluster, CAST(customers AS BIGINT) AS customers,
       CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY snapshot_date) AS share
FROM g
"""
