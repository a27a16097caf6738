"""BI star schema: deciles, product/region/customer dimensions, fact table,
preview, row-loss audit and CSV exports.

Dimension keys follow first appearance in (customer_id, purchase_date,
txn_id) order: the first appearance of each value is one partially
aggregated ``min(struct(...))`` per value, and only the small table of
distinct values is then numbered.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, FEATURES, Settings
from tillsight.functions.purchase import normalized
from tillsight.operators import ranking
from tillsight.operators import segments as seg
from tillsight.plans import segments as segment_plans
from tillsight.plans.features import CUSTOMER_FEATURES_SQL, clean_features
from tillsight.operators.features import customer_features
from tillsight.operators.purchases import CLEAN_COLUMNS
from tillsight.operators.sequence import purchase_sequence
from tillsight.plans.ingest import CLEAN_PURCHASES_SQL, enriched_purchases
from tillsight.plans.segments import (
    assign_features,
    load_latest_model,
    profile_segments,
    radar_values,
)
from tillsight.sources import storage
from tillsight.sources.tables import read_purchases, read_region_facts

FACT_COLUMNS = (
    "txn_id",
    "customer_id",
    "purchase_date",
    "units",
    "unit_price",
    "day_of_week",
    "is_holiday",
    "transaction_month",
    "total_spend",
    "purchase_number",
    "days_since_last_purchase",
    "cluster",
    "targeting_strategy",
    "customer_dim_id",
    "recency_decile",
    "frequency_decile",
    "monetary_decile",
    "product_id",
    "region_id",
    "population",
    "gdp_per_capita",
)

CUSTOMER_DIM_COLUMNS = (
    "customer_id",
    "cluster",
    "targeting_strategy",
    "customer_dim_id",
    "recency_decile",
    "frequency_decile",
    "monetary_decile",
)


RFM_COLUMNS = ("recency", "frequency", "monetary")


def with_deciles(features: DataFrame, approximate: bool = False) -> DataFrame:
    """Add the three RFM deciles computed from exact (or approximate) edges."""
    if approximate:
        edges = ranking.approx_quantile_edges_many(features, list(RFM_COLUMNS))
    else:
        edges = ranking.exact_quantile_edges_many(features, list(RFM_COLUMNS))
    return features.select(
        "*", *[ranking.bin_label(F.col(name), edges[name]).alias(f"{name}_decile") for name in RFM_COLUMNS]
    )


def rfm_deciles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    features = clean_features(spark, data_dir, settings).persist()
    return with_deciles(features).select("customer_id", "recency_decile", "frequency_decile", "monetary_decile")


def approx_rfm_deciles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    features = clean_features(spark, data_dir, settings).persist()
    return with_deciles(features, approximate=True).select(
        "customer_id", "recency_decile", "frequency_decile", "monetary_decile"
    )


def numbered(members: DataFrame, order: list[str], name: str, base: int, known: DataFrame | None = None) -> DataFrame:
    """(member, key) from ``base`` on in ``order``; the member is the first column of ``members``.

    With ``known`` keys from an earlier run, those stay, whether the member still has
    sales or not, and newcomers take the numbers above the highest.
    """
    member = members.columns[0]
    if known is not None:
        base = max(base, (known.agg(F.max(name)).first()[0] or 0) + 1)
        members = members.join(known, member, "left_anti")
    new = ranking.dense_positions(members, order, "_pos").select(member, (F.col("_pos") + F.lit(base)).cast("long").alias(name))
    return new if known is None else known.select(member, name).unionByName(new)


def first_appearance_keys(clean: DataFrame, column: str, name: str, base: int, known: DataFrame | None = None) -> DataFrame:
    """Distinct values of ``column`` keyed base + position of first appearance, after any known keys."""
    first = clean.groupBy(column).agg(F.min(F.struct("customer_id", "purchase_date", "txn_id")).alias("_first"))
    ordered = first.select(column, "_first.customer_id", "_first.purchase_date", "_first.txn_id")
    return numbered(ordered, ["customer_id", "purchase_date", "txn_id"], name, base, known)


def product_dimension(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return product_dim(enriched_purchases(read_purchases(spark, data_dir), settings), settings)


def product_dim(clean: DataFrame, settings: Settings) -> DataFrame:
    return first_appearance_keys(clean, "product", "product_id", settings.keys.product_base)


def region_keys(clean: DataFrame, settings: Settings, known: DataFrame | None = None) -> DataFrame:
    """Keys of all clean regions, with or without facts."""
    return first_appearance_keys(clean, "region", "region_id", settings.keys.region_base, known)


def region_dim(clean: DataFrame, facts: DataFrame, settings: Settings, keys: DataFrame | None = None) -> DataFrame:
    """Regions keyed by first appearance, or by given keys, kept only where facts exist.

    Fails when two facts rows name the same region after normalization.
    """
    facts = facts.select(normalized("region").alias("region"), "population", "gdp_per_capita")
    clash = facts.groupBy("region").count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"region facts name region {clash[0]['region']!r} more than once")
    keyed = region_keys(clean, settings) if keys is None else keys
    return keyed.join(facts, "region", "inner").select("region", "region_id", "population", "gdp_per_capita")


def region_dimension(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return region_dim(enriched_purchases(read_purchases(spark, data_dir), settings), read_region_facts(spark, data_dir), settings)


def customer_dim(
    spark: SparkSession, features: DataFrame, model: seg.SegmentModel, settings: Settings, keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Customer dimension, with given keys or new ones in customer order, and the cluster summary it is based on.

    Cluster, strategy and deciles are narrow projections over the feature
    table (the strategy of each cluster is a literal map of k entries); only
    the dense key needs a range partitioning.
    """
    assigned = assign_features(features, model).persist(StorageLevel.MEMORY_AND_DISK)
    profiles = profile_segments(spark, assigned, model, settings).persist()
    strategies = {r["cluster"]: r["targeting_strategy"] for r in profiles.select("cluster", "targeting_strategy").collect()}
    mapping = F.create_map(*[x for c, s in sorted(strategies.items()) for x in (F.lit(c), F.lit(s))])
    with_dec = with_deciles(assigned).withColumn("targeting_strategy", mapping[F.col("cluster")])
    if keys is None:
        keyed = ranking.dense_positions(with_dec, ["customer_id"], "_pos").withColumn(
            "customer_dim_id", (F.col("_pos") + F.lit(settings.keys.customer_base)).cast("long")
        )
    else:
        keyed = with_dec.join(keys, "customer_id")
    return keyed.select(*CUSTOMER_DIM_COLUMNS, *[f for f in FEATURES]), profiles


def customer_dimension(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write and return the customer dimension under the latest model."""
    model = load_latest_model(spark, data_dir)
    dim, _ = customer_dim(spark, clean_features(spark, data_dir, settings), model, settings)
    tables = storage.store(spark, output_dir)
    tables.write("customer_dimension", dim.select(*CUSTOMER_DIM_COLUMNS))
    return tables.read("customer_dimension")


def assemble_fact(
    clean: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Join clean purchases to the three dimensions.

    Spark broadcasts a dimension when its size in bytes allows it. In a shuffle
    join its adaptive execution splits the rows of a hot key, such as the walk-in
    account or a bestseller, over several tasks.
    """
    cust = customers.select(*CUSTOMER_DIM_COLUMNS)
    return clean.join(cust, "customer_id").join(products, "product").join(regions, "region").select(*FACT_COLUMNS)


def star_schema(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """All star schema tables as lazy DataFrames sharing one clean table."""
    rows = enriched_purchases(read_purchases(spark, data_dir), settings).persist(StorageLevel.MEMORY_AND_DISK)
    clean = purchase_sequence(rows, settings.sequence).select(*CLEAN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    features = customer_features(rows, settings.dates.as_of)
    model = load_latest_model(spark, data_dir)
    customers, profiles = customer_dim(spark, features, model, settings)
    customers = customers.persist(StorageLevel.MEMORY_AND_DISK)
    products = product_dim(clean, settings).persist()
    regions = region_dim(clean, read_region_facts(spark, data_dir), settings).persist()
    return {
        "clean": clean,
        "fact": assemble_fact(clean, customers, products, regions, settings),
        "customer_dimension": customers.select(*CUSTOMER_DIM_COLUMNS),
        "customers_with_features": customers,
        "product_dimension": products,
        "region_dimension": regions,
        "cluster_summary": profiles,
        "radar_chart": radar_values(profiles),
    }


def publish_star_schema(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> storage.TableStore:
    tables = storage.store(spark, output_dir)
    star = star_schema(spark, data_dir, settings)
    tables.write("fact", star["fact"], partition_by=["transaction_month"])
    for name in ("product_dimension", "region_dimension", "customer_dimension", "cluster_summary", "radar_chart"):
        tables.write(name, star[name])
    return tables


def read_fact(tables: storage.TableStore) -> DataFrame:
    return tables.read("fact").select(*FACT_COLUMNS)


def star_schema_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write fact (by month), dimensions and radar; return the committed fact."""
    return read_fact(publish_star_schema(spark, data_dir, output_dir, settings))


KEY_TABLES = ("customer_keys", "product_keys", "region_keys")


def publish_with_keys(
    tables: storage.TableStore, raw: DataFrame, facts: DataFrame, model: seg.SegmentModel, settings: Settings, known: dict[str, DataFrame | None]
) -> None:
    """Publish the star schema of ``raw``, numbering members after the ``known`` keys, and store all keys for the next run."""
    spark = raw.sparkSession
    rows = enriched_purchases(raw, settings).persist(StorageLevel.MEMORY_AND_DISK)
    keys = {
        "customer_keys": numbered(rows.select("customer_id").distinct(), ["customer_id"], "customer_dim_id", settings.keys.customer_base, known["customer_keys"]),
        "product_keys": first_appearance_keys(rows, "product", "product_id", settings.keys.product_base, known["product_keys"]),
        "region_keys": region_keys(rows, settings, known["region_keys"]),
    }
    for name, table in keys.items():
        tables.write(name, table)
    keys = {name: tables.read(name) for name in KEY_TABLES}
    customers, profiles = customer_dim(spark, customer_features(rows, settings.dates.as_of), model, settings, keys["customer_keys"])
    tables.write("customer_dimension", customers.select(*CUSTOMER_DIM_COLUMNS))
    tables.write("product_dimension", keys["product_keys"].join(rows.select("product").distinct(), "product", "left_semi"))
    current_regions = keys["region_keys"].join(rows.select("region").distinct(), "region", "left_semi")
    tables.write("region_dimension", region_dim(rows, facts, settings, current_regions))
    tables.write("cluster_summary", profiles)
    clean = purchase_sequence(rows, settings.sequence).select(*CLEAN_COLUMNS)
    dimensions = (tables.read(name) for name in ("customer_dimension", "product_dimension", "region_dimension"))
    tables.write("fact", assemble_fact(clean, *dimensions, settings), partition_by=["transaction_month"])
    rows.unpersist()


def refresh_star_schema(tables: storage.TableStore, raw: DataFrame, facts: DataFrame, model: seg.SegmentModel, settings: Settings = DEFAULT) -> None:
    """Publish the star schema anew from all rows so far; members that have a key keep it."""
    publish_with_keys(tables, raw, facts, model, settings, {name: tables.read(name) for name in KEY_TABLES})


def star_schema_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Publish the rows that arrived before the merge cutoff, refresh with the rest, and return the refreshed fact.

    The tables have a folder of their own, so their keys don't meet those of a full publish.
    """
    raw, facts, model = read_purchases(spark, data_dir), read_region_facts(spark, data_dir), load_latest_model(spark, data_dir)
    tables = storage.TableStore(spark, f"{storage.output_root(spark, output_dir)}/refreshed_star")
    before = F.col("ingested_at") < F.lit(settings.dates.merge_cutoff).cast("timestamp_ntz")
    publish_with_keys(tables, raw.where(before), facts, model, settings, dict.fromkeys(KEY_TABLES))
    refresh_star_schema(tables, raw, facts, model, settings)
    return read_fact(tables)


def fact_preview(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, rows: int = 5) -> DataFrame:
    """The first fact rows in (customer_id, purchase_number) order.

    ``orderBy().limit()`` plans as a top-k: each task keeps its first rows,
    so only ``rows`` per task move.
    """
    fact = star_schema(spark, data_dir, settings)["fact"]
    top = fact.orderBy("customer_id", "purchase_number").limit(rows).collect()
    cols = ["txn_id", "customer_id", "purchase_number", "purchase_date", "total_spend", "cluster", "product_id", "region_id"]
    schema = "row_no int, txn_id bigint, customer_id string, purchase_number int, purchase_date date, " \
             "total_spend decimal(38,2), cluster int, product_id bigint, region_id bigint"
    return spark.createDataFrame([(i + 1, *[r[c] for c in cols]) for i, r in enumerate(top)], schema)


def region_row_loss_audit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per clean region: its rows, whether facts exist, and rows the fact drops."""
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    facts = read_region_facts(spark, data_dir).select(normalized("region").alias("region")).distinct().withColumn("has_facts", F.lit(True))
    counts = clean.groupBy("region").agg(F.count(F.lit(1)).alias("purchase_rows"))
    return (
        counts.join(facts, "region", "left")
        .withColumn("has_facts", F.coalesce(F.col("has_facts"), F.lit(False)))
        .withColumn("dropped_rows", F.when(F.col("has_facts"), F.lit(0)).otherwise(F.col("purchase_rows")).cast("long"))
        .select("region", "purchase_rows", "has_facts", "dropped_rows")
    )


def bi_table_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write Transactions, Cluster_Summary and Customer_Segments as CSV folders.

    Returns the row count of each folder as read back from storage.
    """
    tables = storage.store(spark, output_dir)
    star = star_schema(spark, data_dir, settings)
    exports = {
        "Transactions": star["fact"],
        "Cluster_Summary": star["cluster_summary"],
        "Customer_Segments": star["customer_dimension"],
    }
    counts = []
    for name, df in exports.items():
        tables.write(f"bi/{name}", df, fmt="csv", options=storage.CSV_OPTIONS)
        back = tables.read(f"bi/{name}", fmt="csv", options=storage.CSV_OPTIONS)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")



def _decile_sql(column: str) -> str:
    edges = f"(SELECT list_distinct(list_sort(quantile_cont(CAST({column} AS DOUBLE), [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) FROM features)"
    return (
        f"CASE WHEN len({edges}) < 2 THEN NULL ELSE "
        f"CAST(greatest(len(list_filter({edges}, lambda e: e < CAST({column} AS DOUBLE))) - 1, 0) AS INTEGER) END"
    )


# DuckDB statement of the RFM deciles over ``purchases``.
RFM_DECILES_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, {_decile_sql('recency')} AS recency_decile, {_decile_sql('frequency')} AS frequency_decile,
       {_decile_sql('monetary')} AS monetary_decile
FROM features
"""


def _first_appearance_sql(column: str, name: str, base: int) -> str:
    return f"""
WITH clean AS ({CLEAN_PURCHASES_SQL}),
firsts AS (SELECT {column}, min((customer_id, purchase_date, txn_id)) AS f FROM clean GROUP BY {column})
SELECT {column}, CAST({base} - 1 + row_number() OVER (ORDER BY f) AS BIGINT) AS {name} FROM firsts
"""


# DuckDB statements of the product and region dimensions over ``purchases`` and ``region_facts``.
PRODUCT_DIMENSION_SQL = _first_appearance_sql("product", "product_id", 1000)
REGION_DIMENSION_SQL = f"""
WITH keyed AS ({_first_appearance_sql("region", "region_id", 2000)})
SELECT k.region, k.region_id, f.population, f.gdp_per_capita
FROM keyed k JOIN region_facts f ON lower(trim(f.region)) = k.region
"""

# DuckDB statement of the region row-loss audit.
REGION_ROW_LOSS_SQL = f"""
WITH clean AS ({CLEAN_PURCHASES_SQL}),
facts AS (SELECT DISTINCT lower(trim(region)) AS region FROM region_facts)
SELECT c.region, CAST(count(*) AS BIGINT) AS purchase_rows, bool_or(f.region IS NOT NULL) AS has_facts,
       CAST(CASE WHEN bool_or(f.region IS NOT NULL) THEN 0 ELSE count(*) END AS BIGINT) AS dropped_rows
FROM clean c LEFT JOIN facts f ON c.region = f.region GROUP BY c.region
"""


# DuckDB statement of the customer dimension under the latest model.
CUSTOMER_DIMENSION_SQL = f"""
WITH a AS ({segment_plans.ASSIGNMENT_SQL}),
p AS ({segment_plans.SEGMENT_PROFILE_SQL}),
d AS ({RFM_DECILES_SQL})
SELECT a.customer_id, a.cluster, p.targeting_strategy,
       CAST(2999 + row_number() OVER (ORDER BY a.customer_id) AS BIGINT) AS customer_dim_id,
       d.recency_decile, d.frequency_decile, d.monetary_decile
FROM a JOIN p USING (cluster) JOIN d USING (customer_id)
"""

# DuckDB statement of the published fact table.
FACT_SQL = f"""
WITH clean AS ({CLEAN_PURCHASES_SQL}),
cd AS ({CUSTOMER_DIMENSION_SQL}),
pd AS ({PRODUCT_DIMENSION_SQL}),
rd AS ({REGION_DIMENSION_SQL})
SELECT c.txn_id, c.customer_id, c.purchase_date, c.units, c.unit_price, c.day_of_week, c.is_holiday, c.transaction_month,
       c.total_spend, c.purchase_number, c.days_since_last_purchase, cd.cluster, cd.targeting_strategy, cd.customer_dim_id,
       cd.recency_decile, cd.frequency_decile, cd.monetary_decile, pd.product_id, rd.region_id, rd.population, rd.gdp_per_capita
FROM clean c JOIN cd USING (customer_id) JOIN pd USING (product) JOIN rd USING (region)
"""

# DuckDB statement of the fact preview.
FACT_PREVIEW_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT CAST(row_number() OVER (ORDER BY customer_id, purchase_number) AS INTEGER) AS row_no, txn_id, customer_id,
       purchase_number, purchase_date, total_spend, cluster, product_id, region_id
FROM f ORDER BY customer_id, purchase_number LIMIT 5
"""

# DuckDB statement of the BI export row counts.
BI_EXPORT_SQL = f"""
SELECT 'Transactions' AS table_name, CAST((SELECT count(*) FROM ({FACT_SQL})) AS BIGINT) AS row_count
UNION ALL SELECT 'Cluster_Summary', CAST((SELECT count(*) FROM ({segment_plans.SEGMENT_PROFILE_SQL})) AS BIGINT)
UNION ALL SELECT 'Customer_Segments', CAST((SELECT count(*) FROM ({CUSTOMER_DIMENSION_SQL})) AS BIGINT)
"""
