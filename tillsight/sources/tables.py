"""Readers of the raw input tables, each with a declared schema.

Declaring the schema keeps a job from inferring types from whatever file it
meets first, and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("batch_file", T.StringType()),
    ]
)

SCORING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("customer_lifetime", T.IntegerType()),
        T.StructField("avg_purchase_interval", T.DoubleType()),
    ]
)

REGION_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("gdp_per_capita", T.LongType()),
    ]
)

SEGMENT_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("feature_means", T.ArrayType(T.DoubleType())),
        T.StructField("feature_stds", T.ArrayType(T.DoubleType())),
    ]
)

SEGMENT_CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "region_facts": REGION_FACTS_SCHEMA,
    "segment_models": SEGMENT_MODELS_SCHEMA,
    "segment_centroids": SEGMENT_CENTROIDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def read_region_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_facts")


def read_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_models")


def read_segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_centroids")
