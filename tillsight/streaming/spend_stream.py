"""Monthly spend per region by purchase month with a lateness allowance.

The event time is the start of the purchase month. A month's totals are
emitted once the watermark (latest month seen minus the allowance) passes
it; rows for an already closed month are dropped by the watermark. Rows are
validated and normalized as in ingest, and a sale that is delivered again counts
once: the stream reports what arrived in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.operators import purchases as ops
from tillsight.streaming.common import job_root, read_stream, run_to_end


def closed_month_spend(raw: DataFrame, settings: Settings, allowance: str) -> DataFrame:
    valid = ops.enrich(ops.accepted(raw, settings.rules), settings.adjustment)
    return (
        valid.dropDuplicates(["txn_id"])
        .withColumn("_month", F.to_timestamp(F.trunc("purchase_date", "month")))
        .withWatermark("_month", allowance)
        .groupBy("_month", "region")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("units").cast("long")).alias("units"),
            F.sum("total_spend").cast("decimal(38,2)").alias("spend"),
        )
        .select(F.date_format("_month", "yyyy-MM").alias("transaction_month"), "region", "purchases", "units", "spend")
    )


def streaming_region_spend_watermarked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT,
    allowance: str = "31 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each closed (month, region) total; returns the months closed so far."""
    root = job_root(spark, "streaming_region_spend_watermarked", output_dir, data_dir)
    stream = closed_month_spend(read_stream(spark, data_dir, "purchases", max_files_per_trigger), settings, allowance)
    run_to_end(
        stream.writeStream.outputMode("append").format("parquet").option("path", f"{root}/closed"),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/closed")
