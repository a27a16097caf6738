"""Quality counts per arrival day while the purchase feed streams in.

A streaming aggregation keyed by arrival day (bounded state: one row per
day) counts rows and rule violations. A second query appends each
micro-batch's earliest arrival per sale; a sale's first arrival is the
least of these, so a replayed batch changes nothing. Repeats are rows
minus first arrivals. Each query keeps its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.functions import purchase as P
from tillsight.sources import storage
from tillsight.streaming.common import job_root, read_stream, run_to_end


def _snapshot_writer(tables: storage.TableStore, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write(name, batch.repartition(1))  # moves one row per day; coalesce would count them all in one task

    return write


def streaming_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per arrival day: rows, violations, missing customers and repeated rows."""
    root = job_root(spark, "streaming_quality_monitor", output_dir, data_dir)
    tables = storage.TableStore(spark, f"{root}/tables")
    rules = settings.rules
    raw = read_stream(spark, data_dir, "purchases", max_files_per_trigger).withColumn(
        "arrival_day", F.to_date(F.col("ingested_at"))
    )
    counts = raw.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(P.price_bad(rules)).alias("price_violations"),
        F.count_if(P.units_bad(rules)).alias("units_violations"),
        F.count_if(P.date_bad(rules)).alias("date_violations"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
    )
    run_to_end(
        counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(tables, "day_counts")),
        f"{root}/checkpoint-counts",
    )
    def append_firsts(batch: DataFrame, batch_id: int) -> None:
        tables.write("first_seen", batch.groupBy("txn_id").agg(F.min("ingested_at").alias("first_at")))

    run_to_end(
        read_stream(spark, data_dir, "purchases", max_files_per_trigger).writeStream.foreachBatch(append_firsts),
        f"{root}/checkpoint-firsts",
    )
    firsts = (
        storage.read_all_versions(tables, "first_seen")
        .groupBy("txn_id")
        .agg(F.min("first_at").alias("first_at"))
        .groupBy(F.to_date("first_at").alias("arrival_day"))
        .agg(F.count(F.lit(1)).alias("first_arrivals"))
    )
    return (
        tables.read("day_counts")
        .join(firsts, "arrival_day", "left")
        .select(
            "arrival_day",
            "rows",
            "price_violations",
            "units_violations",
            "date_violations",
            "missing_customer",
            (F.col("rows") - F.coalesce(F.col("first_arrivals"), F.lit(0))).alias("repeated_rows"),
        )
    )


# DuckDB statement of the final per-day counts over the raw ``purchases`` view.
QUALITY_MONITOR_SQL = """
WITH firsts AS (SELECT CAST(min(ingested_at) AS DATE) AS arrival_day FROM purchases GROUP BY txn_id),
f AS (SELECT arrival_day, count(*) AS n FROM firsts GROUP BY arrival_day),
r AS (
  SELECT CAST(ingested_at AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS rows,
         CAST(count_if(unit_price IS NULL OR unit_price NOT BETWEEN 10 AND 5000) AS BIGINT) AS price_violations,
         CAST(count_if(units IS NULL OR units NOT BETWEEN 1 AND 50) AS BIGINT) AS units_violations,
         CAST(count_if(purchase_date IS NULL OR purchase_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS BIGINT)
           AS date_violations,
         CAST(count_if(customer_id IS NULL) AS BIGINT) AS missing_customer
  FROM purchases GROUP BY 1
)
SELECT r.*, CAST(r.rows - coalesce(f.n, 0) AS BIGINT) AS repeated_rows FROM r LEFT JOIN f USING (arrival_day)
"""
