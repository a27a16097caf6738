"""Each customer's segment history as validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.operators import segments as seg
from tillsight.plans.features import monthly_snapshots
from tillsight.plans.ingest import enriched_purchases
from tillsight.plans.reports import RFM_MONTHLY_SNAPSHOTS_SQL
from tillsight.plans.segments import _nearest_sql, load_latest_model
from tillsight.sources import storage
from tillsight.sources.tables import read_purchases


def validity_periods(states: DataFrame) -> DataFrame:
    """Join (customer_id, snapshot_date, cluster) rows into the longest runs of one cluster.

    A run holds from its first date to the first date of the next run, itself not
    included; the last run is open. A customer has one row per month end at most.
    """
    by_date = Window.partitionBy("customer_id").orderBy("snapshot_date")
    before = F.lag("cluster").over(by_date)
    first = F.row_number().over(by_date) == 1
    starts = states.withColumn("previous_cluster", before).withColumn("_first", first).where(F.col("_first") | ~F.col("cluster").eqNullSafe(F.col("previous_cluster")))
    return starts.select(
        "customer_id",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(by_date).alias("valid_to"),
        "cluster",
        "previous_cluster",
    )


def customer_segment_history(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write and return the periods of every customer under the latest published model."""
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    states = seg.assign(monthly_snapshots(clean, settings), load_latest_model(spark, data_dir))
    tables = storage.store(spark, output_dir)
    tables.write("customer_segment_history", validity_periods(states.select("customer_id", "snapshot_date", "cluster")))
    return tables.read("customer_segment_history")


# DuckDB statement of the segment history.
CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH a AS ({_nearest_sql(RFM_MONTHLY_SNAPSHOTS_SQL, "snapshot_date, customer_id", "snapshot_date, customer_id")}),
s AS (SELECT *, lag(cluster) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS previous_cluster FROM a),
r AS (SELECT * FROM s WHERE previous_cluster IS NULL OR previous_cluster <> cluster)
SELECT customer_id, snapshot_date AS valid_from, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to,
       cluster, previous_cluster
FROM r
"""
