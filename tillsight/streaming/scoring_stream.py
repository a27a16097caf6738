"""Continuous scoring of requests with the latest published model.

Retried requests carry the same ``request_id``; the stream remembers every id it
has scored, so a retry is dropped and a request is scored however late it
arrives. The model is read once and
applied as literal expressions; the Parquet sink's log and the checkpoint
make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import segments as seg
from tillsight.plans.segments import SCORING_SQL, load_latest_model
from tillsight.streaming.common import job_root, read_stream, run_to_end


def scored_stream(requests: DataFrame, model: seg.SegmentModel) -> DataFrame:
    return (
        seg.assign(requests.dropDuplicates(["request_id"]), model)
        .withColumn("model_id", F.lit(model.model_id))
        .select("request_id", "customer_id", "model_id", "cluster")
    )


def scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score all available requests as a stream and return the scored table."""
    root = job_root(spark, "scoring_stream", output_dir, data_dir)
    model = load_latest_model(spark, data_dir)
    stream = scored_stream(read_stream(spark, data_dir, "scoring_requests", max_files_per_trigger), model)
    run_to_end(stream.writeStream.format("parquet").option("path", f"{root}/scored"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scored")


# DuckDB statement of the final scored requests: the batch scoring's rows.
SCORING_STREAM_SQL = SCORING_SQL
