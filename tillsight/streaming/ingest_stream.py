"""Streaming ingest: upsert clean purchases by sale id as the feed arrives.

Each micro-batch is merged into the latest versions of all sales. Customers touched by
it have their clean rows computed again, so a late or corrected sale renumbers that
customer's later purchases. Rejected versions go to the quarantine. A micro-batch starts
from what the last finished one left, so a stop at any point resumes with no lost or
doubled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import DEFAULT, Settings
from tillsight.operators import purchases as ops
from tillsight.plans.ingest import CLEAN_SCHEMA, PURCHASE_INGEST_SQL
from tillsight.plans import upserts
from tillsight.sources import storage
from tillsight.sources.batches import BatchTables
from tillsight.streaming.common import job_root, read_stream, run_to_end


def purchase_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Stream the purchase feed into the clean and quarantine tables; return the clean table."""
    root = job_dir or job_root(spark, "purchase_stream_ingest", output_dir, data_dir)
    state = BatchTables(storage.TableStore(spark, f"{root}/tables"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not state.done(batch_id):
            upserts.upsert_clean_rows(state, batch_id, batch, settings)

    stream = read_stream(spark, data_dir, "purchases", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    return state.read("clean_purchases", CLEAN_SCHEMA).select(*ops.CLEAN_COLUMNS)


# DuckDB statement of the final clean table: the same rows as the batch ingest.
PURCHASE_STREAM_INGEST_SQL = PURCHASE_INGEST_SQL
