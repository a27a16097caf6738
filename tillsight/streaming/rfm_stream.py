"""Per-customer RFM state maintained from the purchase stream.

Each micro-batch is folded into the latest versions of all sales; only the customers it
touches get their features computed again (a re-delivered sale replaces its earlier
version, a version that turns invalid removes the sale). A micro-batch starts from what
the last finished one left, so a restart resumes without recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import DEFAULT, Settings
from tillsight.plans.features import CUSTOMER_FEATURES_SQL
from tillsight.plans import upserts
from tillsight.sources import storage
from tillsight.sources.batches import BatchTables
from tillsight.streaming.common import job_root, read_stream, run_to_end

STATE_COLUMNS = ("customer_id", "monetary", "frequency", "recency", "customer_lifetime", "avg_purchase_interval")


def streaming_rfm_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Consume the feed and return each customer's features as of the as-of date."""
    root = job_dir or job_root(spark, "streaming_rfm_state", output_dir, data_dir)
    state = BatchTables(storage.TableStore(spark, f"{root}/tables"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not state.done(batch_id):
            upserts.upsert_features(state, batch_id, batch, settings)

    stream = read_stream(spark, data_dir, "purchases", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    return upserts.feature_state(state).select(*STATE_COLUMNS)


# DuckDB statement of the final state: the batch features' RFM columns.
STREAMING_RFM_STATE_SQL = f"SELECT {', '.join(STATE_COLUMNS)} FROM ({CUSTOMER_FEATURES_SQL})"
