"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tillsight.operators import purchases as ops
from tillsight.plans import features as feature_jobs
from tillsight.plans import ingest, segments
from tillsight.sources.batches import BatchTables
from tillsight.sources.storage import TableStore
from tillsight.sources.tables import SCHEMAS
from tillsight.streaming import ingest_stream, monitor_stream, rfm_stream, scoring_stream, spend_stream

from conftest import spark_rows


def _feed_in_parts(spark, source_dir, parts=4):
    """Copy the purchase table as several files in arrival order, plus the model tables."""
    feed = tempfile.mkdtemp(prefix="run-feed-")
    raw = spark.read.parquet(f"{source_dir}/purchases.parquet")
    ordered = raw.repartitionByRange(parts, "ingested_at").sortWithinPartitions("ingested_at")
    return feed, ordered


def test_stream_ingest_equals_batch_across_restart(spark, odd_dir):
    feed, ordered = _feed_in_parts(spark, odd_dir)
    first = ordered.where(F.col("ingested_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    rest = ordered.where(F.col("ingested_at") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    first.write.parquet(f"{feed}/purchases.parquet")
    job = tempfile.mkdtemp(prefix="run-job-")
    ingest_stream.purchase_stream_ingest(spark, feed, max_files_per_trigger=1, job_dir=job)
    rest.write.mode("append").parquet(f"{feed}/purchases.parquet")
    streamed = ingest_stream.purchase_stream_ingest(spark, feed, max_files_per_trigger=2, job_dir=job)
    batch = ingest.load_clean(spark, odd_dir)
    cols = list(ops.CLEAN_COLUMNS)
    assert spark_rows(streamed, cols) == spark_rows(batch, cols)


def test_rfm_state_equals_batch_features(spark, odd_dir):
    feed, ordered = _feed_in_parts(spark, odd_dir, parts=3)
    ordered.write.parquet(f"{feed}/purchases.parquet")
    state = rfm_stream.streaming_rfm_state(spark, feed, max_files_per_trigger=1, job_dir=tempfile.mkdtemp(prefix="run-job-"))
    full = feature_jobs.clean_features(spark, odd_dir)
    cols = list(rfm_stream.STATE_COLUMNS)
    assert spark_rows(state, cols) == spark_rows(full, cols)


def test_scoring_stream_equals_batch(spark, odd_dir):
    streamed = scoring_stream.scoring_stream(spark, odd_dir)
    batch = segments.score_requests(spark.read.parquet(f"{odd_dir}/scoring_requests.parquet"), segments.load_latest_model(spark, odd_dir))
    assert spark_rows(streamed) == spark_rows(batch, streamed.columns)


def test_late_requests_are_scored_once(spark, small_dir, tmp_path):
    """The oldest requests arrive in the last file, one of them for the second time."""
    requests = spark.read.parquet(f"{small_dir}/scoring_requests.parquet").dropDuplicates(["request_id"])
    late = requests.orderBy("requested_at").limit(3)
    rest = requests.join(late.select("request_id"), "request_id", "left_anti").select(requests.columns)
    folder = str(tmp_path)
    for name in ("segment_models", "segment_centroids"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rest.union(late.limit(1)).coalesce(1).write.parquet(f"{folder}/scoring_requests.parquet")
    scoring_stream.scoring_stream(spark, folder)
    late.coalesce(1).write.mode("append").parquet(f"{folder}/scoring_requests.parquet")
    scored = scoring_stream.scoring_stream(spark, folder)
    assert sorted(r[0] for r in scored.select("request_id").collect()) == sorted(r[0] for r in requests.select("request_id").collect())


def test_quality_monitor_counts(spark, small_dir):
    got = monitor_stream.streaming_quality_monitor(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/purchases.parquet")
    assert got.agg(F.sum("rows")).first()[0] == raw.count()
    repeated = got.agg(F.sum("repeated_rows")).first()[0]
    assert repeated == raw.count() - raw.select("txn_id").distinct().count()


def test_region_spend_closes_months(spark, small_dir):
    got = spend_stream.streaming_region_spend_watermarked(spark, small_dir)
    months = {r["transaction_month"] for r in got.collect()}
    assert months and max(months) < "2024-12"


def test_streams_match_sql(spark, odd_dir):
    from conftest import duck, duck_rows

    con = duck(odd_dir)
    got = monitor_stream.streaming_quality_monitor(spark, odd_dir)
    assert spark_rows(got) == duck_rows(con, monitor_stream.QUALITY_MONITOR_SQL, got.columns)
    scored = scoring_stream.scoring_stream(spark, odd_dir)
    assert spark_rows(scored) == duck_rows(con, scoring_stream.SCORING_STREAM_SQL, scored.columns)


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_a_stop_after_any_write_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, writes):
    """The second batch moves sale 2 to another customer; the job stops before its n-th write of a table and runs again."""
    schema = SCHEMAS["purchases"]
    day, price = dt.date(2024, 3, 1), Decimal("20.00")
    sale = lambda k, customer, hour: (k, customer, day, "tea", "north", 1, price, dt.datetime(2024, 3, 2, hour), "f")
    feed = f"{tmp_path}/purchases.parquet"
    spark.createDataFrame([sale(1, "a", 1), sale(2, "a", 1), sale(3, "b", 1)], schema).coalesce(1).write.parquet(feed)
    job = f"{tmp_path}/job"
    ingest_stream.purchase_stream_ingest(spark, str(tmp_path), job_dir=job)
    spark.createDataFrame([sale(2, "b", 5), sale(4, "a", 5)], schema).coalesce(1).write.mode("append").parquet(feed)
    left, write = [writes], TableStore.write

    def stop(action):
        def run(*args, **kwargs):
            left[0] -= 1
            if not left[0]:
                raise RuntimeError("stopped for the test")
            return action(*args, **kwargs)

        return run

    monkeypatch.setattr(TableStore, "write", stop(write))
    if writes > 3:  # after all tables: at the marker of the batch
        monkeypatch.setattr(TableStore, "write", write)
        monkeypatch.setattr(BatchTables, "finish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
    with pytest.raises(Exception, match="stopped for the test"):
        ingest_stream.purchase_stream_ingest(spark, str(tmp_path), job_dir=job)
    monkeypatch.undo()
    again = ingest_stream.purchase_stream_ingest(spark, str(tmp_path), job_dir=job)
    cols = list(ops.CLEAN_COLUMNS)
    assert spark_rows(again, cols) == spark_rows(ingest.load_clean(spark, str(tmp_path)), cols)
    assert sorted((r["txn_id"], r["customer_id"]) for r in again.collect()) == [(1, "a"), (2, "b"), (3, "b"), (4, "a")]


def test_day_counts_are_computed_in_several_tasks(spark, tmp_path):
    def task(batches):
        yield from (pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()]}) for _ in batches)

    tables = TableStore(spark, str(tmp_path))
    monitor_stream._snapshot_writer(tables, "day_counts")(spark.range(0, 4, 1, 4).mapInArrow(task, "task long"), 0)
    assert sorted(r.task for r in tables.read("day_counts").collect()) == [0, 1, 2, 3]
