"""Offers, segment history, key refresh, retraining, acceptance and late sales: hand-worked cases and SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.config import FEATURES
from tillsight.plans import history, ingest, modeling, star
from tillsight.streaming import late_sales

from conftest import duck, duck_rows, spark_rows


def test_periods_join_unbroken_runs(spark):
    ends = [dt.date(2024, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30), (5, 31))]
    rows = [("a", day, cluster) for day, cluster in zip(ends, (1, 1, 2, 1, 1))] + [("b", ends[4], 0)]
    got = history.validity_periods(spark.createDataFrame(rows, "customer_id string, snapshot_date date, cluster int"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        ("a", ends[0], ends[2], 1, None), ("a", ends[2], ends[3], 2, 1), ("a", ends[3], None, 1, 2), ("b", ends[4], None, 0, None),
    ]


def test_history_matches_sql(spark, odd_dir):
    got = history.customer_segment_history(spark, odd_dir)
    rows = sorted(map(str, (tuple(r) for r in got.collect())))
    names = duck(odd_dir).sql(history.CUSTOMER_SEGMENT_HISTORY_SQL).select(*got.columns)
    assert rows == sorted(map(str, names.fetchall()))


def test_published_keys_survive_a_refresh(spark, odd_dir):
    refreshed = star.star_schema_refresh(spark, odd_dir)
    full = star.star_schema_publish(spark, odd_dir)
    others = [c for c in full.columns if c not in ("customer_dim_id", "product_id", "region_id")]
    assert sorted(map(str, refreshed.select(others).collect())) == sorted(map(str, full.select(others).collect()))
    cutoff = F.lit("2024-07-01").cast("timestamp_ntz")
    raw = ingest.read_purchases(spark, odd_dir)
    old = sorted(r[0] for r in ingest.enriched_purchases(raw.where(F.col("ingested_at") < cutoff)).select("customer_id").distinct().collect())
    every = sorted(r[0] for r in ingest.enriched_purchases(raw).select("customer_id").distinct().collect())
    new = [c for c in every if c not in set(old)]
    want = {c: 3000 + k for k, c in enumerate(old + new)}
    assert new and all(want[r["customer_id"]] == r["customer_dim_id"] for r in refreshed.select("customer_id", "customer_dim_id").distinct().collect())


def test_newcomers_are_numbered_above_all_known_keys(spark):
    known = spark.createDataFrame([("b", 1000), ("gone", 1007)], "product string, product_id long")
    members = spark.createDataFrame([("b", 2), ("z", 1), ("a", 3)], "product string, first long")
    got = star.numbered(members, ["first"], "product_id", 1000, known)
    assert {tuple(r) for r in got.collect()} == {("b", 1000), ("gone", 1007), ("z", 1008), ("a", 1009)}


def test_trained_clusters_take_the_numbers_of_their_partners():
    overlaps = [(0, 2, 50), (1, 2, 50), (1, 0, 50), (0, 0, 10), (3, 1, 5), (3, 4, 9), (0, 5, 5), (1, 3, 5)]
    assert modeling.carried_numbers(overlaps, [0, 1, 2, 3]) == {2: 0, 0: 1, 4: 3, 1: 4, 3: 5, 5: 6}


def test_retraining_only_renumbers(spark, small_dir):
    rows = modeling.segment_model_retrain(spark, small_dir).collect()
    pairs = {(r["trained_cluster"], r["cluster"]) for r in rows}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) and len(rows) > 100


def test_order_buyers_are_segmented_as_given(spark, small_dir):
    got = modeling.order_history_segmentation(spark, small_dir).toPandas()
    orders = spark.read.parquet(f"{small_dir}/orders.parquet").toPandas()
    assert len(got) == orders["o_custkey"].nunique()
    assert got["monetary"].sum() == pytest.approx(float(orders["o_totalprice"].astype(float).sum())) and got["recency"].min() == 0
    x = got[list(FEATURES)].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.array([z[got["cluster"] == c].mean(axis=0) for c in sorted(set(got["cluster"]))])
    distance = ((z[:, None] - means[None]) ** 2).sum(axis=2)
    assert 4 <= len(means) <= 7 and (distance[np.arange(len(z)), got["cluster"]] <= distance.min(axis=1) + 1e-9).all()


def test_late_sales_do_not_depend_on_batches_or_stops(spark, odd_dir):
    want = duck_rows(duck(odd_dir), late_sales.LATE_ROWS_SQL, ["transaction_month", "region", "late_rows"])
    assert want and spark_rows(late_sales.streaming_region_spend_late_rows(spark, odd_dir)) == want
    feed, job = tempfile.mkdtemp(prefix="run-feed-"), tempfile.mkdtemp(prefix="run-job-")
    raw = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    first = F.col("ingested_at") < F.lit("2024-03-01").cast("timestamp_ntz")
    raw.where(first).repartitionByRange(3, "ingested_at").write.parquet(f"{feed}/purchases.parquet")
    late_sales.streaming_region_spend_late_rows(spark, feed, max_files_per_trigger=1, job_dir=job)
    raw.where(~first).coalesce(1).write.mode("append").parquet(f"{feed}/purchases.parquet")
    assert spark_rows(late_sales.streaming_region_spend_late_rows(spark, feed, job_dir=job)) == want
