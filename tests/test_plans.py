"""Plan-level checks: results do not depend on partitioning, no Python in
the row-level plans, filters reach the scan, and windows are partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsight.config import DEFAULT
from tillsight.operators import features as feat
from tillsight.operators import purchases as ops
from tillsight.plans import ingest, segments
from tillsight.sources.tables import read_purchases

from conftest import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_rows_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_purchases(spark, odd_dir)
    few = ingest.clean_purchases(raw.repartition(3))
    many = ingest.clean_purchases(raw.repartition(17, "batch_file"))
    cols = list(ops.CLEAN_COLUMNS)
    assert spark_rows(few, cols) == spark_rows(many, cols)
    a = feat.customer_features(ingest.enriched_purchases(raw.repartition(5)), DEFAULT.dates.as_of)
    b = feat.customer_features(ingest.enriched_purchases(raw.coalesce(1)), DEFAULT.dates.as_of)
    assert spark_rows(a) == spark_rows(b)


def test_row_level_plans_stay_in_the_jvm(spark, small_dir):
    raw = read_purchases(spark, small_dir)
    clean = ingest.clean_purchases(raw)
    assigned = segments.customer_segment_assignment(spark, small_dir)
    scored = segments.score_requests(
        spark.read.parquet(f"{small_dir}/scoring_requests.parquet"), segments.load_latest_model(spark, small_dir)
    )
    for df in (clean, assigned, scored):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_windows_over_rows_are_partitioned(spark, small_dir):
    plan = _plan(ingest.clean_purchases(read_purchases(spark, small_dir)))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith("specifiedwindowframe") and not spec.startswith("ROWS")


def test_dedupe_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(ops.latest_versions(read_purchases(spark, small_dir)))
    below_shuffle = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in below_shuffle


def test_sales_are_dealt_out_before_they_are_sorted(spark, small_dir):
    plan = _plan(ops.latest_versions(read_purchases(spark, small_dir)))
    below_shuffle = plan.split("REPARTITION_BY_COL", 1)[1].split("Window [", 1)[0]
    assert "Scan" in below_shuffle and "Sort" not in below_shuffle


def test_sales_with_many_deliveries_keep_their_latest_version(spark):
    copies = [(1, "A", k % 7, f"file-{k % 3}") for k in range(40)] + [(k, None, 1, "file-1") for k in range(2, 30)] + [(5, "B", 1, "file-1")]
    deliveries = spark.createDataFrame(copies, "txn_id long, customer_id string, ingested_at int, batch_file string")
    raw = deliveries.select("*", *[F.lit(1).alias(c) for c in ops.RAW_COLUMNS if c not in deliveries.columns]).repartition(5)
    expected = sorted([(1, "A", 6, "file-2"), (5, "B", 1, "file-1")] + [(k, None, 1, "file-1") for k in range(2, 30) if k != 5])
    for many in (0, 1, 10, 1000):
        assert sorted(tuple(r) for r in ops.latest_versions(raw, many).select(*deliveries.columns).collect()) == expected


def test_arrival_filter_reaches_the_scan(spark, small_dir):
    raw = read_purchases(spark, small_dir).where(F.col("ingested_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    plan = _plan(raw.select("txn_id"))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThan(ingested_at" in plan
    assert "ReadSchema: struct<txn_id:bigint,ingested_at:timestamp_ntz>" in plan


def test_top_customers_limit_before_shuffle(spark, small_dir):
    plan = _plan(segments.top_customers_by_monetary(spark, small_dir))
    assert "WindowGroupLimit" in plan.split("Exchange", 1)[1]


def test_hot_customers_are_split_in_the_fact_join(spark, small_dir):
    """One customer gets most purchases; adaptive execution splits them and no row is lost."""
    from tillsight.plans import star

    tables = star.star_schema(spark, small_dir)
    hot = tables["clean"].withColumn("customer_id", F.when(F.col("txn_id") % 3 > 0, "CUST-00000").otherwise(F.col("customer_id")))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = hot.repartition(8).join(tables["customer_dimension"], "customer_id")
        assert len(joined.collect()) == hot.count()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
