"""Ingest jobs against independent DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, SequenceSplit, Settings
from tillsight.operators import purchases as ops
from tillsight.plans import ingest
from tillsight.sources.tables import PURCHASES_SCHEMA

from conftest import duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_clean_purchases_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    out = ingest.purchase_ingest(spark, folder)
    cols = list(ops.CLEAN_COLUMNS)
    assert out.columns == cols
    expected = duck_rows(duck(folder), ingest.CLEAN_PURCHASES_SQL, cols)
    assert spark_rows(out, cols) == expected


def test_quarantine_and_clean_cover_every_sale(spark, odd_dir):
    quarantine = ingest.purchase_quarantine(spark, odd_dir)
    cols = quarantine.columns
    assert spark_rows(quarantine, cols) == duck_rows(duck(odd_dir), ingest.QUARANTINE_SQL, cols)
    clean = ingest.load_clean(spark, odd_dir)
    raw_ids = spark.read.parquet(f"{odd_dir}/purchases.parquet").select("txn_id").distinct().count()
    assert clean.count() + quarantine.count() == raw_ids
    assert clean.join(quarantine, "txn_id").count() == 0


def test_quality_report_matches_sql(spark, odd_dir):
    report = ingest.purchase_quality_report(spark, odd_dir)
    cols = ["rule_order", "rule", "violations", "passed"]
    assert spark_rows(report, cols) == duck_rows(duck(odd_dir), ingest.QUALITY_REPORT_SQL, cols)
    with pytest.raises(ingest.QualityGateError, match="duplicate_rows"):
        ingest.purchase_quality_gate(spark, odd_dir)


def _rows(spark, rows):
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def _raw(txn, cust, day, product="Laptop", region="West", units=5, price="1000", at=None, batch="f1"):
    return (
        txn,
        cust,
        day,
        product,
        region,
        units,
        Decimal(price) if price is not None else None,
        at or dt.datetime(2024, 1, 1, 12, 0),
        batch,
    )


def test_small_case_enrichment(spark):
    # Made-up sales for the test; expected values worked by hand.
    d = dt.date
    raw = _rows(
        spark,
        [
            _raw(1, "CUST-00001", d(2023, 1, 2), "Laptop", "West", 5, "1000"),
            _raw(2, "CUST-00001", d(2023, 7, 15), "Tablet", "South", 10, "400"),
            _raw(3, "CUST-00001", d(2024, 12, 28), "Monitor", "West", 19, "200"),
            _raw(4, "CUST-00002", d(2024, 6, 30), "Headphones", "East", 1, "50"),
            _raw(5, "CUST-00003", d(2024, 1, 7), "Smartphone", "North", 3, "600"),
            _raw(6, "CUST-00003", d(2024, 1, 7), "Laptop", "North", 5, "2000"),
            _raw(7, "CUST-00004", d(2024, 7, 1), "Tablet", "East", 1, "300"),
            _raw(8, "CUST-00004", d(2024, 12, 31), "Monitor", "South", 30, "100"),
        ],
    )
    got = {r["txn_id"]: r for r in ingest.clean_purchases(raw).collect()}
    expect = {
        1: (0, 1, 6, 6000, 1, None),
        2: (5, 0, 10, 4000, 2, 194),
        3: (5, 1, 40, 8000, 3, 532),
        4: (6, 0, 1, 50, 1, None),
        5: (6, 1, 4, 2400, 1, None),
        6: (6, 1, 8, 16000, 2, 0),
        7: (0, 0, 1, 300, 1, None),
        8: (1, 1, 50, 5000, 2, 183),
    }
    for txn, (dow, hol, units, spend, number, gap) in expect.items():
        row = got[txn]
        assert (row["day_of_week"], row["is_holiday"], row["units"]) == (dow, hol, units)
        assert row["total_spend"] == Decimal(spend)
        assert (row["purchase_number"], row["days_since_last_purchase"]) == (number, gap)
        assert row["product"] == row["product"].lower()


def test_latest_version_and_text_normalization(spark):
    # Made-up re-deliveries: a later arrival replaces the earlier version.
    d = dt.date(2024, 3, 4)
    early = dt.datetime(2024, 3, 4, 10)
    late = dt.datetime(2024, 3, 6, 10)
    raw = _rows(
        spark,
        [
            _raw(10, "CUST-1", d, " LAPTOP ", "west", 2, "100", early, "a"),
            _raw(10, "CUST-1", d, "Laptop", "West  ", 3, "100", late, "a"),
            _raw(10, "CUST-1", d, "Laptop", "West", 4, "100", late, "b"),
            _raw(11, "CUST-1", d, "Laptop", "West", 4, "1", late, "b"),
            _raw(12, "CUST-1", d, "Laptop", "West", 4, "100", late, "b"),
            _raw(12, "CUST-1", d, "Laptop", "West", 4, "1", early, "z"),
        ],
    )
    clean = {r["txn_id"]: r for r in ingest.clean_purchases(raw).collect()}
    assert set(clean) == {10, 12}
    assert clean[10]["units"] == 4 and clean[10]["product"] == "laptop" and clean[10]["region"] == "west"
    reasons = {r["txn_id"]: r["reason"] for r in ingest.quarantine_rows(raw).collect()}
    assert reasons == {11: "bad_price"}


def test_hot_day_split_keeps_numbering(spark):
    # Made-up hot customer: many same-day sales force the day to be split.
    d = dt.date(2024, 5, 1)
    rows = [_raw(i, "CUST-00000", d + dt.timedelta(days=i % 3), units=1, price="20") for i in range(1, 400)]
    rows += [_raw(1000 + i, f"CUST-{i:05d}", d, units=1, price="20") for i in range(1, 20)]
    raw = _rows(spark, rows)
    tiny = Settings(sequence=SequenceSplit(max_rows_per_group=7))
    split = ingest.clean_purchases(raw, tiny).select("txn_id", "purchase_number", "days_since_last_purchase")
    plain = ingest.clean_purchases(raw, DEFAULT).select("txn_id", "purchase_number", "days_since_last_purchase")
    assert sorted(split.collect()) == sorted(plain.collect())
    hot = plain.join(raw.select("txn_id", "customer_id"), "txn_id").where(F.col("customer_id") == "CUST-00000")
    assert sorted(r[0] for r in hot.select("purchase_number").collect()) == list(range(1, 400))


@pytest.mark.parametrize(
    "job,sql",
    [
        (ingest.feed_file_quality, ingest.FEED_FILE_QUALITY_SQL),
        (ingest.redelivery_report, ingest.REDELIVERY_REPORT_SQL),
        (ingest.late_arrival_report, ingest.LATE_ARRIVAL_REPORT_SQL),
        (ingest.uplift_impact_by_month, ingest.UPLIFT_IMPACT_BY_MONTH_SQL),
        (ingest.temporal_split, ingest.TEMPORAL_SPLIT_SQL),
    ],
    ids=["feed_file_quality", "redelivery_report", "late_arrival_report", "uplift_impact_by_month", "temporal_split"],
)
def test_feed_reports_match_sql(spark, odd_dir, job, sql):
    got = job(spark, odd_dir)
    rounded = lambda rows: [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    assert rounded(spark_rows(got)) == rounded(duck_rows(duck(odd_dir), sql, got.columns))
