"""Customer features against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from tillsight.config import DEFAULT
from tillsight.operators import features as feat
from tillsight.plans import features as jobs
from tillsight.plans import ingest

from conftest import duck, duck_rows, spark_rows
from test_ingest import _raw, _rows

COLS = ["customer_id", "monetary", "frequency", "recency", "customer_lifetime"]


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_features_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = jobs.customer_feature_build(spark, folder)
    assert got.columns == list(feat.FEATURE_COLUMNS)
    con = duck(folder)
    assert spark_rows(got, COLS) == duck_rows(con, jobs.CUSTOMER_FEATURES_SQL, COLS)
    expected = {r[0]: r for r in con.sql(jobs.CUSTOMER_FEATURES_SQL).fetchall()}
    std = None
    for row in got.collect():
        exp = expected[row["customer_id"]]
        assert row["avg_purchase_interval"] == pytest.approx(exp[5], rel=1e-12, abs=1e-12)
        std = row["purchase_std_days"]
        assert std == pytest.approx(exp[6], rel=1e-9)


def test_small_case_features(spark):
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
    clean = ingest.enriched_purchases(raw)
    got = {r["customer_id"]: r for r in feat.customer_features(clean, dt.date(2024, 12, 31)).collect()}
    expect = {
        "CUST-00001": (18000, 3, 3, 363, 726),
        "CUST-00002": (50, 1, 184, 0, 0),
        "CUST-00003": (18400, 2, 359, 0, 0),
        "CUST-00004": (5300, 2, 0, 183, 183),
    }
    for cust, (m, f, r, interval, life) in expect.items():
        row = got[cust]
        assert row["monetary"] == Decimal(m)
        assert (row["frequency"], row["recency"], row["customer_lifetime"]) == (f, r, life)
        assert row["avg_purchase_interval"] == interval
        assert row["purchase_std_days"] == pytest.approx(221.794762, abs=1e-6)


def test_sample_std_edge_cases():
    assert feat.sample_std(0, 0, 0) == 0.0
    assert feat.sample_std(1, 5, 25) == 0.0
    assert feat.sample_std(2, 2, 4) == pytest.approx(math.sqrt(2))


def test_train_window_and_snapshots(spark, small_dir):
    con = duck(small_dir)
    train = jobs.rfm_features_train_window(spark, small_dir)
    sql = jobs.CUSTOMER_FEATURES_SQL.replace("FROM clean GROUP BY", "FROM clean WHERE transaction_month < '2024-07' GROUP BY")
    sql = sql.replace("DATE '2024-12-31'", "DATE '2024-06-30'")
    assert spark_rows(train, COLS) == duck_rows(con, sql, COLS)
    snaps = jobs.rfm_monthly_snapshots(spark, small_dir)
    last = snaps.where("snapshot_date = DATE'2024-12-31'")
    full = jobs.clean_features(spark, small_dir)
    assert spark_rows(last, COLS) == spark_rows(full, COLS)
    mid = snaps.where("snapshot_date = DATE'2023-06-30'")
    sql = jobs.CUSTOMER_FEATURES_SQL.replace("FROM clean GROUP BY", "FROM clean WHERE purchase_date <= DATE '2023-06-30' GROUP BY")
    sql = sql.replace("DATE '2024-12-31'", "DATE '2023-06-30'")
    assert spark_rows(mid, COLS) == duck_rows(con, sql, COLS)
    assert snaps.count() == snaps.dropDuplicates(["snapshot_date", "customer_id"]).count()


def test_incremental_merge_equals_full_build(spark, odd_dir):
    merged = jobs.incremental_feature_merge(spark, odd_dir)
    full = jobs.clean_features(spark, odd_dir, DEFAULT)
    cols = list(feat.FEATURE_COLUMNS)
    assert spark_rows(merged, cols) == spark_rows(full, cols)


def test_features_come_from_one_read_of_the_purchases(spark):
    day = lambda d: dt.date(2024, 5, d)
    sales = [("a", day(1), 2), ("a", day(1), 3), ("a", day(5), 1), ("a", day(7), 1), ("b", day(2), 4), (None, day(3), 9)]
    rows = spark.createDataFrame(sales, "customer_id string, purchase_date date, total_spend int")
    found = feat.features_with_moments(rows, day(31))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    columns = ["customer_id", "monetary", "frequency", "recency", "customer_lifetime", "avg_purchase_interval", "gap_squares"]
    assert spark_rows(found, columns) == [("a", 7, 4, 24, 6, 2.0, 20), ("b", 4, 1, 29, 0, 0.0, 0)]
