"""Star schema jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.plans import star

from conftest import duck, duck_rows, spark_rows


def test_bin_label_small_cases(spark):
    cases = [
        (list(range(1, 12)), [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]),
        ([1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5], [0, 0, 0, 0, 0, 1, 1, 2, 2, 3, 3]),
        ([0, 100], [0, 9]),
        ([7, 7, 7], [None, None, None]),
    ]
    for values, labels in cases:
        df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
        edges = ranking.exact_quantile_edges(df, "v")
        got = [r[0] for r in df.orderBy("i").select(ranking.bin_label(F.col("v"), edges)).collect()]
        assert got == labels


def test_positions_and_order_statistics_across_partitions(spark):
    df = spark.range(0, 5000).select(F.format_string("K%07d", (F.col("id") * 7919) % 5000).alias("k"))
    placed = ranking.dense_positions(df.repartition(7), ["k"], "pos")
    rows = placed.orderBy("k").collect()
    assert [r["pos"] for r in rows] == list(range(5000))
    values = spark.range(0, 3000).select(((F.col("id") * 37) % 1000).cast("double").alias("v"))
    stats = ranking.order_statistics(values, "v", {0, 1499, 2999})
    ordered = sorted(((i * 37) % 1000) for i in range(3000))
    assert stats == {0: ordered[0], 1499: ordered[1499], 2999: ordered[2999]}


def test_deciles_match_sql_and_qcut(spark, small_dir):
    got = star.rfm_deciles(spark, small_dir)
    cols = ["customer_id", "recency_decile", "frequency_decile", "monetary_decile"]
    assert spark_rows(got, cols) == duck_rows(duck(small_dir), star.RFM_DECILES_SQL, cols)
    feats = pd.DataFrame(star.clean_features(spark, small_dir).toPandas())
    labels = {r["customer_id"]: r for r in got.collect()}
    codes = pd.qcut(feats["recency"].astype(float), q=10, labels=False, duplicates="drop")
    mismatched = sum(labels[c]["recency_decile"] != int(v) for c, v in zip(feats["customer_id"], codes))
    assert mismatched == 0


def test_approx_deciles_within_band(spark, small_dir):
    exact = {r["customer_id"]: r for r in star.rfm_deciles(spark, small_dir).collect()}
    approx = {r["customer_id"]: r for r in star.approx_rfm_deciles(spark, small_dir).collect()}
    for cust, row in exact.items():
        for c in ("recency_decile", "frequency_decile", "monetary_decile"):
            if row[c] is not None:
                assert abs(row[c] - approx[cust][c]) <= 1


def test_dimensions_match_sql(spark, small_dir):
    con = duck(small_dir)
    products = star.product_dimension(spark, small_dir)
    assert spark_rows(products) == duck_rows(con, star.PRODUCT_DIMENSION_SQL, products.columns)
    regions = star.region_dimension(spark, small_dir)
    assert spark_rows(regions) == duck_rows(con, star.REGION_DIMENSION_SQL, regions.columns)
    audit = star.region_row_loss_audit(spark, small_dir)
    assert spark_rows(audit) == duck_rows(con, star.REGION_ROW_LOSS_SQL, audit.columns)


def test_star_schema_consistency(spark, small_dir):
    fact = star.star_schema_publish(spark, small_dir)
    assert fact.columns == list(star.FACT_COLUMNS)
    audit = star.region_row_loss_audit(spark, small_dir).collect()
    kept = sum(r["purchase_rows"] - r["dropped_rows"] for r in audit)
    assert fact.count() == kept
    dim = star.customer_dimension(spark, small_dir).collect()
    ids = sorted(r["customer_dim_id"] for r in dim)
    assert ids == list(range(3000, 3000 + len(dim)))
    by_id = sorted(dim, key=lambda r: r["customer_id"])
    assert [r["customer_dim_id"] for r in by_id] == ids
    preview = star.fact_preview(spark, small_dir).collect()
    first = fact.orderBy("customer_id", "purchase_number").limit(5).collect()
    assert [r["txn_id"] for r in preview] == [r["txn_id"] for r in first]
    counts = {r["table_name"]: r["row_count"] for r in star.bi_table_export(spark, small_dir).collect()}
    assert counts["Transactions"] == kept and counts["Customer_Segments"] == len(dim)


def test_many_edges_match_single_column_edges(spark):
    df = spark.range(0, 2000).select(
        ((F.col("id") * 13) % 97).alias("a"), ((F.col("id") * 7919) % 1999).cast("double").alias("b")
    )
    many = ranking.exact_quantile_edges_many(df, ["a", "b"])
    assert many["a"] == ranking.exact_quantile_edges(df, "a")
    assert many["b"] == ranking.exact_quantile_edges(df, "b")
    expected = np.quantile(np.array([(i * 7919) % 1999 for i in range(2000)], dtype=float), ranking.DECILES)
    assert many["b"] == pytest.approx(expected.tolist())
    nothing = df.withColumn("c", F.lit(None).cast("double"))
    assert ranking.exact_quantile_edges_many(nothing, ["a", "c"]) == {"a": many["a"], "c": None}
    assert ranking.exact_quantile_edges(nothing.limit(0), "a") is None
