"""Reporting jobs against DuckDB statements and invariants."""

from __future__ import annotations

import pytest

from tillsight.plans import reports

from conftest import duck, duck_rows, spark_rows

CASES = [
    (reports.monthly_spend_by_region, reports.MONTHLY_SPEND_BY_REGION_SQL),
    (reports.weekday_spend_profile, reports.WEEKDAY_SPEND_PROFILE_SQL),
    (reports.monthly_active_customers, reports.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (reports.cohort_retention, reports.COHORT_RETENTION_SQL),
    (reports.purchase_gap_histogram, reports.PURCHASE_GAP_HISTOGRAM_SQL),
    (reports.repeat_purchase_funnel, reports.REPEAT_PURCHASE_FUNNEL_SQL),
]


def _approx(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd_dir, job, sql):
    got = job(spark, odd_dir)
    assert _approx(spark_rows(got)) == _approx(duck_rows(duck(odd_dir), sql, got.columns))


def test_product_monthly_sales(spark, small_dir):
    got = reports.product_monthly_sales(spark, small_dir)
    assert _approx(spark_rows(got)) == _approx(duck_rows(duck(small_dir), reports.PRODUCT_MONTHLY_SALES_SQL, got.columns))


def test_approx_active_within_five_percent(spark, small_dir):
    exact = {r["transaction_month"]: r["active_customers"] for r in reports.monthly_active_customers(spark, small_dir).collect()}
    approx = {r["transaction_month"]: r["active_customers"] for r in reports.approx_monthly_active_customers(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_segment_reports_add_up(spark, small_dir):
    mix = reports.product_mix_by_cluster(spark, small_dir).collect()
    totals = {}
    for r in mix:
        totals[r["cluster"]] = totals.get(r["cluster"], 0) + r["spend_share"]
    assert all(v == pytest.approx(1.0) for v in totals.values())
    share = reports.strategy_revenue_share(spark, small_dir).collect()
    assert sum(r["revenue_share"] for r in share) == pytest.approx(1.0)
    audiences = reports.campaign_audiences(spark, small_dir)
    assert audiences.count() == audiences.select("customer_id").distinct().count()
    trend = reports.segment_size_trend(spark, small_dir).collect()
    per_snapshot = {}
    for r in trend:
        per_snapshot[r["snapshot_date"]] = per_snapshot.get(r["snapshot_date"], 0) + r["share"]
    assert len(per_snapshot) == 24 and all(v == pytest.approx(1.0) for v in per_snapshot.values())
    grid = reports.decile_grid(spark, small_dir).collect()
    assert sum(r["customers"] for r in grid) == sum(r["customers"] for r in share)
    heat = reports.monetary_by_region_cluster(spark, small_dir).collect()
    assert heat and all(r["customers"] <= r["purchases"] for r in heat)
    capita = reports.region_spend_per_capita(spark, small_dir).collect()
    assert {r["region"] for r in capita} <= {"harbor", "lakeside", "highlands", "valley", "coast", "tundra"}


def test_segment_reports_match_sql(spark, small_dir):
    from tillsight.plans import star

    con = duck(small_dir)
    for job, sql in [
        (reports.decile_grid, reports.DECILE_GRID_SQL),
        (reports.strategy_revenue_share, reports.STRATEGY_REVENUE_SHARE_SQL),
        (reports.campaign_audiences, reports.CAMPAIGN_AUDIENCES_SQL),
        (reports.region_spend_per_capita, reports.REGION_SPEND_PER_CAPITA_SQL),
        (reports.monetary_by_region_cluster, reports.MONETARY_BY_REGION_CLUSTER_SQL),
        (reports.product_mix_by_cluster, reports.PRODUCT_MIX_SQL),
        (reports.segment_size_trend, reports.SEGMENT_SIZE_TREND_SQL),
        (star.customer_dimension, star.CUSTOMER_DIMENSION_SQL),
        (star.star_schema_publish, star.FACT_SQL),
        (star.fact_preview, star.FACT_PREVIEW_SQL),
        (star.bi_table_export, star.BI_EXPORT_SQL),
    ]:
        got = job(spark, small_dir)
        assert _approx(spark_rows(got)) == _approx(duck_rows(con, sql, got.columns)), job.__name__
    snaps = __import__("tillsight.plans.features", fromlist=["x"]).rfm_monthly_snapshots(spark, small_dir)
    assert _approx(spark_rows(snaps)) == _approx(duck_rows(con, reports.RFM_MONTHLY_SNAPSHOTS_SQL, snaps.columns))
