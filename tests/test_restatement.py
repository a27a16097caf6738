"""Restated spend against one report per month end over the rows known by then."""

from __future__ import annotations

import calendar
import datetime as dt

from tillsight.plans import reports, restatement

from conftest import duck


def month_ends():
    return [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in (2023, 2024) for m in range(1, 13)]


def spend_known_by(con, end):
    """{(month, region): (purchases, spend)} from the rows that arrived before the end of a day."""
    con.execute(f"CREATE OR REPLACE VIEW purchases AS SELECT * FROM feed WHERE ingested_at < DATE '{end + dt.timedelta(days=1)}'")
    rows = con.sql(f"SELECT transaction_month, region, purchases, spend FROM ({reports.MONTHLY_SPEND_BY_REGION_SQL})").fetchall()
    return {(month, region): (n, spend) for month, region, n, spend in rows}


def test_every_report_equals_one_over_the_rows_known_by_then(spark, odd_dir):
    con = duck(odd_dir)
    con.execute(f"CREATE VIEW feed AS SELECT * FROM read_parquet('{odd_dir}/purchases.parquet')")
    final = spend_known_by(con, dt.date(2999, 1, 1))
    expected, before = {}, {}
    for end in month_ends():
        now = spend_known_by(con, end)
        for cell, (n, spend) in now.items():
            change = spend - before[cell][1] if cell in before else 0
            expected[(end, *cell)] = (n, spend, change, final.get(cell, (0, 0))[1])
        before = now
    got = restatement.spend_restatement(spark, odd_dir).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected
    assert any(r["change"] for r in got)


def test_empty_feed_has_no_reports(spark, odd_dir):
    raw = restatement.read_purchases(spark, odd_dir).limit(0)
    assert restatement.restated_spend(raw).collect() == []
