"""Sales that reach the feed after their month has closed, counted from the stream.

A month closes when the feed brings the first valid sale of a day that lies the
allowance or more after the month's end. Whether a sale is late depends on arrival
times alone, so every micro-batch only records what it saw: the earliest valid
delivery of each sale, and the first arrival for each day of purchase. Both are
minima, so a batch that is applied again after a stop changes nothing, and neither do
batch sizes.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.operators import purchases as ops
from tillsight.plans.ingest import _VALIDITY_BROKEN
from tillsight.sources import storage
from tillsight.streaming.common import job_root, read_stream, run_to_end

ALLOWANCE_DAYS = 30


def first_deliveries(valid: DataFrame) -> DataFrame:
    """(txn_id, arrival): the earliest valid delivery of each sale, with its month and region."""
    arrival = F.struct("ingested_at", "batch_file", F.date_format("purchase_date", "yyyy-MM").alias("transaction_month"), "region")
    return valid.groupBy("txn_id").agg(F.min(arrival).alias("arrival"))


def closing_times(days: DataFrame, settings: Settings, allowance_days: int) -> DataFrame:
    """(transaction_month, closed_at) of each month that has closed, from (purchase_date, seen_at) rows, one per day."""
    start, month = settings.rules.start_date.replace(day=1), F.expr("INTERVAL 1 MONTH")
    last_closed = F.add_months(F.trunc(F.date_sub("purchase_date", allowance_days), "month"), -1)
    closes = F.when(last_closed >= F.lit(start), F.sequence(F.lit(start), last_closed, month))
    months = days.select("seen_at", F.explode(closes).alias("month"))
    return months.groupBy(F.date_format("month", "yyyy-MM").alias("transaction_month")).agg(F.min("seen_at").alias("closed_at"))


def late_sales(firsts: DataFrame, days: DataFrame, settings: Settings, allowance_days: int) -> DataFrame:
    """(transaction_month, region, late_rows) from the records of any number of batches."""
    closed = closing_times(days.groupBy("purchase_date").agg(F.min("seen_at").alias("seen_at")), settings, allowance_days)
    sales = firsts.groupBy("txn_id").agg(F.min("arrival").alias("arrival")).select("arrival.*")
    late = sales.join(F.broadcast(closed), "transaction_month").where("ingested_at > closed_at")  # as many rows as months
    return late.groupBy("transaction_month", "region").agg(F.count(F.lit(1)).alias("late_rows"))


def streaming_region_spend_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT,
    allowance_days: int = ALLOWANCE_DAYS,
    max_files_per_trigger: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Consume the feed and return the late sales per purchase month and region."""
    root = job_dir or job_root(spark, "streaming_region_spend_late_rows", output_dir, data_dir)
    tables = storage.TableStore(spark, f"{root}/tables")

    def record(batch: DataFrame, batch_id: int) -> None:
        valid = ops.accepted(batch, settings.rules).persist()
        tables.write("first_deliveries", first_deliveries(valid))
        tables.write("first_arrivals", valid.groupBy("purchase_date").agg(F.min("ingested_at").alias("seen_at")))
        valid.unpersist()

    run_to_end(read_stream(spark, data_dir, "purchases", max_files_per_trigger).writeStream.foreachBatch(record), f"{root}/checkpoint")
    firsts, days = (storage.read_all_versions(tables, name) for name in ("first_deliveries", "first_arrivals"))
    return late_sales(firsts, days, settings, allowance_days)


# DuckDB statement of the late sales over the raw ``purchases`` view.
LATE_ROWS_SQL = f"""
WITH v AS (SELECT *, date_trunc('month', purchase_date) AS m, lower(trim(region)) AS clean_region FROM purchases WHERE NOT {_VALIDITY_BROKEN}),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, batch_file) = 1),
months AS (SELECT DISTINCT m FROM v),
c AS (SELECT months.m, min(v.ingested_at) AS closed_at FROM months JOIN v ON v.purchase_date >= months.m + INTERVAL 1 MONTH + INTERVAL {ALLOWANCE_DAYS} DAY GROUP BY months.m)
SELECT strftime(f.m, '%Y-%m') AS transaction_month, clean_region AS region, CAST(count(*) AS BIGINT) AS late_rows
FROM f JOIN c USING (m) WHERE f.ingested_at > c.closed_at GROUP BY ALL
"""
