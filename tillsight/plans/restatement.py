"""How reported monthly spend changes as late sales and new versions of sales arrive.

Each version of a sale counts from the month end after its arrival until a newer
version replaces it. So a version gives at most two changes, one when it enters
the reports and one when it leaves them, and running sums of the changes per month
and region give all reports at once, without computing any of them from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, Settings
from tillsight.operators import purchases as ops
from tillsight.sources import storage
from tillsight.sources.tables import read_purchases

AMOUNT = "decimal(38,2)"


def version_changes(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(report_date, transaction_month, region, purchases, spend): what each version of a sale adds to or takes from the reports."""
    first = F.last_day(F.lit(settings.rules.start_date))
    order = ["ingested_at", "batch_file"] + [c for c in ops.RAW_COLUMNS if c not in ("txn_id", "ingested_at", "batch_file")]
    newer = Window.partitionBy("txn_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    versions = (
        raw.withColumn("_from", F.greatest(F.last_day(F.col("ingested_at").cast("date")), first))
        .withColumn("_until", F.lead("_from").over(newer))
        .where(F.col("_until").isNull() | (F.col("_until") > F.col("_from")))
    )
    sales = ops.enrich(ops.accepted(versions, settings.rules), settings.adjustment)
    spend = F.col("total_spend")
    enters = F.struct(F.col("_from").alias("report_date"), F.lit(1).alias("purchases"), spend.alias("spend"))
    leaves = F.struct(F.col("_until").alias("report_date"), F.lit(-1).alias("purchases"), (-spend).alias("spend"))
    changes = F.explode(F.array(enters, leaves)).alias("_change")
    return sales.select("transaction_month", "region", changes).select("transaction_month", "region", "_change.*").where("report_date is not null")


def restated_spend(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per month end, sales month and region with a sale in the report of that day.

    ``change`` compares with the report one month end earlier and is 0 where that
    has no sale of the month and region. ``final_spend`` counts the whole feed.
    """
    rules = settings.rules
    cell = ["transaction_month", "region"]
    added = version_changes(raw, settings).groupBy("report_date", *cell).agg(F.sum("purchases").alias("purchases"), F.sum("spend").cast(AMOUNT).alias("spend"))
    added = storage.cut_lineage(added)
    months = F.sequence(F.trunc(F.lit(rules.start_date), "month"), F.lit(rules.end_date), F.expr("interval 1 month"))
    unchanged = added.select(*cell).distinct().select(
        F.explode(F.transform(months, F.last_day)).alias("report_date"), *cell, F.lit(0).cast("long").alias("purchases"), F.lit(0).cast(AMOUNT).alias("spend")
    )
    changes = added.unionByName(unchanged).groupBy("report_date", *cell).agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"))
    reports = Window.partitionBy(*cell).orderBy("report_date")
    so_far = reports.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known_before = F.lag("purchases", 1, 0).over(reports) > 0
    return (
        changes.withColumn("final_spend", F.sum("spend").over(Window.partitionBy(*cell)).cast(AMOUNT))
        .withColumn("_added", F.col("spend"))
        .withColumn("purchases", F.sum("purchases").over(so_far))
        .withColumn("spend", F.sum("spend").over(so_far).cast(AMOUNT))
        .withColumn("change", F.when(known_before, F.col("_added")).otherwise(F.lit(0)).cast(AMOUNT))
        .where((F.col("purchases") > 0) & (F.col("report_date") <= F.last_day(F.lit(rules.end_date))))
        .select("report_date", *cell, "purchases", "spend", "change", "final_spend")
    )


def spend_restatement(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write and return the spend per month and region as reported at each month end."""
    tables = storage.store(spark, output_dir)
    tables.write("spend_restatement", restated_spend(read_purchases(spark, data_dir), settings))
    return tables.read("spend_restatement")
