"""Upserts of newly arrived purchases into stored state.

The state is the latest version of every sale, and a table derived from it per
customer: clean rows or features. A batch can touch the customer of each new version
and of the version it replaces; only their rows are computed again, the others are
copied. All of it starts from what the last finished batch left, so applying a batch
again after a stop gives the same state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import Settings
from tillsight.operators import features as feat
from tillsight.operators import purchases as ops
from tillsight.operators.sequence import purchase_sequence
from tillsight.plans.ingest import CLEAN_SCHEMA
from tillsight.sources.batches import BatchTables
from tillsight.sources.tables import PURCHASES_SCHEMA

FEATURE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("monetary", T.DecimalType(38, 2)),
        T.StructField("frequency", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("customer_lifetime", T.IntegerType()),
        T.StructField("avg_purchase_interval", T.DoubleType()),
        T.StructField("gap_squares", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(list(PURCHASES_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def merge_versions(state: BatchTables, batch_id: int, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold raw deliveries into the latest versions of all sales; return these and the affected customers."""
    incoming = ops.latest_versions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    before = state.read("sale_versions", PURCHASES_SCHEMA)
    replaced = before.join(incoming.select("txn_id"), "txn_id", "left_semi")
    affected = replaced.select("customer_id").union(incoming.select("customer_id")).where("customer_id is not null").distinct()
    affected = affected.persist(StorageLevel.MEMORY_AND_DISK)
    versions = state.write(batch_id, "sale_versions", ops.latest_versions(before.unionByName(incoming)), PURCHASES_SCHEMA)
    affected.count()
    incoming.unpersist()
    return versions, affected


def upsert_clean_rows(state: BatchTables, batch_id: int, raw: DataFrame, settings: Settings) -> None:
    """Fold deliveries into the clean table and the quarantine."""
    versions, affected = merge_versions(state, batch_id, raw)
    rows = ops.enrich(ops.accepted(versions.join(affected, "customer_id", "left_semi"), settings.rules), settings.adjustment)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    recomputed = purchase_sequence(rows, settings.sequence).select(*ops.CLEAN_COLUMNS)
    kept = state.read("clean_purchases", CLEAN_SCHEMA).join(affected, "customer_id", "left_anti").select(*ops.CLEAN_COLUMNS)
    state.write(batch_id, "clean_purchases", kept.unionByName(recomputed), CLEAN_SCHEMA)
    state.write(batch_id, "purchase_quarantine", ops.rejected(versions, settings.rules), QUARANTINE_SCHEMA)
    state.finish(batch_id)
    rows.unpersist()
    affected.unpersist()


def upsert_features(state: BatchTables, batch_id: int, raw: DataFrame, settings: Settings) -> None:
    """Fold deliveries into the per-customer feature state."""
    versions, affected = merge_versions(state, batch_id, raw)
    rows = ops.enrich(ops.accepted(versions.join(affected, "customer_id", "left_semi"), settings.rules), settings.adjustment)
    recomputed = feat.features_with_moments(rows, settings.dates.as_of).select(*FEATURE_STATE_SCHEMA.fieldNames())
    kept = state.read("customer_feature_state", FEATURE_STATE_SCHEMA).join(affected, "customer_id", "left_anti")
    state.write(batch_id, "customer_feature_state", kept.unionByName(recomputed), FEATURE_STATE_SCHEMA)
    state.finish(batch_id)
    affected.unpersist()


def feature_state(state: BatchTables) -> DataFrame:
    return state.read("customer_feature_state", FEATURE_STATE_SCHEMA)
