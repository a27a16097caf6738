"""Shared pieces of the streaming jobs: sources, checkpoints, batch commits.

Progress lives in each query's checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources import storage
from tillsight.sources.tables import SCHEMAS, table_path


def source_pattern(data_dir: str, name: str) -> str:
    """A glob matching the table's file or folder, as the file stream source needs."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_pattern(data_dir, name))


def event_time(col: str) -> F.Column:
    """Zone-less times as session timestamps, the type watermarks require."""
    return F.col(col).cast("timestamp")


def job_root(spark: SparkSession, name: str, output_dir: str | None, data_dir: str) -> str:
    """Stable folder of one streaming job over one source: rerunning resumes it."""
    source = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{storage.output_root(spark, output_dir)}/streams/{name}-{source}"


def run_to_end(writer, checkpoint: str) -> None:
    """Consume everything available now, then stop; resumable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
