"""Where jobs keep their outputs and cut lineage.

Published tables are versioned: every write goes to a fresh version folder
and becomes visible only when a commit marker naming it is created, so a
reader never sees a half-written table and a failed write leaves the
previous version readable. Nothing is ever deleted: "replacing" a table
means committing a newer version.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.tillsight.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Spark trims values by default, but ids are compared exactly.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local-mode session without the setting a fresh temporary folder is
    used; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tillsight-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Root folder for published tables: argument, setting, or checkpoint dir."""
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir(spark)  # the latter differs between sessions
    return shared.rstrip("/") + "/tillsight-output"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return the copy.

    Used where a result feeds several later jobs that must see identical
    rows (for example numbering that depends on partition layout).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet/CSV/text tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit(self, name: str, version: str) -> None:
        fs, path = _hadoop_fs(self.spark, f"{self.table_dir(name)}/_commits/{version}")
        stream = fs.create(path, False)
        stream.close()

    def versions(self, name: str) -> list[str]:
        fs, path = _hadoop_fs(self.spark, f"{self.table_dir(name)}/_commits")
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def latest_path(self, name: str) -> str | None:
        versions = self.versions(name)
        if not versions:
            return None
        return f"{self.table_dir(name)}/v/{versions[-1]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        options: dict[str, str] | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and commit it."""
        version = new_version()
        path = f"{self.table_dir(name)}/v/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.format(fmt).save(path)
        self._commit(name, version)
        return path

    def read(self, name: str, *, fmt: str = "parquet", schema=None, options=None) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load(path)


def read_all_versions(tables: TableStore, name: str) -> DataFrame:
    """Union of every committed version of an append-style table."""
    paths = [f"{tables.table_dir(name)}/v/{v}" for v in tables.versions(name)]
    if not paths:
        raise FileNotFoundError(f"table {name} has no committed version in {tables.root}")
    return tables.spark.read.parquet(*paths)


def store(spark: SparkSession, output_dir: str | None = None) -> TableStore:
    return TableStore(spark, output_root(spark, output_dir))
