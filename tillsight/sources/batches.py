"""Tables that a stream of batches keeps up to date, safe to stop at any point.

Every batch writes its tables in full, to folders of its own, from what the last
finished batch left. A batch is finished once its marker stands, and the markers decide
what is read. So a batch that was stopped after any write is simply applied again, from
the same start. Tables that no later batch needs are deleted, if this object wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillsight.sources.storage import TableStore, _hadoop_fs


class BatchTables:
    def __init__(self, tables: TableStore):
        self.tables = tables
        self.written: dict[str, list[str]] = {}

    def finished(self) -> list[str]:
        return self.tables.versions("_finished")

    def done(self, batch_id: int) -> bool:
        return _folder(batch_id) in self.finished()

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The table as the last finished batch left it; empty before the first."""
        finished = self.finished()
        if not finished:
            return self.tables.spark.createDataFrame([], schema)
        return self.tables.read(f"{finished[-1]}/{name}", schema=schema)

    def write(self, batch_id: int, name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """Write a table of a batch and return it as stored."""
        path = self.tables.write(f"{_folder(batch_id)}/{name}", rows.select(*schema.fieldNames()))
        self.written.setdefault(_folder(batch_id), []).append(path)
        return self.tables.spark.read.schema(schema).parquet(path)

    def finish(self, batch_id: int) -> None:
        """Make the batch's tables the current ones; those of the batch before stay for readers that still use them."""
        self.tables._commit("_finished", _folder(batch_id))
        for folder in self.finished()[:-2]:
            for path in self.written.pop(folder, []):
                fs, place = _hadoop_fs(self.tables.spark, path)
                fs.delete(place, True)


def _folder(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"
