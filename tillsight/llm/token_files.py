"""Token ids of a corpus in fixed-width bit-packed binary files.

Every id takes the minimum number of bits for its vocabulary. A file holds:

- header, five unsigned 64-bit integers: magic number, bits per id, documents,
  ids, ids per block
- documents: signed 64-bit doc_id of each, then the unsigned 64-bit position
  at which the ids of each end
- block offsets: unsigned 64-bit byte position of each block in the file
- blocks of ids, lowest bit first

All numbers are little-endian. Any block can be read and unpacked on its own, so
a reader reaches position ``n`` through block ``n // ids per block``.

Tasks write files under names of their own, and a manifest lists the files that
count. A task that runs again after a lost executor leaves an unlisted file, which
readers never see.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.corpus import id_and_text, read_corpus
from tillsight.llm.tokenizer import default_vocabulary, encoder, read_vocabulary
from tillsight.sources.shipping import ship_package
from tillsight.sources.storage import new_version, output_root

MAGIC = 0x31534449534B4F54  # "TOKSIDS1"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 24
END_ID = 0
MANIFEST = "part int, number int, file string, documents long, ids long"
UNSIGNED = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side in ``bits`` bits each, lowest bit first."""
    if bits in UNSIGNED:  # plain machine integers have this very layout
        return ids.astype(UNSIGNED[bits]).tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a block, as little-endian unsigned 32-bit integers."""
    if bits in UNSIGNED:
        return np.frombuffer(packed, UNSIGNED[bits], count).astype("<u4")
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by path or URI, ``file:/x`` included."""
    if uri.startswith("file:"):
        uri = uri[5:]
    return (fs.LocalFileSystem(), "/" + uri.strip("/")) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_file(uri: str, name: str, doc_ids: list[int], ends: list[int], ids: np.ndarray, bits: int) -> None:
    blocks = [pack(ids[k : k + BLOCK_IDS], bits) for k in range(0, len(ids), BLOCK_IDS)]
    head = 40 + 16 * len(doc_ids) + 8 * len(blocks)
    offsets = head + np.cumsum([0, *map(len, blocks)])[:-1]
    files, folder = file_system(uri)
    files.create_dir(folder)
    with files.open_output_stream(f"{folder}/{name}") as out:
        out.write(np.array([MAGIC, bits, len(doc_ids), len(ids), BLOCK_IDS], "<u8").tobytes())
        out.write(np.array(doc_ids, "<i8").tobytes() + np.array(ends, "<u8").tobytes() + offsets.astype("<u8").tobytes())
        for block in blocks:
            out.write(block)


class TokenFile(NamedTuple):
    """An open file: its tables in memory, its blocks read on demand."""

    source: pa.NativeFile
    bits: int
    count: int
    block_ids: int
    doc_ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions start to stop - 1."""
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        parts = []
        for k in range(first, last):
            count = min(self.block_ids, self.count - k * self.block_ids)
            self.source.seek(int(self.offsets[k]))
            parts.append(unpack(self.source.read(-(-count * self.bits // 8)), self.bits, count))
        ids = np.concatenate(parts) if parts else np.empty(0, "<u4")
        return ids[start - first * self.block_ids : stop - first * self.block_ids]


def open_file(uri: str, name: str) -> TokenFile:
    files, folder = file_system(uri)
    source = files.open_input_file(f"{folder}/{name}")
    magic, bits, documents, count, block_ids = map(int, np.frombuffer(source.read(40), "<u8"))
    if magic != MAGIC:
        raise ValueError(f"{name} is not a token file")
    doc_ids = np.frombuffer(source.read(8 * documents), "<i8")
    ends = np.frombuffer(source.read(8 * documents), "<u8").astype(np.int64)
    offsets = np.frombuffer(source.read(8 * -(-count // block_ids)), "<u8")
    return TokenFile(source, bits, count, block_ids, doc_ids, ends, offsets)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode all texts in ascending doc_id order into files under ``folder``; returns the manifest.

    Each document ends with ``end_id``. Null and empty texts give that id alone,
    repeated rows are written each time, and rows without a doc_id are left out,
    as nothing could name them. An empty table gives an empty manifest.
    """
    ship_package(docs.sparkSession)
    kind, content = read_vocabulary(vocabulary or default_vocabulary())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(kind, content)
        bits = max(tokens.size - 1, end_id, 1).bit_length()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ends, parts, count = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal number, doc_ids, ends, parts, count
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            write_file(folder, name, doc_ids, ends, np.frombuffer(b"".join(parts), "<u4"), bits)
            row = {"part": part, "number": number, "file": name, "documents": len(doc_ids), "ids": count}
            number, doc_ids, ends, parts, count = number + 1, [], [], [], 0
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokens.encode(text.as_py())
                parts += ids, end
                count += len(ids) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(count)
                if count >= FILE_IDS:
                    yield flush()
        if doc_ids:
            yield flush()

    ordered = id_and_text(docs).where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files.

    ``start`` counts the ids of all documents before it in the whole corpus.
    """
    ship_package(spark)
    earlier = W.orderBy("part", "number").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = open_file(folder, row["file"])
                starts = np.concatenate([[0], tokens.ends[:-1]])
                ids = tokens.read(0, tokens.count)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, tokens.ends)]
                columns = [tokens.doc_ids, starts + row["before"], tokens.ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token files, and report every document as read back from them."""
    return write_and_read_back(spark, read_corpus(spark, data_dir))


def write_and_read_back(spark: SparkSession, docs: DataFrame) -> DataFrame:
    folder = f"{output_root(spark)}/token_files/{new_version()}"
    write_token_files(docs, folder)
    return read_token_files(spark, folder)
