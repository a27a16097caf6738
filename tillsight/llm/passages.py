"""Removal of passages that an earlier document already has, over a De Bruijn graph.

Every window of ``WINDOW_WORDS`` words is an edge of the graph. An edge found in
several documents is known by its first source, the smallest (doc_id, position).
Two edges that follow each other in a document lie on one nonbranching path if
their first sources follow each other too; such runs compact into spans, and the
source coordinates prove that a span repeats its source word for word.

To find repeated edges without shuffling one row per word, windows travel in runs
that share an anchor, the five-word sequence with the smallest hash in each. Equal
windows have equal anchors, and most anchors occur in one document only, so anchors
are counted first and most runs never leave the task that reads them. Windows repeated
inside a task's own slice of the corpus are settled there, so a passage in very many
documents sends few rows.

Rows that share a doc_id are one document. A position counts words from a start that
depends on the row's text, so different rows have positions of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.bitfields import bit_field, marked
from tillsight.llm.corpus import id_and_text, read_corpus
from tillsight.llm.wordhash import SLICE_BYTES, mix, slices, split_words, window_hashes
from tillsight.sources.shipping import ship_package

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
WINDOW_BYTES = 6  # of a window's hash, beside the eight of its anchor


def _row_start(text: bytes) -> int:
    """Position of a text's first word: 31 bits of its digest, above 32 bits for the words."""
    return (xxhash.xxh3_64_intdigest(text) >> 33) << 32


class Windows(NamedTuple):
    """Windows that lie inside one of several texts: their text, first word in it, hash and anchor."""

    owner: np.ndarray
    place: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray


def _windows(texts: pa.Array) -> Windows:
    words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    count = max(0, len(owner) - WINDOW_WORDS + 1)
    inside = np.flatnonzero(owner[:count] == owner[WINDOW_WORDS - 1 :][:count])
    owner = owner[inside]
    if not len(inside):
        return Windows(owner, inside, *np.empty((2, 0), np.uint64))
    candidates = sliding_window_view(window_hashes(words.hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)
    return Windows(owner, inside - words.first[owner], window_hashes(words.hashes, WINDOW_WORDS)[inside], candidates.min(axis=1)[inside])


def _anchors(texts: pa.Array) -> pa.RecordBatch:
    """(anchor, texts): the anchors of one slice and how many of its texts have each."""
    found = _windows(texts)
    starts = np.flatnonzero(np.r_[True, (np.diff(found.owner) != 0) | (found.anchors[1:] != found.anchors[:-1])][: len(found.owner)])
    owner, anchors = found.owner[starts], found.anchors[starts]
    order = np.lexsort((owner, anchors))
    owner, anchors = owner[order], anchors[order]
    new = np.r_[True, (np.diff(owner) != 0) | (anchors[1:] != anchors[:-1])][: len(owner)]
    anchors, times = np.unique(anchors[new], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(times, pa.int64())], ["anchor", "texts"])


def _runs(doc_ids: np.ndarray, texts: pa.Array, shared: np.ndarray) -> pa.RecordBatch | None:
    """Runs (anchor, doc_id, at, windows) of one slice, if it has windows whose anchor is marked as shared.

    Spans already known to repeat have no windows.
    """
    found = _windows(texts)
    wanted = np.flatnonzero(marked(shared, found.anchors))
    if not len(wanted):
        return None
    owner, place, hashes, anchors = (column[wanted] for column in found)
    row_starts = np.fromiter((_row_start(text.as_py()) for text in texts.cast(pa.large_binary())), np.int64, len(texts))
    places, ids = place + row_starts[owner], doc_ids[owner]
    order = np.lexsort((places, ids, hashes))
    opens = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    first_id = ids[order][opens][np.cumsum(opens) - 1]
    known = np.zeros(len(wanted), bool)
    known[order] = ids[order] > first_id
    anchors = np.where(known, np.uint64(0), anchors)
    begins = np.r_[True, (np.diff(place) != 1) | (np.diff(owner) != 0) | (np.diff(known.astype(np.int8)) != 0) | (anchors[1:] != anchors[:-1])]
    starts = np.flatnonzero(begins)
    offsets = np.r_[starts, len(wanted)].astype(np.int32)
    spread = mix(starts.astype(np.uint64) ^ hashes[starts])  # settled spans need no common task
    packed = hashes.view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES].tobytes()
    unsettled = pa.array(~known[starts]).buffers()[1]
    windows = pa.Array.from_buffers(pa.binary(), len(starts), [unsettled, pa.py_buffer(offsets * WINDOW_BYTES), pa.py_buffer(packed)])
    columns = {
        "anchor": pa.array(np.where(known[starts], spread, anchors[starts]).view(np.int64)),
        "doc_id": pa.array(ids[starts]),
        "at": pa.array(places[starts]),
        "length": pa.array(np.diff(offsets).astype(np.int32)),
        "windows": windows,
    }
    return pa.RecordBatch.from_pydict(columns)


def repeated_spans(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(doc_id, at, length, source_id, source_at): runs of windows that a smaller doc_id also has.

    ``at`` counts words from the row's start, ``length`` counts windows. The source is
    null where the repeat was settled inside one slice of the corpus.
    """
    ship_package(docs.sparkSession)
    docs = id_and_text(docs).where("doc_id is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text"), slice_bytes):
                yield _anchors(texts)

    several = docs.mapInArrow(count, "anchor long, texts long").groupBy("anchor").agg(F.sum("texts").alias("texts")).where("texts > 1")
    shared_anchors = docs.sparkSession.sparkContext.broadcast(bit_field(several, "anchor"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, texts in slices(batch.column("text"), slice_bytes):
                runs = _runs(ids[start : start + len(texts)], texts, shared_anchors.value)
                if runs is not None:
                    yield runs

    runs = docs.mapInArrow(run, "anchor long, doc_id long, at long, length int, windows binary")
    same_anchor = W.partitionBy("anchor")
    shared = (
        runs.withColumns({"least": F.min("doc_id").over(same_anchor), "most": F.max("doc_id").over(same_anchor)})
        .where("windows is null or least < most")
    )
    each = F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda k: F.substring("windows", k * WINDOW_BYTES + 1, F.lit(WINDOW_BYTES)))
    steps = F.posexplode_outer(F.when(F.col("windows").isNotNull(), each))
    edges = shared.select("anchor", "doc_id", "at", "length", steps.alias("step", "window"))
    sources = W.partitionBy("anchor", "window").orderBy("doc_id", "at")
    source = F.first(F.struct("doc_id", "at")).over(sources)
    place = F.col("at") + F.coalesce("step", F.lit(0))
    found = (
        edges.select("doc_id", place.alias("at"), F.when(F.col("window").isNull(), F.col("length")).otherwise(1).alias("length"), "window", "anchor")
        .withColumn("source", F.when(F.col("window").isNotNull(), source))
        .where("source is null or source.doc_id < doc_id")
        .select("doc_id", "at", "length", "source.doc_id", "source.at")
        .toDF("doc_id", "at", "length", "source_id", "source_at")
    )
    shift = F.col("source_at") - F.col("at")
    in_path = W.partitionBy("doc_id", "source_id", "shift").orderBy("at")
    run_start = F.when(F.col("source_id").isNull(), F.col("at")).otherwise(F.col("at") - F.dense_rank().over(in_path))
    spans = (
        found.withColumn("shift", shift)
        .withColumn("run_start", run_start)
        .groupBy("doc_id", "source_id", "shift", "run_start")
        .agg(F.min("at").alias("at"), (F.max(F.col("at") + F.col("length")) - F.min("at")).cast("int").alias("length"))  # equal rows give equal spans
    )
    return spans.select("doc_id", "at", "length", "source_id", (F.col("at") + F.col("shift")).alias("source_at"))


def remove_repeats(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row, without the words of repeated spans.

    Kept words are joined by one space. Null and empty texts have no words. Rows that
    share a doc_id are one document and keep what they have in common; rows
    without a doc_id have no order and stay whole.
    """
    spans = repeated_spans(docs, slice_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("at", "length")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = text.as_py().encode().split()  # of bytes: at ASCII white space only
                keep = np.ones(len(words), bool)
                row_start = _row_start(text.as_py().encode()) if spans else 0
                for span in spans or ():
                    at = span["at"] - row_start
                    if 0 <= at < len(words):  # else of another row
                        keep[at : at + span["length"] + WINDOW_WORDS - 1] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(words if keep.all() else compress(words, keep)).decode())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return id_and_text(docs).join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and the digest of what is left."""
    kept = remove_repeats(read_corpus(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
