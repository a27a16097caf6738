"""Near-duplicate documents by SimHash with pigeonring candidate filtering.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles. Fingerprints that differ in few bits are linked, and linked
documents form groups.

Pigeonring filtering finds the links without comparing all pairs: the bits are
cut into a ring of ``max_distance + 1`` segments. If two fingerprints differ in
at most ``max_distance`` bits, some segment starts a chain whose first ``n``
segments together never exceed their proportional share
``n * max_distance / segments``, for every ``n``. The first segment is thus
equal and the second differs in at most one bit, so one of its halves is equal
too: both are join keys. The longer chains prune candidates before the full
distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.corpus import id_and_text, read_corpus
from tillsight.sources.shipping import ship_package
from tillsight.sources.storage import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; a text of fewer words is one shingle, one without words gives zero."""
    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).cast(pa.large_binary())
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint long")


def _mask(low: int, high: int) -> int:
    """Bits low to high - 1, as a signed 64-bit number."""
    value = ((1 << (high - low)) - 1) << low
    return value - (1 << 64) if value >> 63 else value


def _segments(count: int) -> list[tuple[int, int]]:
    edges = [BITS * k // count for k in range(count + 1)]
    return list(zip(edges, edges[1:]))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most ``max_distance`` bits apart, from distinct ``fingerprint`` rows."""
    ring = _segments(max_distance + 1)
    blocks, chains = [], []
    for start, (low, high) in enumerate(ring):
        after, end = ring[(start + 1) % len(ring)]
        middle = (after + end) // 2
        for half in (_mask(after, middle), _mask(middle, end)):
            blocks.append(F.struct(F.lit(len(blocks)).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(_mask(low, high) | half)).alias("bits")))
        chains.append([sum(_mask(*ring[(start + k) % len(ring)]) for k in range(length)) for length in range(2, len(ring))])
    keyed = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("block")).select("fingerprint", "block.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))

    def within(number: int) -> Column:
        masks = F.array(*(F.lit(chain[number]) for chain in chains))
        share = (number + 2) * max_distance // len(ring)
        return F.bit_count(differing.bitwiseAND(F.get(masks, F.floor(F.col("a.slot") / 2).cast("int")))) <= share

    match = (F.col("a.slot") == F.col("b.slot")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    for number in range(len(ring) - 2):
        match &= within(number)
    match &= F.bit_count(differing) <= max_distance
    return a.join(b, match).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; component_id is the smallest doc_id of the group.

    Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows stay. Rows without a doc_id form groups with the others, and a
    group of such rows alone has a null component_id.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(distinct, max_distance), "a", "b")
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents that stand first in their group, with all their columns.

    Rows without a doc_id can't be told apart and stay; repeated rows of a kept doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    dropped = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
