"""Similarity join of documents as sets of word shingles, exact for a Jaccard threshold.

The join walks signature trees. A leaf is one set with a bitmap of its shingles; a node
holds the bitmaps of its children combined by OR, and the range of their sizes. Two
nodes are walked down together, and a pair of nodes ends where the bits they share and
their sizes rule out that any two sets below overlap enough. What is left is compared
shingle by shingle.

One tree over a whole corpus would have full bitmaps near its root, so there is a
forest: one tree for the sets that share a shingle at the start of their order. Similar
sets always meet in one, as too few shingles would be left to overlap in otherwise.
Shingles found in one document only come first in that order and those that very many
have come last, so documents that only share a passage seldom meet in a tree. Before the walk, each set is compared with the most central set it
meets, which settles groups of near copies; a pair of nodes within one group ends too.
Trees with very many sets are walked in cells of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.bitfields import bit_field, bit_fields, marked
from tillsight.llm.components import connected_components
from tillsight.llm.corpus import id_and_text, read_corpus
from tillsight.llm.wordhash import slices, split_words, window_hashes
from tillsight.sources.shipping import ship_package
from tillsight.sources.storage import cut_lineage

SHINGLE_WORDS = 4
MIN_PERCENT = 85
COMMON_TIMES = 100  # shingles that tasks meet more often come last; the order changes the work, not the result
CHILDREN = 8
CELL_SETS = 2048


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    for _, part in slices(pc.ascii_lower(texts)):
        words = split_words(part)
        hashes = window_hashes(words.hashes, SHINGLE_WORDS)
        for first, end in zip(words.first.tolist(), words.first[1:].tolist()):
            size = min(end - first, SHINGLE_WORDS)
            yield np.unique(hashes[first : end - SHINGLE_WORDS + 1] if size == SHINGLE_WORDS else window_hashes(words.hashes[first:end], max(size, 1)))


def set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def least_overlap(size_a: int, size_b: int, percent: int) -> int:
    """The overlap from which sets of these sizes are similar."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def signature(shingles: np.ndarray) -> bytes:
    """Bitmap with one to two bits per shingle."""
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[shingles & np.uint64(width - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class Node(NamedTuple):
    """A set, or several below a node. ``hidden`` is the most shingles of a set that share a bit with others of it."""

    bits: int
    width: int
    least: int
    most: int
    hidden: int
    component: int | None
    key: int
    children: tuple[Node, ...]


def leaf(key: int, component: int, size: int, bitmap: bytes) -> Node:
    bits = int.from_bytes(bitmap, "little")
    return Node(bits, len(bitmap), size, size, size - bits.bit_count(), component, key, ())


def _above(nodes: tuple[Node, ...]) -> Node:
    bits = 0
    for node in nodes:
        bits |= node.bits
    width = nodes[0].width if all(n.width == nodes[0].width for n in nodes) else 0
    component = nodes[0].component if all(n.component == nodes[0].component for n in nodes) else None
    return Node(bits, width, min(n.least for n in nodes), max(n.most for n in nodes), max(n.hidden for n in nodes), component, 0, nodes)


def tree(leaves: Iterable[Node]) -> Node:
    """The root over leaves that are ordered by width, component and size; nodes of several widths only prune by size."""
    level = sorted(leaves, key=lambda n: (n.width, n.component, n.least))
    while True:
        level = [_above(tuple(level[k : k + CHILDREN])) for k in range(0, len(level), CHILDREN)]
        if len(level) == 1:
            return level[0]


def may_overlap(a: Node, b: Node, percent: int) -> bool:
    """Whether some set below ``a`` and another below ``b`` can be similar, by component, sizes and bitmaps."""
    if a.component is not None and a.component == b.component:
        return False
    if 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
        return False
    if a.width != b.width or not a.width:
        return True
    return (a.bits & b.bits).bit_count() + min(a.hidden, b.hidden) >= least_overlap(a.least, b.least, percent)


def walk(root: Node, percent: int) -> Iterator[tuple[int, int]]:
    """Keys of all pairs of leaves that the nodes above them don't rule out, the smaller one first."""
    pairs = [(root, root)]
    while pairs:
        a, b = pairs.pop()
        if not may_overlap(a, b, percent):
            continue
        if a is b:
            pairs.extend((c, d) for k, c in enumerate(a.children) for d in a.children[k:])
        elif a.children or b.children:
            pairs.extend((c, d) for c in a.children or (a,) for d in b.children or (b,))
        elif a.key != b.key:
            yield min(a.key, b.key), max(a.key, b.key)


def repeated_shingles(docs: DataFrame) -> list[np.ndarray]:
    """Fields of the shingles that occur again and of those that occur often, by what repeats within parts of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(np.concatenate([*shingle_sets(batch.column("text")), np.empty(0, np.uint64)]), return_counts=True)
            again = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[again].view(np.int64)), pa.array(times[again])], ["shingle", "times"])

    counts = docs.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    return bit_fields(counts, "shingle", F.lit(True), F.col("times") > COMMON_TIMES)


def set_table(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, key, size, bitmap, starts) per row; starts are the shingles of which similar sets share one."""
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_shingles(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, bitmaps, starts = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                size = len(shingles)
                keys.append(set_key(shingles) if size else None)
                sizes.append(size)
                bitmaps.append(signature(shingles) if size else None)
                order = np.argsort(sum(marked(field, shingles).astype(np.int8) for field in repeated.value), kind="stable")
                starts.append(shingles[order[: size + 1 - -(-percent * size // 100)]].view(np.int64) if size else [])
            kinds = {"key": pa.int64(), "size": pa.int64(), "bitmap": pa.binary(), "starts": pa.list_(pa.int64())}
            columns = [pa.array(column, kind) for column, kind in zip((keys, sizes, bitmaps, starts), kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *kinds])

    return docs.mapInArrow(run, "doc_id long, key long, size long, bitmap binary, starts array<long>")


def plausible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys that sizes and bitmaps don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([leaf(key, key, *row) for key, *row in zip(*(batch.column(name + side).to_pylist() for name in ("", "size_", "bitmap_")))] for side in "ab")
            yield batch.select(["a", "b"]).filter(pa.array((may_overlap(*nodes, percent) for nodes in zip(a, b)), pa.bool_()))

    left, right = (sets.select(F.col("key").alias(side), F.col("size").alias("size_" + side), F.col("bitmap").alias("bitmap_" + side)) for side in "ab")
    return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long")


def similar_pairs(docs: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose sets are similar, compared shingle by shingle.

    The text of one document of each set, found by the bit of its id and key, travels
    compressed, as it is several times smaller than its shingles.
    """
    pairs = cut_lineage(pairs)
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    place = F.col("key").bitwiseXOR(F.coalesce("first_id", F.lit(0)))
    wanted = docs.sparkSession.sparkContext.broadcast(bit_field(sets.join(keys, "key", "left_semi").select(place.alias("place")), "place"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, bytes] = {}
            for doc_id, text, shingles in zip(batch.column("doc_id").to_pylist(), batch.column("text"), shingle_sets(batch.column("text"))):
                key = set_key(shingles)
                if marked(wanted.value, np.array([key ^ (doc_id or 0)]).view(np.uint64))[0]:
                    found[key] = zlib.compress(text.as_buffer(), 1)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["key", "packed"])

    def unpacked(column: pa.Array) -> Iterator[np.ndarray]:
        for text in column:
            yield from shingle_sets(pa.array([zlib.decompress(text.as_buffer())]).cast(pa.string()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(unpacked(batch.column("packed_a")), unpacked(batch.column("packed_b"))):
                small, large = sorted((a, b), key=len)
                at = np.searchsorted(large, small)
                overlap = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                similar.append(overlap >= least_overlap(len(a), len(b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    read_again = cut_lineage(docs.mapInArrow(read, "key long, packed binary"))
    left, right = read_again.toDF("a", "packed_a"), read_again.toDF("b", "packed_b")
    return cut_lineage(pairs.join(left, "a").join(right, "b").select("a", "b", "packed_a", "packed_b").mapInArrow(verify, "a long, b long").distinct())


def central_pairs(shared: DataFrame) -> DataFrame:
    """Each set with the most central set it meets: the one that shares most of its starts, as an original does among its copies."""
    shares = shared.groupBy("key").agg(F.count("*").alias("shares"))
    central = shared.join(shares, "key").groupBy("start").agg(F.max(F.struct("shares", "key")).alias("central"))
    met = shared.join(central, "start").where("key != central.key").groupBy("key", "central").agg(F.count("*").alias("times"))
    best = met.groupBy("key").agg(F.max(F.struct("times", "central")).alias("best"))
    other = F.col("best.central.key")
    return best.select(F.least("key", other).alias("a"), F.greatest("key", other).alias("b")).distinct()


def tree_pairs(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that the signature trees leave, from (start, key, component) rows."""
    counts = shared.groupBy("start").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = counts.where("low < high").select("start", F.ceil(F.col("n") / CELL_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = shared.join(apart, "start").withColumn("block", block).withColumn("other", F.explode(others))
    cells = cells.select("start", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "key", "component")
    cell = ["start", "row", "column"]
    placed = cells.join(sets.select("key", "size", "bitmap"), "key").repartition(*cell).sortWithinPartitions(*cell)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in (*cell, "key", "component", "size", "bitmap")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for _, members in groupby(rows(batches), key=lambda row: row[:3]):
            for pair in walk(tree(leaf(*row[3:]) for row in members), percent):
                found.add(pair)
                if len(found) == 1 << 16:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])
                    found.clear()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return placed.mapInArrow(run, "a long, b long").distinct()


def similar_documents(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; component_id is the smallest doc_id reachable over similar documents.

    Documents are similar if their distinct shingles have a Jaccard similarity of
    ``percent`` or more. Case counts for letters beyond A-Z only. Null and empty
    texts have no shingles and are similar to nothing, each other included. Repeated
    rows stay, and rows without a doc_id join groups without naming them. Extra
    columns don't matter; an empty table gives no rows. A task holds one slice of
    whole texts, so its memory follows the longest text.
    """
    docs = id_and_text(docs)
    ship_package(docs.sparkSession)
    table = cut_lineage(set_table(docs, percent))
    by_key = table.where("key is not null").groupBy("key")
    sets = cut_lineage(by_key.agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap")))
    placed = by_key.agg(F.first("starts").alias("starts")).select("key", F.explode("starts").alias("start")).repartition("start")  # dealt out once for both uses
    several = placed.groupBy("start").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("start")
    shared = cut_lineage(placed.join(several, "start"))
    links = similar_pairs(docs, plausible_pairs(central_pairs(shared), sets, percent), sets, percent)
    groups = connected_components(links, "a", "b")
    named = shared.join(groups, shared["key"] == groups["node"], "left").select("start", "key", F.coalesce("component", "key").alias("component"))
    links = links.union(similar_pairs(docs, tree_pairs(cut_lineage(named), sets, percent), sets, percent))
    groups = connected_components(links, "a", "b")
    named = sets.join(groups, sets["key"] == groups["node"], "left").select("key", "first_id", F.coalesce("component", "key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("key", "component_id")
    return table.join(labels, "key", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of similar documents of every document."""
    return similar_documents(read_corpus(spark, data_dir))
