"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A document contains an item if it has at least ``MIN_CONTAINMENT`` of the item's
distinct five-word shingles. Documents are far longer than items, so signatures of
equal length would hardly ever agree. Instead items are partitioned by their number
of shingles, and each partition keeps as many of the smallest hashes as are needed:
a document that contains enough of an item can't lack all of them. Documents that
have one of these hashes are candidates, and exact containment decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.corpus import read_corpus
from tillsight.llm.text import PUNCTUATION, SPACES, run_hashes, words
from tillsight.sources.storage import cut_lineage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """A checkpointed table of a few numbers per row, broadcast if counting proves it small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_shingles(df: DataFrame) -> DataFrame:
    """Adds ``shingles``, hashes of five words in a row whatever their case and punctuation.

    A text of one to four words is one shingle; null and empty texts have none.
    """
    whole = F.when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    full = F.slice("_five", 1, F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(0)))
    return (
        df.withColumn("_text", F.lower(F.col("text").cast("string")))
        .withColumn("_words", words("_text", SPACES + PUNCTUATION))
        .withColumn("_five", run_hashes("_words", *range(SHINGLE_WORDS)))
        .withColumn("shingles", F.when(F.size("_words") < SHINGLE_WORDS, whole).otherwise(full))
        .drop("_text", "_words", "_five")
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """(item_id, item_shingles) with equal items under their smallest id."""
    shingled = with_shingles(items.select("item_id", "text")).select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item_shingles"))
    return shingled.groupBy("item_shingles").agg(F.min("item_id").alias("item_id"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every benchmark item that a document contains.

    Rows without a doc_id can't be named and are left out; repeated rows of a
    document count once. Equal items appear under their smallest item_id, and items
    without words are in no document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = cut_lineage(distinct_items(items)).where("size(item_shingles) > 0")
    size = F.size("item_shingles")
    may_lack = size - F.ceil(F.lit(MIN_CONTAINMENT) * size - 1e-9).cast("int")
    sketches = cut_lineage(items.select("item_id", F.explode(F.slice("item_shingles", 1, may_lack + 1)).alias("hash")))
    hashes = with_shingles(docs).select("doc_id", F.explode_outer("shingles").alias("hash"))
    candidates = cut_lineage(hashes.join(small_side(sketches), "hash").select("doc_id", "item_id").distinct())
    suspects = with_shingles(docs.join(small_side(candidates.select("doc_id").distinct()), "doc_id", "left_semi"))
    found = F.size(F.array_intersect("shingles", "item_shingles")) / size
    return (
        suspects.join(small_side(candidates), "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", found.alias("containment"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return docs.join(find_contamination(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_contamination(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
