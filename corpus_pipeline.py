"""Training corpus from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before kept and is written before the
next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import contamination, mixing, near_duplicates, quality, token_files
from tillsight.llm.corpus import read_corpus
from tillsight.sources.storage import new_version, output_root


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, read_corpus(spark, data_dir, "labels"))


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out domains beyond their target weight; clean text stays."""
    return mixing.apply_mix(docs, read_corpus(spark, data_dir, "labels"))


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and report each document as read back."""
    return token_files.write_and_read_back(spark, docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{output_root(spark)}/corpus_pipeline/{new_version()}"
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
