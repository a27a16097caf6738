"""Token counts of documents without encoding their texts.

Each distinct pre-token of the corpus is tokenized once. A document's count is
the sum over its pre-tokens of frequency times pieces, found by joining its
frequencies with that table. The most frequent pre-tokens, up to a fixed number,
are sent to every task, so only the rest are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.corpus import id_and_text, read_corpus
from tillsight.llm.tokenizer import default_vocabulary, encoder, read_vocabulary
from tillsight.sources.shipping import ship_package
from tillsight.sources.storage import cut_lineage

COMMON_PRETOKENS = 1 << 18
COMMON_LENGTH = 64
TOKEN_LIMIT = 512


def pretoken_table(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(pretoken, pieces, occurrences) of every distinct pre-token of the corpus."""
    kind, content = read_vocabulary(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = encoder(kind, content).split
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column("text"):
                found.update(split(text.as_py()) or ())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pretoken", "occurrences"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(kind, content).encode_all
        for batch in batches:
            pieces = pa.array(map(len, encode_all(batch.column("pretoken").to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("pretoken"), pieces, batch.column("occurrences")], ["pretoken", "pieces", "occurrences"])

    distinct = id_and_text(docs).mapInArrow(count, "pretoken string, occurrences long").groupBy("pretoken").agg(F.sum("occurrences").alias("occurrences"))
    return distinct.mapInArrow(tokenize, "pretoken string, pieces long, occurrences long")


def common_pretokens(table: DataFrame, most: int = COMMON_PRETOKENS) -> dict[str, int]:
    """Pieces of the most frequent pre-tokens, ``most`` of them or fewer."""
    short = table.where(F.length("pretoken") <= COMMON_LENGTH)
    levels = short.groupBy(F.least("occurrences", F.lit(most)).alias("occurrences")).agg(F.count("*").alias("n"))
    reached = levels.withColumn("n", F.sum("n").over(W.orderBy(F.desc("occurrences"))))  # one row per level, `most` at the most
    least = reached.where(F.col("n") <= most).agg(F.min("occurrences")).first()[0]
    rows = short.where(F.col("occurrences") >= least).select("pretoken", "pieces").toLocalIterator() if least else ()
    return {row.pretoken: row.pieces for row in rows}


def token_counts(docs: DataFrame, vocabulary: str | None = None, common: int = COMMON_PRETOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per document.

    Null and empty texts have no bytes and no tokens. Rows that share a doc_id
    are one document: their bytes and tokens add up, null doc_ids included.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or default_vocabulary()
    kind, content = read_vocabulary(vocabulary)
    table = cut_lineage(pretoken_table(docs, vocabulary))
    known = spark.sparkContext.broadcast(common_pretokens(table, common))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document and uncommon pre-token; the first also carries the sum over the others."""
        tokens, pieces_of = encoder(kind, content), known.value
        for batch in batches:
            columns: tuple[list, ...] = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                pretokens = tokens.split(text)
                if pretokens is None:  # counted here, as it can't be cut
                    total, rare = len(tokens.encode_all([text])[0]), {}
                else:
                    total, rare = 0, {}
                    for pretoken in pretokens:
                        if pretoken in pieces_of:
                            total += pieces_of[pretoken]
                        else:
                            rare[pretoken] = rare.get(pretoken, 0) + 1
                rare = rare or {None: 0}
                columns[0].extend([doc_id] * len(rare))
                columns[1].extend([len(text.encode())] + [0] * (len(rare) - 1))
                columns[2].extend([total] + [0] * (len(rare) - 1))
                columns[3].extend(rare.keys())
                columns[4].extend(rare.values())
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "counted", "pretoken", "times"])

    rows = id_and_text(docs).mapInArrow(frequencies, "doc_id long, n_bytes long, counted long, pretoken string, times long")
    tokens = F.col("counted") + F.col("times") * F.coalesce("pieces", F.lit(0))
    return (
        rows.join(table.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts(read_corpus(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
