"""Quality rules: base counts of a text, and how much it resembles trusted documents.

A document's score is the log-likelihood ratio of its hashed one- and two-word
sequences between two multinomial models, one of trusted documents and one of
the whole corpus, divided by the number of sequences. Junk uses sequences that
the corpus has and trusted documents lack, so it scores low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.corpus import read_corpus
from tillsight.llm.text import SPACES, run_hashes, words
from tillsight.sources.storage import cut_lineage

BUCKETS = 1 << 18  # a power of two
TRUSTED_SAMPLE = 20_000
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_SCORE = -0.22


def _hashed(docs: DataFrame) -> DataFrame:
    """Adds the words of each text, their hashes, and the hashes of each word with the next, if any."""
    return (
        docs.withColumn("_text", F.col("text").cast("string"))
        .withColumn("_words", words("_text"))
        .withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_two", run_hashes("_one", 0, 1))
    )


def _bucket(hashed: Column, buckets: int) -> Column:
    return hashed.bitwiseAND(F.lit(buckets - 1)).cast("int")


def fit_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``weights``: the log-likelihood ratio of each bucket, trusted over corpus.

    ``trusted`` holds the doc_ids of trusted documents, TRUSTED_SAMPLE at most.
    """
    marked = docs.join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left")
    counts = (
        _hashed(marked.select("text", "_trusted"))
        .select("_trusted", F.explode_outer(F.concat("_one", "_two")).alias("hash"))
        .where("hash is not null")
        .groupBy(_bucket(F.col("hash"), buckets).alias("bucket"))
        .agg(F.count("*").alias("corpus"), F.count("_trusted").alias("trusted"))
    )
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    rows = F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted")))
    totals = every.agg(rows.alias("rows"), F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))

    def ratio(r: Column) -> Column:
        """The corpus model is also the prior of the trusted one, so few trusted documents say little."""
        prior = buckets * (r.corpus + 1) / (F.col("corpus") + buckets)
        return F.log((r.trusted + prior) / prior * buckets / (F.col("trusted") + buckets))

    return cut_lineage(totals.select(F.transform("rows", ratio).alias("weights")))


def _repeated_words() -> Column:
    """Words inside windows of REPEAT_WINDOW words that the text has twice or more.

    Equal windows stand side by side once their hashes are sorted; most texts have none and skip the sort.
    """
    same = lambda w, k: F.coalesce(w.hash == F.get("_sorted", k).hash, F.lit(False))
    twice = F.filter("_sorted", lambda w, i: same(w, i + 1) | F.when(i > 0, same(w, i - 1)).otherwise(False))
    starts = F.array_sort(F.transform(twice, lambda w: w.at))
    begin = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last"))
    cover = lambda a, at: F.struct((a.n + F.least(at - a["last"], F.lit(REPEAT_WINDOW))).alias("n"), at.alias("last"))
    return F.coalesce(F.aggregate(starts, begin, cover, lambda a: a.n), F.lit(0)).cast("long")


def score_documents(docs: DataFrame, model: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Adds n_words, the base counts and ``quality_score`` to every row.

    A null text counts as empty: no words, and a null score.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) > "")
    windows = F.slice("_eight", 1, F.greatest(F.size("_eight") - (REPEAT_WINDOW - 1), F.lit(0)))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    add = lambda total, h: total + F.get("_weights", _bucket(h, buckets))
    total = F.aggregate("_two", F.aggregate("_one", F.lit(0.0), add), add)
    return (
        _hashed(docs.withColumn("_lines", lines))
        .withColumn("_eight", run_hashes("_two", 0, 2, 4, 6))
        .withColumn("_windows", windows)
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
        .withColumn("_weights", model.select("weights").scalar())
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(),
                "quality_score": F.when(F.size("_words") > 0, total / (2 * F.size("_words"))),
            }
        )
        .drop("_text", "_lines", "_words", "_one", "_two", "_eight", "_windows", "_sorted", "_weights")
    )


def trusted_sample(labels: DataFrame, most: int = TRUSTED_SAMPLE) -> DataFrame:
    """doc_ids of documents labelled good, ``most`` of them at the most, picked by hash."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the counts, ``quality_score``, ``base_failed`` and ``kept`` to every row of ``docs``.

    A text fails the base rules with fewer than MIN_WORDS words or more than
    MAX_REPEAT_PERCENT percent of them in repeated windows; so null and empty
    texts are never kept. Others are kept from a score of MIN_SCORE. Without any
    trusted document every score is 0. Repeated rows are judged alike.
    """
    scored = score_documents(docs, fit_weights(docs, trusted_sample(labels)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= MIN_SCORE))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns of ``docs``.

    The verdict passes through a generator, because Spark moves a plain filter below
    the columns it depends on and then computes their arrays again for every word.
    """
    judged = judge_documents(docs, labels)
    passed = F.explode_outer(F.when(F.col("kept"), F.array(F.lit(1))))
    return judged.withColumn("_passed", passed).where("_passed = 1").select(docs.columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, score and verdict for every document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return judge_documents(docs, read_corpus(spark, data_dir, "labels")).drop("text")
