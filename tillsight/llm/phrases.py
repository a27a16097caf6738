"""Collocations: phrases whose words occur together far more often than their parts do apart.

Phrases are counted by Rabin-Karp fingerprints, which prefix polynomials give for
every word sequence of a slice of texts at once. A sequence can only be frequent if
the shorter ones inside it are, so each length is counted only where the length
before it was frequent. What the tasks know of that is a field of bits of fixed size,
whatever the corpus: where two fingerprints share a bit, a rare sequence is counted
in vain, but none is missed.

Only then are texts read. For each frequent fingerprint a task keeps a pointer to one
occurrence, compares all others with the words there, and sends the text at the
pointer once. The final counts are those of texts, so phrases that share a
fingerprint come apart, and rare ones go.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.bitfields import bit_field, marked
from tillsight.llm.corpus import read_corpus
from tillsight.llm.wordhash import IS_SPACE, Words, mix, slices, split_words, window_hashes
from tillsight.sources.shipping import ship_package
from tillsight.sources.storage import cut_lineage

MOST_WORDS = 4
MIN_OCCURRENCES = 30
SCORE_UNIT = 2_000_000
COVERED_PERCENT = 80  # of a phrase's occurrences that lie inside one longer phrase: then only the longer one counts
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

IS_BORDER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IS_SEPARATOR = IS_SPACE | IS_BORDER


class Slice(NamedTuple):
    """Words of some texts; a run of equal ``piece`` numbers can hold phrases. ``salts`` tell languages apart."""

    words: Words
    piece: np.ndarray
    salts: np.ndarray
    owner: np.ndarray

    def prints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a sequence of ``size`` words starts, and its fingerprint."""
        hashes = window_hashes(self.words.hashes, size)
        at = np.flatnonzero(self.piece[: len(hashes)] == self.piece[size - 1 :][: len(hashes)])
        return at, mix(hashes[at] ^ self.salts[at])


def read_slices(batch: pa.RecordBatch) -> Iterator[tuple[Slice, pa.Array]]:
    """The words of a batch, with the language of each text, one slice of texts at a time."""
    texts, languages = pc.ascii_lower(batch.column("text")), batch.column("lang")
    known = {lang: xxhash.xxh3_64_intdigest(lang) for lang in pc.unique(languages).to_pylist()}
    salts = np.fromiter((known[lang] for lang in languages.to_pylist()), np.uint64, len(languages))
    for start, part in slices(texts):
        words = split_words(part, IS_SEPARATOR)
        owner = np.repeat(np.arange(len(part)), np.diff(words.first))
        borders = np.cumsum(IS_BORDER[words.data])
        piece = owner + (borders[words.starts] if len(owner) else owner)
        yield Slice(words, piece, salts[start : start + len(part)][owner], owner), languages.slice(start, len(part))


def frequent_field(docs: DataFrame, size: int, shorter: Broadcast | None, least: int) -> np.ndarray:
    """Bits of the fingerprints of ``size`` words that occur ``least`` times or more.

    Sequences with a part that ``shorter``, the field of the size below, doesn't mark are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in read_slices(batch):
                at, prints = part.prints(size)
                if shorter is not None:
                    places, parts = part.prints(size - 1)
                    frequent = np.zeros(len(part.piece), bool)
                    frequent[places] = marked(shorter.value, parts)
                    prints = prints[frequent[at] & frequent[at + 1]]
                prints, times = np.unique(prints, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(times.astype(np.int32))], ["print", "times"])

    counts = docs.mapInArrow(count, "print long, times int").groupBy("print").agg(F.sum("times").alias("times"))
    return bit_field(counts.where(F.col("times") >= least), "print")


def _first_like(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct key, and for every place the number of its key."""
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    return first, number


def _same_word(words: Words) -> np.ndarray:
    """Whether each word is byte by byte the first word of the slice with its hash."""
    first, number = _first_like(words.hashes)
    pointer, lengths = first[number], words.ends - words.starts
    same = lengths == lengths[pointer]
    checked = np.flatnonzero(same & (pointer != np.arange(len(pointer))))
    if len(checked):
        spans = lengths[checked]
        offsets = np.cumsum(spans) - spans
        place = np.arange(spans.sum()) + np.repeat(words.starts[checked] - offsets, spans)
        other = place + np.repeat(words.starts[pointer[checked]] - words.starts[checked], spans)
        same[checked] = np.logical_and.reduceat(words.data[place] == words.data[other], offsets)
    return same


def _spell(words: Words, at: np.ndarray, size: int) -> pa.Array:
    """The ``size`` words from each place on, joined by single spaces."""
    which = (at[:, None] + np.arange(size)).ravel()
    lengths = words.ends[which] - words.starts[which]
    spans = lengths + 1
    spans[size - 1 :: size] -= 1
    ends = np.cumsum(spans)
    inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - spans, spans)
    source = np.where(inner < np.repeat(lengths, spans), np.repeat(words.starts[which], spans) + inner, len(words.data))
    text = np.append(words.data, np.uint8(32))[source]
    offsets = np.r_[0, ends[size - 1 :: size]]
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _texts(part: Slice, languages: pa.Array, fields: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, times) of the frequent fingerprints of a slice, and the number of all words as a null phrase."""

    def rows(text: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([languages.take(pa.array(text)), phrases, pa.array(times, pa.int64())], ["lang", "phrase", "times"])

    words, same = part.words, _same_word(part.words)
    yield rows(np.arange(len(languages)), pa.nulls(len(languages), pa.string()), np.diff(words.first))
    for size, field in enumerate(fields, 1):
        at, prints = part.prints(size)
        frequent = marked(field, prints)
        at, prints = at[frequent], prints[frequent]
        first, number = _first_like(prints)
        pointer = at[first][number]
        equal = part.salts[at] == part.salts[pointer]
        for k in range(size):
            equal &= (words.hashes[at + k] == words.hashes[pointer + k]) & same[at + k]
        places = np.r_[at[first], at[~equal]]
        times = np.r_[np.bincount(number[equal], minlength=len(first)), np.ones(len(at) - equal.sum(), np.int64)]
        places, times = places[times > 0], times[times > 0]
        yield rows(part.owner[places], _spell(words, places, size), times)


def phrase_counts(docs: DataFrame, least: int = MIN_OCCURRENCES) -> DataFrame:
    """(lang, phrase, size, times) of all word sequences of up to MOST_WORDS words with ``least`` occurrences or more.

    The row without a phrase holds the number of all words of the language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text, lang = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    docs = docs.select(text.alias("text"), lang.alias("lang"))
    fields: list[Broadcast] = []
    for size in range(1, MOST_WORDS + 1):
        fields.append(spark.sparkContext.broadcast(frequent_field(docs, size, fields[-1] if fields else None, least)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, languages in read_slices(batch):
                yield from _texts(part, languages, [field.value for field in fields])

    counts = docs.mapInArrow(read, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    size = F.size(F.split("phrase", " "))
    return counts.where((F.col("times") >= least) | F.col("phrase").isNull()).select("lang", "phrase", size.alias("size"), "times")


def collocations(docs: DataFrame, least: int = MIN_OCCURRENCES, top: int = TOP_PHRASES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of two words or more per language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at the cut that binds it
    least, and ``n`` all words of the language. A phrase that mostly occurs inside one
    longer phrase is left to that. Punctuation and line ends separate phrases; case
    counts for letters beyond A-Z only. A null language counts as ``und``; null and
    empty texts have no words. Repeated rows count each time, and equal scores rank
    by ``a``, then by phrase. An empty corpus gives no rows. A task holds one slice of
    whole texts, so its memory follows the longest text.
    """
    counts = cut_lineage(phrase_counts(docs, least))
    phrases = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    longer = phrases.where("size > 1")
    part = lambda start, length: F.array_join(F.slice("_words", start, length), " ")
    cuts = (
        longer.withColumn("_words", words)
        .select("lang", "phrase", F.col("times").alias("a"), "size", "_words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    )
    known = phrases.select("lang", "phrase", "times")
    scored = (
        cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
        .join(known.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn("score", F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_UNIT}) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda k: F.array_join(F.slice("_words", k, n), " "))))
    inside = longer.where("size > 2").withColumn("_words", words).select("lang", F.explode(spans).alias("phrase"), "times")
    covered = inside.groupBy("lang", "phrase").agg(F.max("times").alias("inside"))
    left = scored.join(covered, ["lang", "phrase"], "left").where(f"inside is null or 100 * inside < {COVERED_PERCENT} * a")
    order = W.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("phrase is null").select("lang", F.col("times").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read_corpus(spark, data_dir))
