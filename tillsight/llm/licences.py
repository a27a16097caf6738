"""Licence scans by canonical digest lookup.

Texts are brought to a canonical form, in which case, punctuation, copyright lines
and equivalent spellings no longer differ. The digest of the whole result is joined
with the digests of known licences. Whole documents are looked up, and whole lines,
as documents often carry a one-line notice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.corpus import read_corpus
from tillsight.llm.licence_texts import FULL_TEXTS, NAMES

COPYRIGHT_MARKS = ("copyright", "(c)", "©", "all rights reserved")
#: Wrapped licence text can start a line with the word too, as in "copyright notice and this permission notice".
COPYRIGHT_LINES = r"(?m)^[^\p{L}\p{N}©\n]*(copyright\b(?!\s+(notices?|holders?|owners?|statements?|laws?|licen[cs]es?|and|or|in|is)\b)|\(c\)(?!\s+you\b)|©|all rights reserved).*$"

#: Plain first lines that only name the licence whose text follows.
TITLE = r"^(the )?(mit|isc|(new |modified |simplified )?bsd( (zero|[0-3]) clause)?( new or revised| simplified)?) licen[cs]e( mit| isc| 0bsd)?$"

#: Spellings that mean the same in a licence, after case and punctuation are gone.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "per cent": "percent",
    "whilst": "while",
    "and or": "or",
    "the mit license": "mit license",
}

#: How a notice leads up to the name of the licence.
NOTICE_START = r"^(this (work|document|text|software|project|file) is )?(licensed|released|distributed|published|available) under (the )?(terms of (the )?)?"


#: No known text is longer in its canonical form, whatever spellings it uses.
MOST_CHARACTERS = 2 * max(map(len, FULL_TEXTS.values()))


def _plain(line: Column) -> Column:
    """Lower-cased words of one line, none for a copyright line."""
    marked = reduce(or_, (F.contains(line, F.lit(mark)) for mark in COPYRIGHT_MARKS))
    without = F.when(marked, F.regexp_replace(line, COPYRIGHT_LINES, "")).otherwise(line)
    return F.btrim(F.regexp_replace(without, r"[^\p{L}\p{N}]+", " "))


def with_digests(texts: DataFrame) -> DataFrame:
    """One row for each text as a whole, as ``line`` 0, and for each of its lines, with the ``digest`` of the canonical form.

    Rows without a word or too long to be a licence are dropped. Each line is made
    plain once, and the plain lines make up the whole text. Spellings are replaced
    between double spaces, so that neighbours don't share one. A title above a text
    doesn't count as part of it.
    """
    lines = F.transform(F.split(F.lower(F.col("text").cast("string")), "\n"), _plain)
    full = F.filter("_lines", lambda line: line != "")
    titled = (F.size(full) > 1) & F.get(full, F.lit(0)).rlike(TITLE)
    whole = F.array_join(F.when(titled, F.slice(full, 2, F.size(full))).otherwise(full), " ")
    units = (
        texts.withColumn("_lines", lines)
        .select(*(c for c in texts.columns if c != "text"), F.posexplode_outer(F.concat(F.array(whole), "_lines")).alias("line", "_unit"))
        .where(F.length("_unit").between(1, MOST_CHARACTERS))
    )
    spaced = lambda text: f" {text.replace(' ', '  ')} "
    form = F.concat(F.lit(" "), F.replace("_unit", F.lit(" "), F.lit("  ")), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        form = F.replace(form, F.lit(spaced(spelling)), F.lit(spaced(usual)))
    form = F.regexp_replace(F.btrim(F.replace(form, F.lit("  "), F.lit(" "))), NOTICE_START, "")
    return units.withColumn("digest", F.coalesce(F.sha2(form, 256), F.lit(""))).drop("_unit")


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, digest) of every known full text and notice; a fixed small table."""
    rows = [*FULL_TEXTS.items(), *((licence, name) for licence, names in NAMES.items() for name in names)]
    known = spark.createDataFrame(rows, "licence string, text string")
    return with_digests(known).where("line = 0").select("licence", "digest").distinct()


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, line, licence) for every known licence; line 0 is the whole document.

    Null and empty texts match nothing. Repeated rows repeat their matches, and a
    document of one line that is a notice matches as a whole and as line 1.
    """
    known = F.broadcast(known_licences(docs.sparkSession))  # as many rows as licence_texts lists
    return with_digests(docs.select("doc_id", "text")).join(known, "digest").select("doc_id", "line", "licence")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text and licence notice in the documents."""
    return find_licences(read_corpus(spark, data_dir))
