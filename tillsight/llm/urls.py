"""URL filters: host and path rules first, a learned verdict for all other URLs.

The learned part is a logistic regression on hashed character sequences of host
and path, fitted to a small labelled table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)
TRAINING_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Applies to a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z lower-cased) and path; both are empty for null and without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return pages.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The rule with most characters that fits, as a struct of ``rule`` and ``verdict``; else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + rule.host) & F.col("path").startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def with_grams(pages: DataFrame) -> DataFrame:
    """Adds ``grams``, the character sequences of host and path; ``^`` and ``$`` mark the ends."""
    characters = F.split(F.concat(F.lit("^"), "host", "path", F.lit("$")), "")

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("_characters") - n, F.lit(0)))
        return F.transform(starts, lambda i: F.concat_ws("", *[F.get("_characters", i + k) for k in range(n)]))

    return pages.withColumn("_characters", characters).withColumn("grams", F.concat(*map(runs, GRAMS))).drop("_characters")


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """Fit to (url, blocked) rows, at most TRAINING_ROWS of them by the hash of their URL; blocked is 1 or 0, other rows don't count.

    An address without host and path is added as allowed, so an empty table allows every URL.
    """
    rows = labelled.select("url", F.col("blocked").cast("double").alias("label")).where("label in (0, 1)")
    rows = rows.orderBy(F.xxhash64("url"), "url", "label").limit(TRAINING_ROWS)
    no_address = labelled.sparkSession.range(1).select(F.lit(None).cast("string"), F.lit(0.0))
    known = with_grams(with_parts(rows.union(no_address)))
    vectors = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return Pipeline(stages=[vectors, LogisticRegression(regParam=0.001, maxIter=50)]).fit(known)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    Null and malformed URLs are judged as an empty host and path; repeated rows are
    judged alike. URLs of any length are read whole, in time that grows with their length.
    """
    judged = fit_urls(labelled).transform(with_grams(with_parts(pages.select("page_id", "url"))))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    chosen = judged.withColumn("_rule", longest_rule(rules))
    return chosen.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"))
