"""Mixing a corpus to target domain weights, with soft membership.

A classifier fitted to a labelled table gives every document a probability for each
domain. Projected-gradient least squares then finds a rate for every document, 0 to
``MOST_COPIES``, so that the expected tokens of each domain match its target. Errors
count relative to the tokens a domain has now; as probabilities sum to one, a step
of size one then always converges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.corpus import read_corpus
from tillsight.llm.text import words
from tillsight.sources.storage import cut_lineage

TARGETS = {"clean": 0.98, "low": 0.01, "toxic": 0.01}
FEATURES = 1 << 16
TRAINING_DOCUMENTS = 10_000
MOST_COPIES = 1.0
MAX_STEPS = 400
STORED_STEPS = 10  # after so many, rates are stored, so that later steps don't repeat the earlier ones
TOLERANCE = 1e-4  # of a domain's tokens, by which a step still changes the mix


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels; rows without both don't count."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").otherwise("clean")
    return labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", domain.alias("domain"))


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text", F.lower(F.col("text").cast("string"))).withColumn("_words", words("_text")).drop("_text")


def fit_domains(docs: DataFrame, domains: DataFrame, names: list[str]) -> PipelineModel:
    """Logistic regression on hashed words, fitted to TRAINING_DOCUMENTS labelled documents at the most.

    Features aren't standardized: that gives the rarest words the largest weights, which
    fits the training documents and fails on others.

    An empty text of each domain is added, so that every domain is known and an
    empty table gives equal probabilities.
    """
    place = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    chosen = domains.where(F.col("domain").isin(names)).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", place.cast("double").alias("label"))
    none = docs.sparkSession.range(len(names)).select(F.lit("").alias("text"), F.col("id").cast("double").alias("label"))
    vectors = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", family="multinomial", regParam=0.001, maxIter=30, standardization=False)
    return Pipeline(stages=[vectors, regression]).fit(_with_words(known.union(none)))


def domain_posteriors(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """(doc_id, n_tokens, posterior) for every row; tokens are words."""
    judged = model.transform(_with_words(docs.select("doc_id", "text")))
    return judged.select("doc_id", F.size("_words").cast("long").alias("n_tokens"), vector_to_array("probability").alias("posterior"))


def _rate(steps: list[list[float]], most: float) -> Column:
    """The column ``rate`` after the given steps, each a correction per domain."""
    if not steps:
        return F.col("rate")
    taken = F.array(*(F.array(*map(F.lit, step)) for step in steps))

    def project(rate: Column, step: Column) -> Column:
        change = sum(F.get("posterior", F.lit(k)) * F.get(step, F.lit(k)) for k in range(len(steps[0])))
        return F.greatest(F.lit(0.0), F.least(F.lit(most), rate + change))

    return F.aggregate(taken, F.col("rate"), project)


def fit_rates(posteriors: DataFrame, targets: Mapping[str, float], most: float = MOST_COPIES) -> DataFrame:
    """Adds ``rate``, the expected number of copies of each document in the mix.

    The domain with the largest target keeps its tokens; the others follow from it.
    Where a domain has too few tokens for its target, all of them are used.
    """
    weights = list(targets.values())
    sums = lambda rate: [F.sum(rate * F.col("n_tokens") * F.get("posterior", F.lit(k))) for k in range(len(weights))]
    now = [value or 0.0 for value in posteriors.agg(*sums(F.lit(1.0))).first()]
    rated = posteriors.withColumn("rate", F.lit(1.0))
    anchor = weights.index(max(weights))
    wanted = [w * now[anchor] / weights[anchor] for w in weights]
    steps: list[list[float]] = []
    have = now
    for _ in range(MAX_STEPS):
        step = [(want - value) / total if total else 0.0 for want, value, total in zip(wanted, have, now)]
        steps.append(step)
        before, have = have, [value or 0.0 for value in rated.agg(*sums(_rate(steps, most))).first()]
        if all(abs(a - b) <= TOLERANCE * total for a, b, total in zip(before, have, now)):
            break
        if len(steps) == STORED_STEPS:
            rated, steps = cut_lineage(rated.withColumn("rate", _rate(steps, most))), []
    return rated.withColumn("rate", _rate(steps, most))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """(doc_id, n_tokens, posterior, rate, copies) for every row.

    ``copies`` rounds the rate up or down by a hash of the doc_id, so that the mean
    is the rate. Null and empty texts have no tokens and the posterior of an empty
    text; repeated rows get equal rates. If a domain has no labelled document, as with
    an empty labels table, the mix can't be judged and every rate is 1.
    """
    targets = targets or TARGETS
    domains = label_domains(labels)
    labelled = {row.domain for row in domains.select("domain").distinct().collect()}
    posteriors = cut_lineage(domain_posteriors(docs, fit_domains(docs, domains, list(targets))))
    rated = fit_rates(posteriors, targets) if set(targets) <= labelled else posteriors.withColumn("rate", F.lit(1.0))
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def apply_mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """The documents of the mix, each as often as it has copies, with all their columns."""
    copies = mix_documents(docs, labels, targets).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"))
    mixed = rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document."""
    return mix_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
