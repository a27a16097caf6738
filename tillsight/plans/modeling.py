"""Model jobs: scaling, k-means fits, elbow and silhouette curves, choice of
k, training and saving a segment model, silhouettes of the published model,
and the end-to-end segmentation run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import DEFAULT, FEATURES, MODEL_FEATURE_COLUMNS, Settings
from tillsight.operators import kmeans
from tillsight.operators import segments as seg
from tillsight.operators import silhouette as sil
from tillsight.operators.features import customer_features, derived_features
from tillsight.plans import acceptance, ingest, segments, star
from tillsight.plans.features import clean_features
from tillsight.sources import model_store, storage
from tillsight.sources.tables import table_path

MODEL_NAMES = {column: name for name, column in MODEL_FEATURE_COLUMNS.items()}


@dataclass(frozen=True)
class Scaling:
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def z(self) -> list[F.Column]:
        return [
            ((F.col(f).cast("double") - F.lit(m)) / F.lit(s if s else 1.0)).alias(f)
            for f, m, s in zip(FEATURES, self.means, self.stds)
        ]


def scaling_of(features: DataFrame) -> Scaling:
    """Mean and population standard deviation of each feature, in one aggregate."""
    row = features.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in FEATURES],
    ).first()
    return Scaling(
        tuple(float(row[f"m_{f}"] or 0.0) for f in FEATURES),
        tuple(float(row[f"s_{f}"] or 0.0) for f in FEATURES),
    )


def standardized(features: DataFrame, scaling: Scaling) -> DataFrame:
    return features.select("customer_id", *scaling.z())


def scaled(features: DataFrame) -> tuple[DataFrame, Scaling]:
    """z-scores of a feature table and their scaling. The table is read several times, so the caller keeps it persisted."""
    scaling = scaling_of(features)
    return standardized(features, scaling), scaling


def scaled_customers(spark: SparkSession, data_dir: str, settings: Settings) -> tuple[DataFrame, Scaling]:
    return scaled(clean_features(spark, data_dir, settings))


def standardize_features(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """z-scores of the five features; the scaling statistics are written alongside."""
    z, scaling = scaled_customers(spark, data_dir, settings)
    stats = spark.createDataFrame(
        [(MODEL_NAMES[f], i, m, s) for i, (f, m, s) in enumerate(zip(FEATURES, scaling.means, scaling.stds))],
        "feature string, position int, mean double, std double",
    )
    tables = storage.store(spark, output_dir)
    tables.write("scaling_statistics", stats.coalesce(1))
    return z


SILHOUETTE_COLUMNS = "k int, score double"


@dataclass
class Sweep:
    """Fits of every candidate k over one scaled customer table."""

    z: DataFrame
    scaling: Scaling
    result: kmeans.FitResult
    customers: int


def model_sweep(spark: SparkSession, data_dir: str, settings: Settings, ks: list[int]) -> Sweep:
    """Fit k-means runs for ``ks`` over today's customers."""
    return sweep_features(clean_features(spark, data_dir, settings), settings, ks)


def sweep_features(features: DataFrame, settings: Settings, ks: list[int]) -> Sweep:
    """Fit k-means runs for ``ks`` over any table of customers and features, ten k-means++ restarts each."""
    params = settings.kmeans
    z, scaling = scaled(features)
    points = kmeans.prepare_points(z, list(FEATURES), "customer_id")
    fits = kmeans.fit_many(points, len(FEATURES), [k for k in ks if k > 1], params.restarts, params.seed, params.max_iter, params.tol)
    sweep = Sweep(z, scaling, fits, points.count())
    points.unpersist()
    return sweep


def all_ks(settings: Settings) -> list[int]:
    params = settings.kmeans
    return sorted(set(range(2, params.max_clusters + 1)) | set(params.silhouette_ks) | {params.k})


def labelled(z: DataFrame, centers: np.ndarray, name: str = "cluster") -> DataFrame:
    points = [F.col(f) for f in FEATURES]
    return z.withColumn(name, seg.nearest_cluster(points, {i: tuple(c) for i, c in enumerate(centers)}))


def kmeans_fit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Label every customer with the best of ten k-means++ restarts at k."""
    sweep = model_sweep(spark, data_dir, settings, [settings.kmeans.k])
    best = sweep.result.best(settings.kmeans.k)
    return labelled(sweep.z, best.centers).select("customer_id", F.col("cluster").cast("int"))


def elbow_values(sweep: Sweep, settings: Settings) -> list[tuple[int, float]]:
    nonconstant = sum(1 for s in sweep.scaling.stds if s)
    out = [(1, float(sweep.customers * nonconstant))]
    for k in range(2, settings.kmeans.max_clusters + 1):
        out.append((k, float(sweep.result.best(k).cost)))
    return out


def elbow_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """WCSS of the best fit for k = 1..max_clusters; k = 1 is exact."""
    sweep = model_sweep(spark, data_dir, settings, all_ks(settings))
    return spark.createDataFrame(elbow_values(sweep, settings), "k int, wcss double")


def silhouette_table(spark: SparkSession, sweep: Sweep, settings: Settings, output_dir: str | None = None) -> list[tuple[int, float]]:
    """Exact silhouette of each candidate k's best labels; labels and scores are written too."""
    ks = list(settings.kmeans.silhouette_ks)
    z = sweep.z
    for i, k in enumerate(ks):
        z = labelled(z, sweep.result.best(k).centers, f"label_{i}")
    z = z.persist(StorageLevel.MEMORY_AND_DISK)
    tables = storage.store(spark, output_dir)
    tables.write("silhouette_labels", z.select("customer_id", *[F.col(f"label_{i}").alias(f"k{k}") for i, k in enumerate(ks)]))
    points = sil.prepare(z, list(FEATURES), [f"label_{i}" for i in range(len(ks))], "customer_id")
    scores, _ = sil.exact_silhouettes(points, len(FEATURES), ks)
    points.unpersist()
    z.unpersist()
    table = [(k, float(score)) for k, score in zip(ks, scores)]
    tables.write("silhouette_scores", spark.createDataFrame(table, SILHOUETTE_COLUMNS).coalesce(1))
    return table


def silhouette_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Exact mean silhouette of the best k-means labels for each candidate k."""
    sweep = model_sweep(spark, data_dir, settings, list(settings.kmeans.silhouette_ks))
    return spark.createDataFrame(silhouette_table(spark, sweep, settings, output_dir), SILHOUETTE_COLUMNS)


def pick_k(scores: list[tuple[int, float]], min_k: int) -> tuple[int, int, float]:
    """Best-scoring k (smallest on ties), floored at ``min_k``."""
    best_k, best_score = min(scores, key=lambda ks: (-ks[1], ks[0]))
    return max(best_k, min_k), best_k, best_score


def choose_k(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    sweep = model_sweep(spark, data_dir, settings, list(settings.kmeans.silhouette_ks))
    k, best_k, best_score = pick_k(silhouette_table(spark, sweep, settings), settings.kmeans.min_k)
    return spark.createDataFrame([(k, best_k, float(best_score))], "k int, best_k int, best_score double")


def trained_model(sweep: Sweep, k: int, model_id: int) -> seg.SegmentModel:
    best = sweep.result.best(k)
    return seg.SegmentModel(
        model_id=model_id,
        feature_names=tuple(MODEL_NAMES[f] for f in FEATURES),
        means=sweep.scaling.means,
        stds=sweep.scaling.stds,
        centers={i: tuple(float(v) for v in c) for i, c in enumerate(best.centers)},
    )


@dataclass
class Training:
    """A trained model, the cluster of every customer in it, and the costs of all k tried."""

    model: seg.SegmentModel
    labels: DataFrame
    elbow: list[tuple[int, float]]


def train_on_features(features: DataFrame, output_dir: str | None, settings: Settings, model_id: int) -> Training:
    """Choose k and fit the model on a table with a ``customer_id`` and the five features; nothing is saved but the scores of k."""
    spark = features.sparkSession
    sweep = sweep_features(features, settings, all_ks(settings))
    k, _, _ = pick_k(silhouette_table(spark, sweep, settings, output_dir), settings.kmeans.min_k)
    model = trained_model(sweep, k, model_id)
    labels = labelled(sweep.z, np.array([model.centers[c] for c in sorted(model.centers)]))
    return Training(model, labels.select("customer_id", F.col("cluster").cast("int")), elbow_values(sweep, settings))


def save_model(spark: SparkSession, model: seg.SegmentModel, output_dir: str | None, name: str = "trained_model") -> str:
    return model_store.save(spark, model, f"{storage.output_root(spark, output_dir)}/{name}", dt.datetime.now())


def train_segment_model(spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings, model_id: int) -> tuple[DataFrame, seg.SegmentModel, str]:
    training = train_on_features(clean_features(spark, data_dir, settings), output_dir, settings, model_id)
    folder = save_model(spark, training.model, output_dir)
    storage.store(spark, output_dir).write("elbow_curve", spark.createDataFrame(training.elbow, "k int, wcss double").coalesce(1))
    return training.labels, training.model, folder


def segment_model_train(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Choose k, fit, save the model and elbow curve; return each customer's cluster."""
    labels, _, _ = train_segment_model(spark, data_dir, output_dir, settings, model_id=1)
    return labels


def train_and_score(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Train and save a model on all purchases, then place the scoring requests with the saved model.

    ``center`` is the centroid of the request's cluster in original units. A request
    that lacks a feature has neither cluster nor center.
    """
    _, _, folder = train_segment_model(spark, data_dir, output_dir, settings, model_id=1)
    model = model_store.load(spark, folder)
    missing = F.lit(None).cast("double")
    requests = segments.read_scoring_requests(spark, data_dir)
    requests = requests.withColumns({f: F.nanvl(F.col(f).cast("double"), missing) for f in FEATURES})
    place = {MODEL_FEATURE_COLUMNS[name]: i for i, name in enumerate(model.feature_names)}
    centers = [
        F.array(*(F.lit(float(model.centers[c][place[f]] * model.stds[place[f]] + model.means[place[f]])) for f in FEATURES))
        for c in range(len(model.centers))
    ]
    scored = segments.score_requests(requests, model).withColumn("center", F.get(F.array(*centers), F.col("cluster")))
    tables = storage.store(spark, output_dir)
    tables.write("scored_with_trained_model", scored.select("request_id", "customer_id", "cluster", "center"))
    return tables.read("scored_with_trained_model")


def carried_numbers(overlaps: list[tuple[int, int, int]], published: list[int]) -> dict[int, int]:
    """New number of each trained cluster, from (published cluster, trained cluster, customers) counts.

    Clusters are matched one to one, the pair with most customers first, then the smaller
    published and the smaller trained cluster. A matched cluster takes its partner's
    number. The others follow the greatest published number, largest first.
    """
    numbers: dict[int, int] = {}
    taken: set[int] = set()
    for old, new, _ in sorted(overlaps, key=lambda o: (-o[2], o[0], o[1])):
        if old not in taken and new not in numbers:
            numbers[new] = old
            taken.add(old)
    sizes: dict[int, int] = {}
    for _, new, customers in overlaps:
        sizes[new] = sizes.get(new, 0) + customers
    others = sorted(sizes.keys() - numbers.keys(), key=lambda new: (-sizes[new], new))
    return numbers | {new: max(published) + k for k, new in enumerate(others, 1)}


def segment_model_retrain(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Train on today's customers and save the model with the published model's segment numbers where segments agree.

    Returns each customer's published, trained and carried-over cluster.
    """
    features = clean_features(spark, data_dir, settings).persist(StorageLevel.MEMORY_AND_DISK)
    published = segments.load_latest_model(spark, data_dir)
    training = train_on_features(features, output_dir, settings, published.model_id + 1)
    old = segments.assign_features(features, published).select("customer_id", F.col("cluster").alias("published_cluster"))
    both = storage.cut_lineage(old.join(training.labels.withColumnRenamed("cluster", "trained_cluster"), "customer_id"))
    counts = both.groupBy("published_cluster", "trained_cluster").agg(F.count(F.lit(1)).alias("customers")).collect()
    numbers = carried_numbers([tuple(row) for row in counts], list(published.centers))
    centers = {numbers[cluster]: center for cluster, center in training.model.centers.items() if cluster in numbers}
    save_model(spark, replace(training.model, centers=dict(sorted(centers.items()))), output_dir, "retrained_model")
    cluster = F.create_map(*(F.lit(value) for pair in numbers.items() for value in pair))[F.col("trained_cluster")]
    return both.select("customer_id", "published_cluster", "trained_cluster", cluster.cast("int").alias("cluster"))


def order_history_segmentation(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Segment the buyers of the order table of a data folder, and save the model."""
    orders = spark.read.parquet(table_path(data_dir, "orders"))
    purchases = orders.select(F.col("o_custkey").alias("customer_id"), F.col("o_orderdate").cast("date").alias("purchase_date"), F.col("o_totalprice").alias("total_spend"))
    return segment_purchases(purchases, output_dir=output_dir, settings=settings)


def segment_purchases(
    purchases: DataFrame, as_of: dt.date | None = None, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Segment the buyers of any table of finished purchases: customer_id, purchase_date and total_spend.

    Nothing is cleaned or adjusted; rows that lack one of the three are left out. Features
    are as of the latest purchase unless a date is given. The model is saved.
    """
    spark = purchases.sparkSession
    spend = F.nanvl(F.col("total_spend").cast("double"), F.lit(None).cast("double"))
    filled = purchases.select("customer_id", "purchase_date", spend.alias("total_spend")).dropna()
    totals = storage.cut_lineage(
        filled.groupBy("customer_id").agg(
            F.sum("total_spend").alias("monetary"),
            F.count(F.lit(1)).alias("frequency"),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
        )
    )
    as_of = as_of or totals.agg(F.max("last_date")).first()[0]
    features = derived_features(totals, as_of)
    training = train_on_features(features.select("customer_id", *FEATURES), output_dir, settings, model_id=1)
    save_model(spark, training.model, output_dir, "order_history_model")
    return features.join(training.labels, "customer_id").select("customer_id", *FEATURES, "cluster")


CENTROID_Z_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("members", T.LongType())]
)


def lloyd_kmeans_fixed_start(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, rounds: int = 20) -> DataFrame:
    """Deterministic Lloyd rounds from the k smallest customer ids' z vectors."""
    k = settings.kmeans.k
    z, _ = scaled_customers(spark, data_dir, settings)
    start = z.orderBy("customer_id").limit(k).collect()
    centers = np.array([[row[f] for f in FEATURES] for row in start])
    points = kmeans.prepare_points(z, list(FEATURES), "customer_id")
    run = kmeans.fixed_start_lloyd(points, len(FEATURES), centers, rounds)
    points.unpersist()
    rows = [(c, *[float(v) for v in run.centers[c]], int(run.counts[c])) for c in range(len(run.centers))]
    return spark.createDataFrame(rows, CENTROID_Z_SCHEMA)


def _published_points(spark: SparkSession, data_dir: str, settings: Settings):
    model = segments.load_latest_model(spark, data_dir)
    features = clean_features(spark, data_dir, settings)
    assigned = segments.assign_features(features, model)
    zcols = [c.alias(f"z{i}") for i, c in enumerate(seg.z_scores(model))]
    scored = assigned.select("customer_id", "cluster", *zcols)
    points = sil.prepare(scored, [f"z{i}" for i in range(len(zcols))], ["cluster"], "customer_id")
    return points, model


def silhouette_of_published_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact mean silhouette of the latest model's assignment of today's customers."""
    points, model = _published_points(spark, data_dir, settings)
    scores, n = sil.exact_silhouettes(points, len(model.feature_names), [model.k])
    clusters = points.select("y0").distinct().count()
    points.unpersist()
    return spark.createDataFrame([(float(scores[0]), n, clusters)], "score double, customers bigint, clusters int")


def silhouette_sampled(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, sample_size: int = 20_000) -> DataFrame:
    """Silhouette estimate from a uniform sample scored against all customers."""
    points, model = _published_points(spark, data_dir, settings)
    scores, used = sil.sampled_silhouettes(points, len(model.feature_names), [model.k], sample_size)
    points.unpersist()
    return spark.createDataFrame([(float(scores[0]), used)], "score double, sample_size bigint")


def segmentation_full_run(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Ingest, validate, build features, choose and fit the model, profile,
    publish the star schema, export BI tables, write the report and save the
    model. Returns each published table with its row count.

    Only ingest and its gate read the raw feed; all later steps start from the
    clean table.
    """
    tables = storage.store(spark, output_dir)
    clean = ingest.purchase_ingest(spark, data_dir, output_dir, settings)
    # A raw feed always breaks some quality rule, so that report doesn't stop the
    # run; sales that ingest lost or doubled, or too many rejects, do.
    ingest.purchase_quality_gate(spark, data_dir, output_dir, settings, enforce=False)
    acceptance.accept(spark, data_dir, clean, output_dir, settings)
    features = customer_features(clean, settings.dates.as_of).persist(StorageLevel.MEMORY_AND_DISK)
    training = train_on_features(features, output_dir, settings, model_id=1)
    model = training.model
    save_model(spark, model, output_dir)
    tables.write("elbow_curve", spark.createDataFrame(training.elbow, "k int, wcss double").coalesce(1))
    customers, profiles = star.customer_dim(spark, features, model, settings)
    products = star.product_dim(clean, settings)
    regions = star.region_dim(clean, star.read_region_facts(spark, data_dir), settings)
    fact = star.assemble_fact(clean, customers, products, regions, settings)
    outputs = {
        "fact": (fact, ["transaction_month"]),
        "product_dimension": (products, None),
        "region_dimension": (regions, None),
        "customer_dimension": (customers.select(*star.CUSTOMER_DIM_COLUMNS), None),
        "cluster_summary": (profiles, None),
        "radar_chart": (segments.radar_values(profiles), None),
    }
    counts = []
    for name, (df, parts) in outputs.items():
        tables.write(name, df, partition_by=parts)
        counts.append((name, tables.read(name).count()))
    for name in ("Transactions", "Cluster_Summary", "Customer_Segments"):
        source = {"Transactions": "fact", "Cluster_Summary": "cluster_summary", "Customer_Segments": "customer_dimension"}[name]
        tables.write(f"bi/{name}", tables.read(source), fmt="csv", options=storage.CSV_OPTIONS)
    lines = segments.report_lines(profiles)
    tables.write("segment_report", lines.orderBy("line_no").select("line").coalesce(1), fmt="text")
    counts.append(("segment_report", lines.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

