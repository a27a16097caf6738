"""Jobs over the latest published segment model: assignment, profiles,
strategies, radar and report lines, scoring, model round trip and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULT, FEATURES, MODEL_FEATURE_COLUMNS, Settings
from tillsight.operators import segments as seg
from tillsight.plans.features import (
    CUSTOMER_FEATURES_SQL,
    TRAIN_WINDOW_FEATURES_SQL,
    clean_features,
    train_window_features,
)
from tillsight.plans.ingest import CLEAN_PURCHASES_SQL, enriched_purchases
from tillsight.sources import model_store, storage
from tillsight.sources.tables import (
    read_purchases,
    read_scoring_requests,
    read_segment_centroids,
    read_segment_models,
)

ASSIGNMENT_COLUMNS = (
    "customer_id",
    "model_id",
    "cluster",
    "recency",
    "frequency",
    "monetary",
    "customer_lifetime",
    "avg_purchase_interval",
)


def load_latest_model(spark: SparkSession, data_dir: str) -> seg.SegmentModel:
    return seg.latest_model(read_segment_models(spark, data_dir), read_segment_centroids(spark, data_dir))


def assign_features(features: DataFrame, model: seg.SegmentModel) -> DataFrame:
    """Assign customer feature rows with ``model``; features copied unchanged."""
    return seg.assign(features, model).withColumn("model_id", F.lit(model.model_id)).select(*ASSIGNMENT_COLUMNS)


def cluster_centroids_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest model's centroids as center * std + mean, by feature name."""
    return seg.centroids_in_original_units(spark, load_latest_model(spark, data_dir))


def centroid_thresholds(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Strategy thresholds over the latest model's centroids."""
    return seg.strategy_thresholds(cluster_centroids_original_units(spark, data_dir), settings.strategy)


def customer_segment_assignment(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every customer's segment under the latest published model."""
    return assign_features(clean_features(spark, data_dir, settings), load_latest_model(spark, data_dir))


def cluster_strategies(spark: SparkSession, model: seg.SegmentModel, settings: Settings) -> DataFrame:
    """(cluster, targeting_strategy) of every cluster of a model, from its centroids in original units."""
    centroids = seg.centroids_in_original_units(spark, model)
    thresholds = seg.strategy_thresholds(centroids, settings.strategy).first()
    strategy = seg.targeting_strategy(settings.strategy, thresholds["monetary_p75"], thresholds["frequency_median"])
    return centroids.select("cluster", strategy.alias("targeting_strategy"))


def profile_segments(spark: SparkSession, assigned: DataFrame, model: seg.SegmentModel, settings: Settings) -> DataFrame:
    """Cluster summary: member means, counts and the centroid-based strategy.

    Every cluster of the model appears, members or not. The strategy rules
    read the centroids in original units, not the member means.
    """
    strategies = cluster_strategies(spark, model, settings)
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES],
        F.count(F.lit(1)).alias("customer_count"),
    )
    return (
        F.broadcast(strategies)
        .join(means, "cluster", "left")
        .select(
            "cluster",
            *FEATURES,
            F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("customer_count"),
            "targeting_strategy",
        )
    )


def segment_profiles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    model = load_latest_model(spark, data_dir)
    assigned = assign_features(clean_features(spark, data_dir, settings), model)
    return profile_segments(spark, assigned, model, settings)


def segment_profile_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Write and return the cluster summary."""
    tables = storage.store(spark, output_dir)
    tables.write("cluster_summary", segment_profiles(spark, data_dir, settings).coalesce(1))
    return tables.read("cluster_summary")


def radar_values(profiles: DataFrame) -> DataFrame:
    """Min-max scale each feature mean across clusters; 0 when constant.

    The profile table has one row per cluster, so the extremes come from
    one small aggregate applied as literals.
    """
    bounds = profiles.agg(*[F.min(f).alias(f"{f}_lo") for f in FEATURES], *[F.max(f).alias(f"{f}_hi") for f in FEATURES]).first()
    cols = []
    for f in FEATURES:
        lo, hi = bounds[f"{f}_lo"], bounds[f"{f}_hi"]
        if lo is None or hi == lo:
            value = F.when(F.col(f).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            value = (F.col(f) - F.lit(lo)) / F.lit(hi - lo)
        cols.append(value.cast("double").alias(f))
    return profiles.select(F.col("cluster"), *cols)


def radar_table(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write and return the radar table, with the cluster as a real column."""
    tables = storage.store(spark, output_dir)
    tables.write("radar_chart", radar_values(segment_profiles(spark, data_dir, settings)).coalesce(1))
    return tables.read("radar_chart")


def report_lines(profiles: DataFrame) -> DataFrame:
    lines = profiles.select(
        "cluster",
        F.format_string("Cluster %d: %d customers, Strategy: %s", "cluster", "customer_count", "targeting_strategy").alias("line"),
    )
    return lines.select(F.row_number().over(Window.orderBy("cluster")).cast("int").alias("line_no"), "line")


def segment_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Write the report as one text file in line order and return its lines.

    The profile table has one row per cluster, so ordering it in one task
    is bounded by the number of clusters.
    """
    lines = report_lines(segment_profiles(spark, data_dir, settings)).persist()
    tables = storage.store(spark, output_dir)
    tables.write("segment_report", lines.orderBy("line_no").select("line").coalesce(1), fmt="text")
    return lines


def scoring_input(requests: DataFrame) -> DataFrame:
    """Requests with whole-row retries collapsed to one row per request."""
    return requests.dropDuplicates(["request_id"])


def score_requests(requests: DataFrame, model: seg.SegmentModel) -> DataFrame:
    return (
        seg.assign(scoring_input(requests), model)
        .withColumn("model_id", F.lit(model.model_id))
        .select("request_id", "customer_id", "model_id", "cluster")
    )


def segment_scoring(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every request with the latest model; write and return the result."""
    scored = score_requests(read_scoring_requests(spark, data_dir), load_latest_model(spark, data_dir))
    tables = storage.store(spark, output_dir)
    tables.write("scored_requests", scored)
    return tables.read("scored_requests")


def feature_drift_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Compare each model feature of today's customers and of the requests with the latest model's training data.

    NaN counts as missing. ``mean_shift`` is in standard deviations of the training data.
    """
    model = load_latest_model(spark, data_dir)
    populations = {
        "customers": clean_features(spark, data_dir, settings),
        "requests": scoring_input(read_scoring_requests(spark, data_dir)),
    }
    missing = F.lit(None).cast("double")
    parts = []
    for population, rows in populations.items():
        cells = [
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(float(mean)).alias("model_mean"),
                F.lit(float(std)).alias("model_std"),
                F.nanvl(F.col(MODEL_FEATURE_COLUMNS[name]).cast("double"), missing).alias("value"),
            )
            for name, mean, std in zip(model.feature_names, model.means, model.stds)
        ]
        parts.append(rows.select(F.lit(population).alias("population"), F.inline(F.array(*cells))))
    unit = F.when(F.col("model_std") == 0, 1.0).otherwise(F.col("model_std"))
    return (
        parts[0]
        .union(parts[1])
        .groupBy("population", "feature", "model_mean", "model_std")
        .agg(
            F.count("value").alias("filled"),
            F.count_if(F.col("value").isNull()).alias("missing"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
        .withColumn("mean_shift", (F.col("mean") - F.col("model_mean")) / unit)
        .select("population", "feature", "filled", "missing", "mean", "std", "model_mean", "model_std", "mean_shift")
    )


def segment_model_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the latest model, load it back, and list it per cluster and feature."""
    model = load_latest_model(spark, data_dir)
    folder = storage.output_root(spark, output_dir) + "/segment_model"
    trained_at = read_segment_models(spark, data_dir).where(F.col("model_id") == model.model_id).first()["trained_at"]
    path = model_store.save(spark, model, folder, trained_at)
    return model_store.as_rows(spark, model_store.load(spark, path))


def _drift_pairs(left: DataFrame, right: DataFrame, left_name: str, right_name: str, by_left: bool) -> DataFrame:
    pairs = left.select("customer_id", F.col("cluster").alias(left_name)).join(
        right.select("customer_id", F.col("cluster").alias(right_name)), "customer_id"
    )
    counted = pairs.groupBy(left_name, right_name).agg(F.count(F.lit(1)).alias("customers"))
    if by_left:
        total = F.sum("customers").over(Window.partitionBy(left_name))
    else:
        total = F.sum("customers").over(Window.partitionBy())
    return counted.withColumn("share", F.col("customers").cast("double") / total.cast("double"))


def model_assignment_drift(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cross-tab of each customer's cluster under the two most recent models."""
    latest, previous = seg.published_models(read_segment_models(spark, data_dir), read_segment_centroids(spark, data_dir), 2)
    features = clean_features(spark, data_dir, settings).persist()
    both = features.withColumn("_prev", seg.nearest_cluster(seg.z_scores(previous), previous.centers)).withColumn(
        "_latest", seg.nearest_cluster(seg.z_scores(latest), latest.centers)
    )
    counted = both.groupBy(F.col("_prev").alias("previous_cluster"), F.col("_latest").alias("latest_cluster")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    total = counted.agg(F.sum("customers")).first()[0]
    return counted.withColumn("share", F.col("customers").cast("double") / F.lit(float(total)))


def train_test_segment_stability(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Training-window segment against full-period segment, same latest model."""
    model = load_latest_model(spark, data_dir)
    train = seg.assign(train_window_features(spark, data_dir, settings), model)
    full = seg.assign(clean_features(spark, data_dir, settings), model)
    return _drift_pairs(train, full, "train_cluster", "full_cluster", by_left=True)


def holdout_repurchase_by_cluster(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per training-period segment: customers buying again in the hold-out months."""
    model = load_latest_model(spark, data_dir)
    train = seg.assign(train_window_features(spark, data_dir, settings), model).select("customer_id", "cluster")
    clean = enriched_purchases(read_purchases(spark, data_dir), settings)
    test_spend = (
        clean.where(F.col("transaction_month") >= F.lit(settings.dates.split_month))
        .groupBy("customer_id")
        .agg(F.sum("total_spend").alias("_spend"))
    )
    return (
        train.join(test_spend, "customer_id", "left")
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_spend").alias("repurchasers"),
            F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(38,2)").alias("holdout_spend"),
        )
        .select(
            "cluster",
            "customers",
            "repurchasers",
            (F.col("repurchasers").cast("double") / F.col("customers").cast("double")).alias("repurchase_rate"),
            "holdout_spend",
        )
    )


def top_customers_by_monetary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, top: int = 10) -> DataFrame:
    """The highest-spending customers of each segment.

    ``row_number() <= top`` lets the optimizer keep only the top rows per
    cluster in each map task before the shuffle, so a cluster with millions
    of customers moves ``top`` rows per task.
    """
    assigned = customer_segment_assignment(spark, data_dir, settings)
    w = Window.partitionBy("cluster").orderBy(F.desc("monetary"), F.asc("customer_id"))
    return (
        assigned.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("cluster", F.col("rank").cast("int"), "customer_id", "monetary")
    )


def _feature_value(name: str) -> str:
    i = f"list_position(m.feature_names, '{name}')"
    return f"c.center[{i}] * m.feature_stds[{i}] + m.feature_means[{i}]"


# DuckDB statement of the latest model's centroids in original units.
CENTROIDS_ORIGINAL_UNITS_SQL = f"""
WITH m AS (SELECT * FROM segment_models ORDER BY trained_at DESC, model_id DESC LIMIT 1),
c AS (SELECT DISTINCT model_id, cluster, center FROM segment_centroids WHERE model_id = (SELECT model_id FROM m))
SELECT c.cluster, {_feature_value('Recency')} AS recency, {_feature_value('Frequency')} AS frequency,
       {_feature_value('Monetary')} AS monetary, {_feature_value('Customer_Lifetime')} AS customer_lifetime,
       {_feature_value('Avg_Purchase_Interval')} AS avg_purchase_interval
FROM c, m
"""


def _z_list(source: str) -> str:
    """DuckDB list of a row's z-scores in the latest model's feature order."""
    value = (
        "CASE m.feature_names[i] WHEN 'Recency' THEN CAST({s}.recency AS DOUBLE) "
        "WHEN 'Frequency' THEN CAST({s}.frequency AS DOUBLE) WHEN 'Monetary' THEN CAST({s}.monetary AS DOUBLE) "
        "WHEN 'Customer_Lifetime' THEN CAST({s}.customer_lifetime AS DOUBLE) "
        "WHEN 'Avg_Purchase_Interval' THEN CAST({s}.avg_purchase_interval AS DOUBLE) END"
    ).format(s=source)
    return (
        f"list_transform(range(1, len(m.feature_names) + 1), lambda i: ({value} - m.feature_means[i]) / "
        f"CASE WHEN m.feature_stds[i] = 0 THEN 1.0 ELSE m.feature_stds[i] END)"
    )


def _nearest_sql(rows_cte: str, key: str, carry: str, model_rank: int = 0) -> str:
    return f"""
WITH m AS (SELECT * FROM segment_models ORDER BY trained_at DESC, model_id DESC LIMIT 1 OFFSET {model_rank}),
c AS (SELECT DISTINCT cluster, center FROM segment_centroids WHERE model_id = (SELECT model_id FROM m)),
r AS ({rows_cte}),
z AS (SELECT r.*, {_z_list('r')} AS zs FROM r, m),
d AS (
  SELECT z.*, c.cluster AS cl,
         list_sum(list_transform(range(1, len(z.zs) + 1), lambda i: (z.zs[i] - c.center[i]) * (z.zs[i] - c.center[i]))) AS dist
  FROM z, c
),
best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY dist, cl) = 1)
SELECT {carry}, (SELECT model_id FROM m) AS model_id,
       CAST(CASE WHEN list_has_any(list_transform(zs, lambda v: v IS NULL), [true]) THEN NULL ELSE cl END AS INTEGER) AS cluster
FROM best
"""


# DuckDB statement of the latest model's assignment of every customer.
ASSIGNMENT_SQL = _nearest_sql(
    CUSTOMER_FEATURES_SQL,
    "customer_id",
    "customer_id, recency, frequency, monetary, customer_lifetime, avg_purchase_interval",
)

# DuckDB statement of request scoring: retries collapse, null features give a null cluster.
SCORING_SQL = _nearest_sql("SELECT DISTINCT * FROM scoring_requests", "request_id", "request_id, customer_id")

# DuckDB statement of the ten highest-spending customers per segment.
TOP_CUSTOMERS_SQL = f"""
WITH a AS ({ASSIGNMENT_SQL})
SELECT cluster, CAST(rank AS INTEGER) AS rank, customer_id, monetary FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY monetary DESC, customer_id) AS rank FROM a
) WHERE rank <= 10
"""

# DuckDB statement of the strategy thresholds over the latest model's centroids.
CENTROID_THRESHOLDS_SQL = f"""
WITH c AS ({CENTROIDS_ORIGINAL_UNITS_SQL})
SELECT quantile_cont(monetary, 0.75) AS monetary_p75, quantile_cont(frequency, 0.5) AS frequency_median FROM c
"""


def _strategy_case() -> str:
    labels = DEFAULT.strategy
    return (
        f"CASE WHEN recency < {labels.loyal_max_recency} AND monetary > th.p75 THEN '{labels.high_value}' "
        f"WHEN frequency > th.fm THEN '{labels.frequent}' "
        f"WHEN recency > {labels.inactive_min_recency} THEN '{labels.inactive}' ELSE '{labels.moderate}' END"
    )


def profiles_sql(assignment_sql: str) -> str:
    """DuckDB statement of the cluster summary over an assignment statement."""
    means = ", ".join(f"avg(CAST({f} AS DOUBLE)) AS {f}" for f in FEATURES)
    picked = ", ".join(f"m.{f}" for f in FEATURES)
    return f"""
WITH a AS ({assignment_sql}),
cent AS ({CENTROIDS_ORIGINAL_UNITS_SQL}),
th AS (SELECT quantile_cont(monetary, 0.75) AS p75, quantile_cont(frequency, 0.5) AS fm FROM cent),
strat AS (SELECT cent.cluster, {_strategy_case()} AS targeting_strategy FROM cent, th),
means AS (SELECT cluster, {means}, count(*) AS customer_count FROM a GROUP BY cluster)
SELECT s.cluster, {picked}, CAST(coalesce(m.customer_count, 0) AS BIGINT) AS customer_count, s.targeting_strategy
FROM strat s LEFT JOIN means m USING (cluster)
"""


# DuckDB statement of the cluster summary under the latest model.
SEGMENT_PROFILE_SQL = profiles_sql(ASSIGNMENT_SQL)


def _radar_value(f: str) -> str:
    return (
        f"CASE WHEN {f} IS NULL THEN NULL WHEN max({f}) OVER () = min({f}) OVER () THEN 0.0 "
        f"ELSE ({f} - min({f}) OVER ()) / (max({f}) OVER () - min({f}) OVER ()) END AS {f}"
    )


# DuckDB statement of the radar table.
RADAR_SQL = f"""
WITH p AS ({SEGMENT_PROFILE_SQL})
SELECT cluster, {", ".join(_radar_value(f) for f in FEATURES)} FROM p
"""

# DuckDB statement of the report lines.
REPORT_LINES_SQL = f"""
WITH p AS ({SEGMENT_PROFILE_SQL})
SELECT CAST(row_number() OVER (ORDER BY cluster) AS INTEGER) AS line_no,
       'Cluster ' || cluster || ': ' || customer_count || ' customers, Strategy: ' || targeting_strategy AS line
FROM p
"""


def _train_assignment_sql(model_rank: int = 0) -> str:
    return _nearest_sql(
        TRAIN_WINDOW_FEATURES_SQL, "customer_id", "customer_id, monetary", model_rank
    )


# DuckDB statement of the hold-out repurchase report.
HOLDOUT_REPURCHASE_SQL = f"""
WITH t AS ({_train_assignment_sql()}),
clean AS ({CLEAN_PURCHASES_SQL}),
spend AS (SELECT customer_id, sum(total_spend) AS s FROM clean WHERE transaction_month >= '2024-07' GROUP BY customer_id)
SELECT cluster, CAST(count(*) AS BIGINT) AS customers, CAST(count(s) AS BIGINT) AS repurchasers,
       CAST(count(s) AS DOUBLE) / count(*) AS repurchase_rate, CAST(coalesce(sum(s), 0) AS DECIMAL(38, 2)) AS holdout_spend
FROM t LEFT JOIN spend USING (customer_id) GROUP BY cluster
"""

# DuckDB statement of the train-window against full-period segment cross-tab.
TRAIN_TEST_STABILITY_SQL = f"""
WITH t AS ({_train_assignment_sql()}), f AS ({ASSIGNMENT_SQL}),
pairs AS (SELECT t.cluster AS train_cluster, f.cluster AS full_cluster, count(*) AS customers
          FROM t JOIN f USING (customer_id) GROUP BY ALL)
SELECT train_cluster, full_cluster, CAST(customers AS BIGINT) AS customers,
       CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY train_cluster) AS share
FROM pairs
"""

# DuckDB statement of the drift between the two most recent models.
MODEL_DRIFT_SQL = f"""
WITH l AS ({ASSIGNMENT_SQL}),
p AS ({_nearest_sql(CUSTOMER_FEATURES_SQL, "customer_id", "customer_id", 1)}),
pairs AS (SELECT p.cluster AS previous_cluster, l.cluster AS latest_cluster, count(*) AS customers
          FROM p JOIN l USING (customer_id) GROUP BY ALL)
SELECT previous_cluster, latest_cluster, CAST(customers AS BIGINT) AS customers,
       CAST(customers AS DOUBLE) / sum(customers) OVER () AS share
FROM pairs
"""
