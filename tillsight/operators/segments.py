"""Published segment models: selection, validation and nearest-centroid assignment.

A model is small (k centroids over five features), so it is read to the
driver once and applied as literal expressions: assignment is a narrow
projection with no join and no shuffle, evaluated inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.config import FEATURES, MODEL_FEATURE_COLUMNS, StrategyLabels


class ModelError(ValueError):
    """A published model cannot be applied."""


@dataclass(frozen=True)
class SegmentModel:
    model_id: int
    feature_names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    centers: dict[int, tuple[float, ...]]

    @property
    def k(self) -> int:
        return len(self.centers)

    def columns(self) -> list[str]:
        """Our column name for each model feature, in model order."""
        return [MODEL_FEATURE_COLUMNS[name] for name in self.feature_names]

    def validate(self) -> "SegmentModel":
        missing = set(MODEL_FEATURE_COLUMNS) - set(self.feature_names)
        if missing:
            raise ModelError(f"model {self.model_id} lacks features {sorted(missing)}")
        n = len(self.feature_names)
        if len(self.means) != n or len(self.stds) != n:
            raise ModelError(f"model {self.model_id} has lists of different lengths")
        if not self.centers:
            raise ModelError(f"model {self.model_id} has no centroids")
        for cluster, center in self.centers.items():
            if len(center) != n:
                raise ModelError(f"model {self.model_id} cluster {cluster} has {len(center)} coordinates")
        return self


def published_models(models: DataFrame, centroids: DataFrame, count: int = 1) -> list[SegmentModel]:
    """The ``count`` most recent models (greatest trained_at, then model_id), newest first."""
    top = models.orderBy(F.desc("trained_at"), F.desc("model_id")).limit(count).collect()
    if len(top) < count:
        raise ModelError(f"need {count} published models, found {len(top)}")
    ids = [row["model_id"] for row in top]
    centers: dict[int, dict[int, tuple[float, ...]]] = {i: {} for i in ids}
    for row in centroids.where(F.col("model_id").isin(ids)).dropDuplicates(["model_id", "cluster"]).collect():
        centers[row["model_id"]][row["cluster"]] = tuple(row["center"])
    return [
        SegmentModel(
            model_id=row["model_id"],
            feature_names=tuple(row["feature_names"]),
            means=tuple(row["feature_means"]),
            stds=tuple(row["feature_stds"]),
            centers=dict(sorted(centers[row["model_id"]].items())),
        ).validate()
        for row in top
    ]


def latest_model(models: DataFrame, centroids: DataFrame) -> SegmentModel:
    return published_models(models, centroids, 1)[0]


def z_scores(model: SegmentModel) -> list[Column]:
    """z = (x - mean) / std in model order, std 0 treated as 1."""
    out = []
    for column, mean, std in zip(model.columns(), model.means, model.stds):
        scale = std if std else 1.0
        out.append((F.col(column).cast("double") - F.lit(float(mean))) / F.lit(float(scale)))
    return out


def nearest_cluster(points: list[Column], centers: dict[int, tuple[float, ...]]) -> Column:
    """Index of the nearest centre by Euclidean distance, ties to the smaller index.

    Squared distances are compared, which orders exactly as distances do;
    a null coordinate gives a null cluster.
    """
    candidates = []
    for cluster, center in sorted(centers.items()):
        dist = None
        for p, c in zip(points, center):
            term = (p - F.lit(float(c))) * (p - F.lit(float(c)))
            dist = term if dist is None else dist + term
        candidates.append(F.struct(dist.alias("d"), F.lit(cluster).alias("c")))
    any_null = None
    for p in points:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    best = F.array_min(F.array(*candidates)).getField("c")
    return F.when(any_null, F.lit(None).cast("int")).otherwise(best)


def assign(df: DataFrame, model: SegmentModel, name: str = "cluster") -> DataFrame:
    """Add the nearest-centroid cluster of ``model`` to rows holding the five features."""
    return df.withColumn(name, nearest_cluster(z_scores(model), model.centers))


CENTROID_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType())] + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)


def centroids_in_original_units(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """Each centroid as center * std + mean, under our fixed feature names."""
    rows = []
    for cluster, center in model.centers.items():
        values = {col: c * s + m for col, c, s, m in zip(model.columns(), center, model.stds, model.means)}
        rows.append((cluster, *[float(values[f]) for f in FEATURES]))
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def strategy_thresholds(centroids: DataFrame, labels: StrategyLabels) -> DataFrame:
    """75th percentile of centroid monetary and median centroid frequency, interpolated."""
    return centroids.agg(
        F.percentile(F.col("monetary"), F.lit(labels.monetary_quantile)).cast("double").alias("monetary_p75"),
        F.percentile(F.col("frequency"), F.lit(labels.frequency_quantile)).cast("double").alias("frequency_median"),
    )


def targeting_strategy(labels: StrategyLabels, monetary_p75: float, frequency_median: float) -> Column:
    """First matching rule over a centroid in original units; comparisons strict."""
    recency, frequency, monetary = F.col("recency"), F.col("frequency"), F.col("monetary")
    return (
        F.when((recency < labels.loyal_max_recency) & (monetary > F.lit(monetary_p75)), F.lit(labels.high_value))
        .when(frequency > F.lit(frequency_median), F.lit(labels.frequent))
        .when(recency > labels.inactive_min_recency, F.lit(labels.inactive))
        .otherwise(F.lit(labels.moderate))
    )
