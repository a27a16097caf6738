"""Dense positions, exact order statistics and decile labels.

A global ``row_number()`` without a partition puts every row in one task,
and ``monotonically_increasing_id`` leaves gaps. ``dense_positions``
range-partitions by the ordering key, numbers rows inside each sorted
partition, and adds each partition's running offset: only one count per
partition reaches the driver. The partitioned copy is checkpointed first,
so the counts and the numbered rows come from identical partitions.

Order statistics narrow value ranges in the same way. The counts of distinct
values are range-partitioned, the totals of the ranges tell which of them
hold the wanted positions, and only these are then added up value by value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.sources.storage import cut_lineage

_LOCAL_BITS = 33


def _partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dense_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 0-based gapless position in ``order``; ``order`` must be unique per row."""
    spark = df.sparkSession
    ranged = cut_lineage(
        df.repartitionByRange(_partitions(spark), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    offset_df = spark.createDataFrame(offsets, "_pid long, _offset long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ranged.withColumn("_pid", pid)
        .join(F.broadcast(offset_df), "_pid")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_pid", "_offset", "_mid")
    )


def quantile_positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """For each probability, the two 0-based order statistics and the weight
    of the upper one under linear interpolation."""
    out = []
    for p in probs:
        h = p * (n - 1)
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, h - lo))
    return out


def _interpolate(a: float, b: float, t: float) -> float:
    if t == 0:
        return a
    return a + (b - a) * t if t < 0.5 else b - (b - a) * (1 - t)


def _value_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """(_c, v, n, _range): how often each column has each value, in ranges that ascend with the value."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("v")) for c in columns]))
    counts = df.select(cells.alias("_e")).select("_e.*").where(F.col("v").isNotNull()).groupBy("_c", "v").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(_partitions(df.sparkSession), "_c", "v")
    return cut_lineage(ranged.withColumn("_range", F.spark_partition_id()))


def _range_totals(ranges: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """(range, values in it) of each column, in order."""
    out: dict[str, list[tuple[int, int]]] = {}
    for row in sorted(ranges.groupBy("_c", "_range").agg(F.sum("n").alias("n")).collect()):
        out.setdefault(row["_c"], []).append((row["_range"], row["n"]))
    return out


def _values_at(ranges: DataFrame, totals: dict[str, list[tuple[int, int]]], wanted: dict[str, set[int]]) -> dict[str, dict[int, float]]:
    """Values of each column at its wanted 0-based positions."""
    holding = []
    for column, parts in totals.items():
        start = 0
        for part, n in parts:
            inside = [p for p in wanted[column] if start <= p < start + n]
            if inside:
                holding.append((column, part, start, inside))
            start += n
    out: dict[str, dict[int, float]] = {column: {} for column in totals}
    if not holding:
        return out
    picks = ranges.sparkSession.createDataFrame(holding, "_c string, _range int, _start long, _wanted array<long>")
    up_to = F.col("_start") + F.sum("n").over(Window.partitionBy("_c", "_range").orderBy("v"))
    added = ranges.join(F.broadcast(picks), ["_c", "_range"]).withColumn("_end", up_to)
    here = F.filter("_wanted", lambda p: (p < F.col("_end")) & (p >= F.col("_end") - F.col("n")))
    for row in added.select("_c", "v", F.explode(here).alias("_p")).collect():
        out[row["_c"]][row["_p"]] = row["v"]
    return out


def order_statistics(df: DataFrame, column: str, positions: set[int]) -> dict[int, float]:
    """Values at the given 0-based positions of ``column`` sorted ascending."""
    ranges = _value_ranges(df, [column])
    return _values_at(ranges, _range_totals(ranges), {column: positions}).get(column, {})


DECILES = [i / 10 for i in range(11)]


def exact_quantile_edges_many(df: DataFrame, columns: list[str], probs: list[float] = DECILES) -> dict[str, list[float] | None]:
    """Exact quantiles of several columns with linear interpolation; None for an empty column."""
    ranges = _value_ranges(df, columns)
    totals = _range_totals(ranges)
    plans = {c: quantile_positions(sum(n for _, n in parts), probs) for c, parts in totals.items()}
    values = _values_at(ranges, totals, {c: {p for lo, hi, _ in plan for p in (lo, hi)} for c, plan in plans.items()})
    edges = {c: [_interpolate(values[c][lo], values[c][hi], t) for lo, hi, t in plan] for c, plan in plans.items()}
    return {c: edges.get(c) for c in columns}


def exact_quantile_edges(df: DataFrame, column: str, probs: list[float] = DECILES) -> list[float] | None:
    """Exact quantiles of one column."""
    return exact_quantile_edges_many(df, [column], probs)[column]


def approx_quantile_edges(df: DataFrame, column: str, probs: list[float] = DECILES, accuracy: int = 10_000) -> list[float] | None:
    """Approximate quantiles; rank error at most ``n / accuracy``."""
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else None


def approx_quantile_edges_many(
    df: DataFrame, columns: list[str], probs: list[float] = DECILES, accuracy: int = 10_000
) -> dict[str, list[float] | None]:
    """Approximate quantiles of several columns in one aggregate."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else None) for c in columns}


def bin_label(value: Column, edges: list[float] | None) -> Column:
    """Zero-based bin of right-closed bins over distinct edges; minimum in bin 0.

    Null when fewer than two distinct edges remain (a constant column).
    """
    distinct = sorted(set(edges or []))
    if len(distinct) < 2:
        return F.lit(None).cast("int")
    arr = F.array(*[F.lit(float(e)) for e in distinct])
    below = F.size(F.filter(arr, lambda e: e < value.cast("double")))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(F.greatest(below - 1, F.lit(0)).cast("int"))
