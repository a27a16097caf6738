"""Published-model jobs against brute-force NumPy and hand-worked cases."""

from __future__ import annotations

import numpy as np
import pytest

from tillsight.config import FEATURES, MODEL_FEATURE_COLUMNS, StrategyLabels
from tillsight.operators import segments as seg
from tillsight.plans import segments as jobs
from tillsight.sources.tables import read_segment_centroids, read_segment_models


def brute_force_assign(features, model):
    cols = [MODEL_FEATURE_COLUMNS[n] for n in model.feature_names]
    x = np.array([[float(r[c]) for c in cols] for r in features], dtype=float)
    std = np.array([s if s else 1.0 for s in model.stds])
    z = (x - np.array(model.means)) / std
    centers = np.array([model.centers[c] for c in sorted(model.centers)])
    d = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return {r["customer_id"]: int(np.argmin(d[i])) for i, r in enumerate(features)}


def test_assignment_matches_brute_force(spark, mid_dir):
    model = jobs.load_latest_model(spark, mid_dir)
    assert model.model_id == 103 and model.feature_names[0] == "Monetary"
    got = jobs.customer_segment_assignment(spark, mid_dir).collect()
    expect = brute_force_assign(got, model)
    assert {r["customer_id"]: r["cluster"] for r in got} == expect
    assert {r["model_id"] for r in got} == {103}


def test_scoring_dedupes_and_nulls(spark, odd_dir):
    scored = jobs.segment_scoring(spark, odd_dir)
    requests = spark.read.parquet(f"{odd_dir}/scoring_requests.parquet")
    assert scored.count() == requests.select("request_id").distinct().count()
    nulls = requests.where(" OR ".join(f"{f} IS NULL" for f in FEATURES)).select("request_id").distinct()
    null_ids = {r[0] for r in nulls.collect()}
    got = {r["request_id"]: r["cluster"] for r in scored.collect()}
    assert all(got[i] is None for i in null_ids)
    model = jobs.load_latest_model(spark, odd_dir)
    full = [r for r in requests.dropDuplicates(["request_id"]).collect() if r["request_id"] not in null_ids]
    expect = brute_force_assign([{**r.asDict(), "customer_id": r["request_id"]} for r in full], model)
    assert {i: got[i] for i in expect} == expect


def test_centroids_thresholds_and_profiles(spark, mid_dir):
    model = jobs.load_latest_model(spark, mid_dir)
    cents = {r["cluster"]: r for r in jobs.cluster_centroids_original_units(spark, mid_dir).collect()}
    for cluster, center in model.centers.items():
        for i, name in enumerate(model.feature_names):
            value = center[i] * model.stds[i] + model.means[i]
            assert cents[cluster][MODEL_FEATURE_COLUMNS[name]] == pytest.approx(value, rel=1e-12)
    th = jobs.centroid_thresholds(spark, mid_dir).first()
    monetary = sorted(r["monetary"] for r in cents.values())
    freq = sorted(r["frequency"] for r in cents.values())
    assert th["monetary_p75"] == pytest.approx(float(np.percentile(monetary, 75)))
    assert th["frequency_median"] == pytest.approx(float(np.median(freq)))
    profiles = jobs.segment_profile_publish(spark, mid_dir).collect()
    assert sorted(r["cluster"] for r in profiles) == sorted(model.centers)
    features = jobs.customer_segment_assignment(spark, mid_dir)
    assert sum(r["customer_count"] for r in profiles) == features.count()
    lines = jobs.segment_report_lines(spark, mid_dir).orderBy("line_no").collect()
    for line, prof in zip(lines, sorted(profiles, key=lambda r: r["cluster"])):
        assert line["line"] == f"Cluster {prof['cluster']}: {prof['customer_count']} customers, Strategy: {prof['targeting_strategy']}"
    radar = jobs.radar_table(spark, mid_dir).collect()
    for f in FEATURES:
        values = [r[f] for r in radar]
        assert min(values) == 0.0 and max(values) == pytest.approx(1.0)


def test_strategy_rules_small_case(spark):
    # Hand-worked centroids in original units.
    rows = [
        (0, 30.0, 5.0, 40000.0, 100.0, 0.0),
        (1, 100.0, 4.0, 20000.0, 100.0, 0.0),
        (2, 400.0, 1.0, 5000.0, 100.0, 0.0),
        (3, 180.0, 2.0, 10000.0, 100.0, 0.0),
    ]
    cents = spark.createDataFrame(rows, seg.CENTROID_SCHEMA)
    labels = StrategyLabels()
    th = seg.strategy_thresholds(cents, labels).first()
    assert (th["monetary_p75"], th["frequency_median"]) == (25000.0, 3.0)
    got = {
        r["cluster"]: r["s"]
        for r in cents.select("cluster", seg.targeting_strategy(labels, 25000.0, 3.0).alias("s")).collect()
    }
    assert got == {0: labels.high_value, 1: labels.frequent, 2: labels.inactive, 3: labels.moderate}
    radar = {r["cluster"]: r for r in jobs.radar_values(cents).collect()}
    assert radar[1]["recency"] == pytest.approx(0.189189, abs=1e-6)
    assert radar[3]["monetary"] == pytest.approx(0.142857, abs=1e-6)
    assert radar[0]["customer_lifetime"] == 0.0


def test_model_roundtrip_and_errors(spark, mid_dir):
    rows = jobs.segment_model_roundtrip(spark, mid_dir).collect()
    model = jobs.load_latest_model(spark, mid_dir)
    assert len(rows) == model.k * 5
    for r in rows:
        i = model.feature_names.index(r["feature"])
        assert r["center"] == model.centers[r["cluster"]][i]
        assert (r["mean"], r["std"]) == (model.means[i], model.stds[i])
    broken = read_segment_models(spark, mid_dir).selectExpr(
        "model_id", "trained_at", "k", "slice(feature_names, 1, 4) AS feature_names", "feature_means", "feature_stds"
    )
    with pytest.raises(seg.ModelError):
        seg.latest_model(broken, read_segment_centroids(spark, mid_dir))


def test_drift_and_stability_shares(spark, mid_dir):
    drift = jobs.model_assignment_drift(spark, mid_dir).collect()
    assert sum(r["share"] for r in drift) == pytest.approx(1.0)
    stab = jobs.train_test_segment_stability(spark, mid_dir).collect()
    by_train = {}
    for r in stab:
        by_train[r["train_cluster"]] = by_train.get(r["train_cluster"], 0) + r["share"]
    assert all(v == pytest.approx(1.0) for v in by_train.values())
    hold = jobs.holdout_repurchase_by_cluster(spark, mid_dir).collect()
    assert all(0 <= r["repurchase_rate"] <= 1 for r in hold)
    top = jobs.top_customers_by_monetary(spark, mid_dir).collect()
    assert max(r["rank"] for r in top) <= 10


def test_assignment_and_scoring_match_sql(spark, odd_dir):
    from conftest import duck, duck_rows, spark_rows

    con = duck(odd_dir)
    got = jobs.customer_segment_assignment(spark, odd_dir)
    cols = ["customer_id", "model_id", "cluster", "monetary"]
    assert spark_rows(got, cols) == duck_rows(con, jobs.ASSIGNMENT_SQL, cols)
    scored = jobs.segment_scoring(spark, odd_dir)
    assert spark_rows(scored) == duck_rows(con, jobs.SCORING_SQL, scored.columns)
    top = jobs.top_customers_by_monetary(spark, odd_dir)
    assert spark_rows(top) == duck_rows(con, jobs.TOP_CUSTOMERS_SQL, top.columns)
    th = jobs.centroid_thresholds(spark, odd_dir)
    want = duck_rows(con, jobs.CENTROID_THRESHOLDS_SQL, th.columns)
    assert [tuple(pytest.approx(v) for v in r) for r in want] == spark_rows(th)


def test_profile_family_matches_sql(spark, small_dir):
    from conftest import duck, duck_rows, spark_rows

    con = duck(small_dir)
    rounded = lambda rows: [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    for job, sql in [
        (jobs.segment_profile_publish, jobs.SEGMENT_PROFILE_SQL),
        (jobs.radar_table, jobs.RADAR_SQL),
        (jobs.segment_report_lines, jobs.REPORT_LINES_SQL),
        (jobs.holdout_repurchase_by_cluster, jobs.HOLDOUT_REPURCHASE_SQL),
        (jobs.train_test_segment_stability, jobs.TRAIN_TEST_STABILITY_SQL),
        (jobs.model_assignment_drift, jobs.MODEL_DRIFT_SQL),
    ]:
        got = job(spark, small_dir)
        assert rounded(spark_rows(got)) == rounded(duck_rows(con, sql, got.columns)), job.__name__


def test_feature_drift_of_requests(spark, small_dir):
    model = jobs.load_latest_model(spark, small_dir)
    requests = jobs.scoring_input(jobs.read_scoring_requests(spark, small_dir)).collect()
    report = jobs.feature_drift_report(spark, small_dir).collect()
    assert len(report) == 2 * len(model.feature_names)
    for row in (r for r in report if r["population"] == "requests"):
        values = [float(v) for r in requests if (v := r[MODEL_FEATURE_COLUMNS[row["feature"]]]) is not None]
        assert (row["filled"], row["missing"]) == (len(values), len(requests) - len(values))
        assert row["mean"] == pytest.approx(np.mean(values)) and row["std"] == pytest.approx(np.std(values))
        at = model.feature_names.index(row["feature"])
        assert row["mean_shift"] == pytest.approx((np.mean(values) - model.means[at]) / (model.stds[at] or 1.0))
