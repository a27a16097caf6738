"""k-means, silhouette and model selection against NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tillsight.config import FEATURES, KMeansParams, Settings
from tillsight.plans import features as feature_jobs
from tillsight.plans import modeling, segments

from conftest import duck, duck_rows, spark_rows


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_kmeans_fit_invariants(spark, small_dir):
    labels = modeling.kmeans_fit(spark, small_dir)
    z, _ = modeling.scaled_customers(spark, small_dir, modeling.DEFAULT)
    joined = z.join(labels, "customer_id").toPandas()
    x = joined[list(FEATURES)].to_numpy()
    y = joined["cluster"].to_numpy()
    assert sorted(set(y.tolist())) == [0, 1, 2, 3]
    centers = np.array([x[y == c].mean(axis=0) for c in range(4)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), y] <= d.min(axis=1) + 1e-9).all()
    elbow = {r["k"]: r["wcss"] for r in modeling.elbow_curve(spark, small_dir).collect()}
    assert elbow[1] == pytest.approx(len(x) * 5)
    assert elbow[4] == pytest.approx(float(d[np.arange(len(x)), y].sum()), rel=1e-6)
    assert all(elbow[k] >= elbow[k + 1] * 0.98 for k in range(1, 10))


def test_silhouette_curve_matches_brute_force(spark, small_dir):
    curve = {r["k"]: r["score"] for r in modeling.silhouette_curve(spark, small_dir).collect()}
    assert set(curve) == {2, 3, 4, 5, 6, 7}
    z, _ = modeling.scaled_customers(spark, small_dir, modeling.DEFAULT)
    sweep = modeling.model_sweep(spark, small_dir, modeling.DEFAULT, modeling.all_ks(modeling.DEFAULT))
    for k in (2, 5):
        lab = modeling.labelled(z, sweep.result.best(k).centers).toPandas()
        assert curve[k] == pytest.approx(brute_silhouette(lab[list(FEATURES)].to_numpy(), lab["cluster"].to_numpy()), abs=1e-6)
    chosen = modeling.choose_k(spark, small_dir).first()
    assert 4 <= chosen["k"] <= 7 and chosen["best_score"] == max(curve.values())


def test_pick_k_rules():
    assert modeling.pick_k(list(zip(range(2, 8), [0.5, 0.4, 0.1, 0.2, 0.45, 0.3])), 4)[0] == 4
    assert modeling.pick_k(list(zip(range(2, 8), [0.1, 0.2, 0.3, 0.4, 0.4, 0.2])), 4)[0] == 5


def test_fixed_start_lloyd_matches_numpy(spark, small_dir):
    got = modeling.lloyd_kmeans_fixed_start(spark, small_dir).orderBy("cluster").collect()
    z, _ = modeling.scaled_customers(spark, small_dir, modeling.DEFAULT)
    pdf = z.orderBy("customer_id").toPandas()
    x = pdf[list(FEATURES)].to_numpy()
    centers = x[:4].copy()
    for _ in range(20):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        y = d.argmin(axis=1)
        for c in range(4):
            if (y == c).any():
                centers[c] = x[y == c].mean(axis=0)
    for row in got:
        assert [row[f] for f in FEATURES] == pytest.approx(centers[row["cluster"]].tolist(), abs=1e-9)
        assert row["members"] == int((y == row["cluster"]).sum())


def test_published_model_silhouettes(spark, small_dir):
    exact = modeling.silhouette_of_published_model(spark, small_dir).first()
    sampled = modeling.silhouette_sampled(spark, small_dir, sample_size=500).first()
    assert sampled["sample_size"] == 500
    assert sampled["score"] == pytest.approx(exact["score"], rel=0.05)
    full = modeling.silhouette_sampled(spark, small_dir).first()
    assert full["score"] == pytest.approx(exact["score"], abs=1e-9)


def test_training_window_and_centroid_sql(spark, small_dir):
    con = duck(small_dir)
    train = feature_jobs.rfm_features_train_window(spark, small_dir)
    cols = train.columns
    rounded = lambda rows: [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    assert rounded(spark_rows(train, cols)) == rounded(duck_rows(con, feature_jobs.TRAIN_WINDOW_FEATURES_SQL, cols))
    cents = segments.cluster_centroids_original_units(spark, small_dir)
    assert rounded(spark_rows(cents)) == rounded(duck_rows(con, segments.CENTROIDS_ORIGINAL_UNITS_SQL, cents.columns))


def numpy_kmeans_pp(x, k, rng, iters=300):
    """Independent k-means++ start and Lloyd rounds, for comparison."""
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = ((x[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        centers.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    c = np.array(centers)
    for _ in range(iters):
        y = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[y == j].mean(axis=0) if (y == j).any() else c[j] for j in range(k)])
        if np.array_equal(new, c):
            break
        c = new
    return float(((x - c[y]) ** 2).sum())


def test_wcss_close_to_independent_restarts(spark, small_dir):
    z, _ = modeling.scaled_customers(spark, small_dir, modeling.DEFAULT)
    x = z.toPandas()[list(FEATURES)].to_numpy()
    sweep = modeling.model_sweep(spark, small_dir, modeling.DEFAULT, modeling.all_ks(modeling.DEFAULT))
    rng = np.random.default_rng(7)
    for k in (3, 4, 6):
        independent_best = min(numpy_kmeans_pp(x, k, rng) for _ in range(10))
        assert sweep.result.best(k).cost <= independent_best * 1.02


def test_requests_are_scored_with_the_trained_model(spark, small_dir, tmp_path):
    rows = modeling.train_and_score(spark, small_dir, str(tmp_path)).collect()
    requests = {r["request_id"]: r for r in segments.read_scoring_requests(spark, small_dir).collect()}
    assert sorted(r["request_id"] for r in rows) == sorted(requests)
    centers = {r["cluster"]: tuple(r["center"]) for r in rows if r["cluster"] is not None}
    assert len(set(centers.values())) == len(centers)
    stds = np.array(modeling.scaled_customers(spark, small_dir, Settings())[1].stds)
    for row in rows:
        values = [requests[row["request_id"]][f] for f in FEATURES]
        if None in values:
            assert row["cluster"] is None and row["center"] is None
            continue
        away = {c: float(np.sum(((np.array(values, float) - center) / stds) ** 2)) for c, center in centers.items()}
        assert away[row["cluster"]] <= min(away.values()) + 1e-9
