import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.plans import lesion_models as LM


def _brute_knn(train, test, k):
    out = {}
    for qk, qx in test:
        d = sorted((math.dist(qx, tx), tk, tl) for tk, tl, tx in train)[:k]
        votes = {}
        for dist, _, lab in d:
            n, near = votes.get(lab, (0, math.inf))
            votes[lab] = (n + 1, min(near, dist))
        out[qk] = min(votes, key=lambda c: (-votes[c][0], votes[c][1], c))
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_grid_knn_equals_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    pts = rng.normal(size=(120, 3))
    pts[:30] = pts[0]  # a vector repeated by a quarter of the rows
    pts[100:] = np.round(pts[100:], 0)  # coarse values give distance ties
    pts[119] = [40.0, -35.0, 12.0]  # a far outlier
    labels = rng.choice(["a", "b", "c"], size=120)
    train = [(f"t{i:03d}", str(labels[i]), tuple(map(float, pts[i]))) for i in range(120)]
    qpts = np.vstack([rng.normal(size=(25, 3)), [[60.0, 60.0, 60.0]], [pts[0]]])
    test = [(f"q{i:03d}", tuple(map(float, q))) for i, q in enumerate(qpts)]
    tdf = spark.createDataFrame([(k, lab, *x) for k, lab, x in train], "id string, label string, x double, y double, z double")
    qdf = spark.createDataFrame([(k, *x) for k, x in test], "id string, x double, y double, z double")
    for k in (1, 5):
        got = {r.id: r.prediction for r in M.knn_predict(tdf, qdf, ["x", "y", "z"], "id", "label", k).collect()}
        assert got == _brute_knn(train, test, k)


def test_knn_with_fewer_training_rows_than_k(spark):
    tdf = spark.createDataFrame([("t1", 1, 0.0), ("t2", 0, 5.0)], "id string, label int, x double")
    qdf = spark.createDataFrame([("q1", 1.0), ("q2", None)], "id string, x double")
    got = {r.id: r.prediction for r in M.knn_predict(tdf, qdf, ["x"], "id", "label", 5).collect()}
    assert got == {"q1": 1, "q2": None}


def test_standardizer_uses_population_sd_on_fit_rows(spark):
    df = spark.createDataFrame([("a", "training", 1.0, 2.0), ("b", "training", 3.0, 2.0), ("c", "test", 5.0, 7.0)],
                               "id string, split string, x double, y double")
    params = M.fit_standardizer(df, ["x", "y"], F.col("split") == "training")
    got = {r.id: (r.x, r.y) for r in M.apply_standardizer(df, params).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0), "c": (3.0, 0.0)}


def test_nearest_centroid_ties_go_to_smaller_label(spark):
    train = spark.createDataFrame([("b", 2.0), ("a", -2.0), ("a", -4.0)], "label string, x double")
    test = spark.createDataFrame([("q1", -1.0), ("q2", 0.0), ("q3", 2.5)], "id string, x double")
    train = train.union(spark.createDataFrame([("b", 4.0)], "label string, x double"))
    got = {r.id: r.prediction for r in M.nearest_centroid(train, test, ["x"], "label").collect()}
    assert got == {"q1": "a", "q2": "a", "q3": "b"}


def _np_mi(x, y, bins):
    lo, hi = x.min(), x.max()
    b = np.minimum(np.floor((x - lo) / (hi - lo) * bins), bins - 1) if hi > lo else np.zeros_like(x)
    total = 0.0
    for bv in np.unique(b):
        for yv in np.unique(y):
            pxy = np.mean((b == bv) & (y == yv))
            if pxy > 0:
                total += pxy * math.log(pxy / (np.mean(b == bv) * np.mean(y == yv)))
    return total


def test_mutual_information_matches_numpy(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 200)
    signal = y + rng.normal(scale=0.3, size=200)
    noise = rng.uniform(size=200)
    const = np.ones(200)
    df = spark.createDataFrame([(int(a), float(b), float(c), float(d)) for a, b, c, d in zip(y, signal, noise, const)],
                               "label int, s double, n double, c double")
    got = {r.feature: r.score for r in M.mutual_information(df, ["s", "n", "c"], "label", 10).collect()}
    assert math.isclose(got["s"], _np_mi(signal, y, 10), rel_tol=1e-9)
    assert math.isclose(got["n"], _np_mi(noise, y, 10), rel_tol=1e-9)
    assert got["c"] == 0.0
    ranked = {r.feature: (r.rank, r.selected) for r in M.rank_scores(M.mutual_information(df, ["s", "n", "c"], "label"), 1).collect()}
    assert ranked["s"] == (1, True)


def test_moment_fits_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = 2.0 * x[:, 0] - x[:, 2] + 0.5 + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(f"k{i}", *map(float, x[i]), float(y[i])) for i in range(300)],
                               "id string, a double, b double, c double, y double")
    moments = M.fold_moments(df, ["a", "b", "c"], "y", 1, "id")
    beta, b = M.ridge_from_moments(moments[0], [0, 1, 2], 0.0)
    ref = np.linalg.lstsq(np.column_stack([x, np.ones(300)]), y, rcond=None)[0]
    assert np.allclose(beta, ref[:3]) and math.isclose(b, ref[3])
    beta_l, _ = M.lasso_from_moments(moments[0], [0, 1, 2], 0.0)
    assert np.allclose(beta_l, ref[:3], atol=1e-6)
    sparse, _ = M.lasso_from_moments(moments[0], [0, 1, 2], 0.5)
    assert sparse[1] == 0.0 and abs(sparse[0]) < abs(beta[0])
    folds = M.fold_moments(df, ["a", "b", "c"], "y", 5, "id")
    assert sum(m["n"] for m in folds.values()) == 300
    steps = M.sequential_selection(folds, ["a", "b", "c"], 2, 0.01, "forward")
    assert [s[1] for s in steps] == ["a", "c"]
    back = M.sequential_selection(folds, ["a", "b", "c"], 2, 0.01, "backward")
    assert [s[1] for s in back] == ["b"]


def test_lesion_jobs_run_and_follow_their_shapes(spark, sf001):
    std = LM.standardize(spark, sf001)
    assert std.columns == ["image_id", "split", "class", "compactness", "asymmetry", "irregularity"]
    train = std.where("split = 'training'").toPandas()
    if len(train) > 0:
        assert np.allclose(train[["compactness", "asymmetry", "irregularity"]].mean(), 0.0)
    n_test = std.where("split = 'test'").count()
    for name in ("polynomial_svm", "decision_tree", "random_forest"):
        df = getattr(LM, name)(spark, sf001)
        assert df.columns == ["image_id", "label", "prediction"]
        assert df.count() == n_test
    ev = LM.lesion_classifier_eval(spark, sf001).collect()
    assert sorted(r.model for r in ev) == ["decision_tree", "knn_1", "knn_3", "knn_5", "nearest_centroid"]
    assert all(0.0 <= r.accuracy <= 1.0 for r in ev)
