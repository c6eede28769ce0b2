"""Feature scaling, neighbour and centroid classifiers, feature scores and MLlib model wrappers.

Inputs are plain DataFrames with one numeric column per feature.  Only model-sized values reach
the driver: per-feature means and deviations, class centroids, bin edges, Gram matrices.  The
data itself stays in Spark:

* :func:`knn_predict` is an exact k-nearest-neighbour search on a grid of cells whose size
  doubles each round, so a query meets only the training rows of its 3^p surrounding cells and
  never the whole training set;
* :func:`mutual_information` bins every feature once and counts (feature, bin, label) cells;
* :func:`fold_moments` gathers the sufficient statistics of least squares per fold in one pass,
  so greedy selection searches many subsets without touching the data again;
* MLlib estimators get an assembled ``features`` vector, and a training set with one class falls
  back to a constant model instead of failing.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import reliable_checkpoint

# Salt buckets used to split a group of identical feature vectors before keeping its k smallest keys.
_SALTS = 64


def fit_standardizer(df: DataFrame, features: Sequence[str], fit_rows: Column | None = None) -> dict:
    """Mean and population SD of each feature over ``fit_rows`` (all rows when None)."""
    src = df.where(fit_rows) if fit_rows is not None else df
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")), F.stddev_pop(F.col(f).cast("double"))]
    row = src.agg(*aggs).first()
    return {f: (row[2 * i], row[2 * i + 1]) for i, f in enumerate(features)}


def apply_standardizer(df: DataFrame, params: dict) -> DataFrame:
    """Replace each feature by (x − mean) / sd; 0 when sd is 0, null when nothing was fitted."""
    cols = {}
    for f, (mean, sd) in params.items():
        if mean is None:
            cols[f] = F.lit(None).cast("double")
        elif not sd:
            cols[f] = F.when(F.col(f).isNotNull(), F.lit(0.0))
        else:
            cols[f] = (F.col(f).cast("double") - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols)


def nearest_centroid(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                     out: str = "prediction") -> DataFrame:
    """Label of the closest class mean (Euclidean); ties go to the smaller label.

    The centroids (classes × features) are fetched once and become literals, so scoring is a
    narrow projection of the test rows.
    """
    cents = train.where(F.col(label).isNotNull()).groupBy(label).agg(
        *[F.avg(F.col(f).cast("double")).alias(f) for f in features]).collect()
    if not cents:
        return test.withColumn(out, F.lit(None).cast(train.schema[label].dataType))
    cand = [F.struct(sum((F.col(f) - F.lit(c[f])) ** 2 for f in features).alias("d"), F.lit(c[label]).alias("c"))
            for c in cents]
    return test.withColumn(out, F.array_min(F.array(*cand))["c"])


def _k_smallest_per_vector(train: DataFrame, features: Sequence[str], key: str, k: int) -> DataFrame:
    """Keep at most k rows (smallest keys) of each distinct feature vector.

    No query can use more than k rows of one vector, so this is exact.  A vector repeated by a
    large share of the table is first cut by a hash salt, so no single task sees the whole group.
    """
    salted = train.withColumn("__salt", F.pmod(F.hash(F.col(key)), F.lit(_SALTS)))
    w1 = Window.partitionBy(*features, "__salt").orderBy(key)
    stage = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*features).orderBy(key)
    return stage.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k).drop("__r")


def knn_neighbours(train: DataFrame, test: DataFrame, features: Sequence[str], key: str, label: str,
                   k: int) -> DataFrame:
    """Exact k nearest training rows of every test row: (query, neighbour, label, distance).

    Rows with a null feature take no part.  Distance ties are broken by the training key.

    Round r uses cells of side S = base · 2^r and joins each pending query to the training rows
    of its own and the adjacent cells (3^p cells), which covers every point within distance S.
    A query is settled once it has k candidates and the k-th lies within S; the rest go to the
    next round.  The base side is chosen so that a cell holds about k training rows on average,
    and the last round's cells span all the data, so every query settles.
    """
    p = len(features)
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    tr = train.where(complete & F.col(label).isNotNull()).select(
        F.col(key).alias("__t"), F.col(label).alias("__label"), *[F.col(f).cast("double").alias(f) for f in features])
    tr = reliable_checkpoint(_k_smallest_per_vector(tr, features, "__t", k))
    qs = reliable_checkpoint(test.where(complete).select(F.col(key).alias("__q"),
                                                         *[F.col(f).cast("double").alias(f) for f in features]))
    bounds = [F.min(f) for f in features] + [F.max(f) for f in features]
    ts = tr.agg(F.count(F.lit(1)), *bounds).first()
    qb = qs.agg(*bounds).first()
    n = ts[0]
    schema = "__q string, __t string, __label string, __d double"
    if n == 0 or qb[0] is None:
        return tr.sparkSession.createDataFrame([], schema).select(
            F.col("__q").cast(test.schema[key].dataType), F.col("__t").cast(train.schema[key].dataType),
            F.col("__label").cast(train.schema[label].dataType), "__d")
    lo = [min(ts[1 + i], qb[i]) for i in range(p)]
    hi = [max(ts[1 + p + i], qb[p + i]) for i in range(p)]
    span = max(h - l for l, h in zip(lo, hi))
    train_span = max(ts[1 + p + i] - ts[1 + i] for i in range(p))
    base = train_span * (k / n) ** (1.0 / p) if train_span > 0 else (span or 1.0)
    base = base if base > 0 else 1.0
    rounds = 1 if span <= base else int(math.ceil(math.log2(span / base))) + 1

    offsets = F.array(*[F.array(*[F.lit(d) for d in combo]) for combo in itertools.product((-1, 0, 1), repeat=p)])
    settled = []
    pending = qs
    for r in range(rounds):
        side = base * (2 ** r)
        last = r == rounds - 1
        cell = [F.floor(F.col(f) / side).cast("long") for f in features]
        t_cells = tr.select("__t", "__label", *[F.col(f).alias(f"__t_{f}") for f in features],
                            F.array(*cell).alias("__cell"))
        q_cells = pending.select("__q", *[F.col(f).alias(f"__q_{f}") for f in features],
                                 F.array(*cell).alias("__own"), F.explode(offsets).alias("__off"))
        q_cells = q_cells.select("__q", *[f"__q_{f}" for f in features],
                                 F.zip_with("__own", "__off", lambda a, b: a + b).alias("__cell"))
        dist = F.sqrt(sum((F.col(f"__q_{f}") - F.col(f"__t_{f}")) ** 2 for f in features))
        cand = q_cells.join(t_cells, "__cell").select("__q", "__t", "__label", dist.alias("__d"))
        w = Window.partitionBy("__q").orderBy("__d", "__t")
        top = cand.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")
        top = reliable_checkpoint(top)
        ok = top.groupBy("__q").agg(F.count(F.lit(1)).alias("__c"), F.max("__d").alias("__kth"))
        if not last:
            ok = ok.where((F.col("__c") >= min(k, n)) & (F.col("__kth") <= side))
        done = ok.select("__q")
        settled.append(top.join(done, "__q", "left_semi"))
        if last:
            break
        pending = reliable_checkpoint(pending.join(done, "__q", "left_anti"))
        if pending.isEmpty():
            break
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def knn_predict(train: DataFrame, test: DataFrame, features: Sequence[str], key: str, label: str,
                k: int = 5, out: str = "prediction") -> DataFrame:
    """Majority vote of the k nearest training rows; a tied vote goes to the class whose nearest
    member is closest, then to the smaller label.  Test rows with a null feature get null."""
    nb = knn_neighbours(train, test, features, key, label, k)
    votes = nb.groupBy("__q", "__label").agg(F.count(F.lit(1)).alias("__n"), F.min("__d").alias("__near"))
    pick = votes.groupBy("__q").agg(
        F.min(F.struct((-F.col("__n")).alias("n"), F.col("__near").alias("d"), F.col("__label").alias("c")))["c"]
        .alias(out))
    return test.join(pick.withColumnRenamed("__q", key), key, "left")


def uniform_noise(key: Column, index: int, seed: int | str = 0, high: float = 0.1) -> Column:
    """Repeatable uniform value in [0, high) from the md5 digest of ``key:index:seed``."""
    digest = F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(index)), F.lit(str(seed))))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("double") / float(16 ** 12) * high


def mutual_information(df: DataFrame, features: Sequence[str], label: str, bins: int = 10) -> DataFrame:
    """Binned mutual information (nats) of each feature with ``label``: equal-width bins over each
    feature's range, then Σ p(x, y) ln(p(x, y) / (p(x) p(y))).  Rows with a null are skipped per
    feature.  Returns (feature, score)."""
    rows = df.where(F.col(label).isNotNull())
    rng = rows.agg(*[F.min(F.col(f).cast("double")) for f in features],
                   *[F.max(F.col(f).cast("double")) for f in features]).first()
    parts = []
    for i, f in enumerate(features):
        lo, hi = rng[i], rng[len(features) + i]
        v = F.col(f).cast("double")
        if lo is None or hi is None or hi <= lo:
            b = F.when(v.isNotNull(), F.lit(0))
        else:
            b = F.least(F.floor((v - lo) / (hi - lo) * bins), F.lit(bins - 1)).cast("int")
        parts.append(F.struct(F.lit(f).alias("feature"), b.alias("bin")))
    long = rows.select(F.col(label).alias("__y"), F.explode(F.array(*parts)).alias("__x")).select(
        "__y", "__x.feature", "__x.bin").where(F.col("bin").isNotNull())
    joint = long.groupBy("feature", "bin", "__y").agg(F.count(F.lit(1)).alias("__nxy"))
    wf = Window.partitionBy("feature")
    cells = joint.select("feature", "bin", "__y", "__nxy",
                         F.sum("__nxy").over(wf).alias("__n"),
                         F.sum("__nxy").over(Window.partitionBy("feature", "bin")).alias("__nx"),
                         F.sum("__nxy").over(Window.partitionBy("feature", "__y")).alias("__ny"))
    term = (F.col("__nxy") / F.col("__n")) * F.log(F.col("__nxy").cast("double") * F.col("__n") / (F.col("__nx").cast("double") * F.col("__ny")))
    scores = cells.groupBy("feature").agg(F.sum(term).alias("score"))
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, __i int")
    return names.join(scores, "feature", "left").select(
        "feature", F.coalesce("score", F.lit(0.0)).alias("score"), "__i").orderBy("__i").drop("__i")


def rank_scores(scores: DataFrame, k: int, score: str = "score") -> DataFrame:
    """Rank features by score (descending, ties by name) and flag the top k.  The table has one
    row per feature, so a global window is fine here."""
    w = Window.orderBy(F.col(score).desc(), F.col("feature"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("selected", F.col("rank") <= k)


# ---------------------------------------------------------------------------------------------
# Least squares from per-fold moments


def fold_moments(df: DataFrame, features: Sequence[str], target: str, folds: int, key: str,
                 seed: int | str = 0) -> dict[int, dict]:
    """Sufficient statistics of least squares per fold, in one aggregation.

    Fold = md5 digest of ``key:seed`` modulo ``folds``.  Returns fold → {n, sx, sy, syy, xx, xy}.
    """
    p = len(features)
    fold = F.pmod(F.conv(F.substring(F.md5(F.concat_ws(":", F.col(key).cast("string"), F.lit(str(seed)))), 1, 8),
                         16, 10).cast("long"), F.lit(folds))
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    rows = df.select(fold.alias("__fold"), *x, y).toDF("__fold", *features, target).groupBy("__fold").agg(*aggs).collect()
    out = {}
    for r in rows:
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"]
        out[int(r["__fold"])] = {"n": r["n"], "sy": r["sy"], "syy": r["syy"], "xx": xx,
                                 "sx": np.array([r[f"sx{i}"] for i in range(p)]),
                                 "xy": np.array([r[f"xy{i}"] for i in range(p)])}
    return out


def _sum_moments(parts: list[dict]) -> dict:
    tot = {"n": 0, "sy": 0.0, "syy": 0.0}
    tot["xx"] = sum(m["xx"] for m in parts)
    tot["sx"] = sum(m["sx"] for m in parts)
    tot["xy"] = sum(m["xy"] for m in parts)
    for m in parts:
        tot["n"] += m["n"]
        tot["sy"] += m["sy"]
        tot["syy"] += m["syy"]
    return tot


def lasso_from_moments(m: dict, cols: Sequence[int], alpha: float, iters: int = 1000,
                       tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Lasso (1/(2n))‖y − b − Xβ‖² + α‖β‖₁ with an unpenalised intercept, by coordinate descent
    on the centred Gram matrix of the chosen columns.  Returns (β, b)."""
    n = m["n"]
    idx = list(cols)
    mx = m["sx"][idx] / n
    my = m["sy"] / n
    c = m["xx"][np.ix_(idx, idx)] / n - np.outer(mx, mx)
    r = m["xy"][idx] / n - mx * my
    beta = np.zeros(len(idx))
    for _ in range(iters):
        change = 0.0
        for j in range(len(idx)):
            if c[j, j] <= 0:
                continue
            rho = r[j] - c[j] @ beta + c[j, j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / c[j, j]
            change = max(change, abs(new - beta[j]))
            beta[j] = new
        if change < tol:
            break
    return beta, my - mx @ beta


def held_out_r2(m: dict, cols: Sequence[int], beta: np.ndarray, b: float) -> float:
    """R² of (β, b) on the rows summarised by ``m`` (SSE and SST from the moments)."""
    idx = list(cols)
    n = m["n"]
    xx, sx, xy = m["xx"][np.ix_(idx, idx)], m["sx"][idx], m["xy"][idx]
    sse = m["syy"] - 2 * b * m["sy"] - 2 * beta @ xy + n * b * b + 2 * b * beta @ sx + beta @ xx @ beta
    sst = m["syy"] - m["sy"] ** 2 / n
    return 1.0 - sse / sst if sst > 0 else 0.0


def cv_lasso_score(moments: dict[int, dict], cols: Sequence[int], alpha: float) -> float:
    """Mean held-out R² over folds, fitting on the other folds."""
    scores = []
    for k, held in moments.items():
        rest = [m for j, m in moments.items() if j != k]
        if not rest or held["n"] == 0:
            continue
        fit = _sum_moments(rest)
        if fit["n"] < 2:
            continue
        beta, b = lasso_from_moments(fit, cols, alpha)
        scores.append(held_out_r2(held, cols, beta, b))
    return float(np.mean(scores)) if scores else float("nan")


def sequential_selection(moments: dict[int, dict], features: Sequence[str], n_select: int, alpha: float,
                         direction: str) -> list[tuple[int, str, float]]:
    """Greedy forward or backward selection by cross-validated lasso R².

    Returns the steps as (step, feature added or removed, score of the resulting subset)."""
    p = len(features)
    chosen = [] if direction == "forward" else list(range(p))
    steps = []
    step = 0
    while (direction == "forward" and len(chosen) < min(n_select, p)) or (
            direction == "backward" and len(chosen) > max(n_select, 0)):
        step += 1
        best = None
        for j in range(p):
            if direction == "forward" and j in chosen or direction == "backward" and j not in chosen:
                continue
            trial = sorted(chosen + [j]) if direction == "forward" else [c for c in chosen if c != j]
            s = cv_lasso_score(moments, trial, alpha) if trial else float("nan")
            key = (-(s if not math.isnan(s) else -math.inf), features[j])
            if best is None or key < best[0]:
                best = (key, j, s)
        _, j, s = best
        chosen = sorted(chosen + [j]) if direction == "forward" else [c for c in chosen if c != j]
        steps.append((step, features[j], s))
    return steps


def ridge_from_moments(m: dict, cols: Sequence[int], lam: float) -> tuple[np.ndarray, float]:
    """Ridge fit (1/n)‖y − b − Xβ‖² + λ‖β‖² with an unpenalised intercept from moments."""
    n = m["n"]
    idx = list(cols)
    mx = m["sx"][idx] / n
    my = m["sy"] / n
    c = m["xx"][np.ix_(idx, idx)] / n - np.outer(mx, mx)
    r = m["xy"][idx] / n - mx * my
    beta = np.linalg.lstsq(c + lam * np.eye(len(idx)), r, rcond=None)[0]
    return beta, my - mx @ beta


def held_out_sse(m: dict, cols: Sequence[int], beta: np.ndarray, b: float) -> float:
    idx = list(cols)
    n = m["n"]
    xx, sx, xy = m["xx"][np.ix_(idx, idx)], m["sx"][idx], m["xy"][idx]
    return float(m["syy"] - 2 * b * m["sy"] - 2 * beta @ xy + n * b * b + 2 * b * beta @ sx + beta @ xx @ beta)


def ls_svm_fit(moments: dict[int, dict], p: int, grid: Sequence[float]) -> tuple[np.ndarray, float, float]:
    """Least-squares support vector classifier (ridge regression on ±1 targets) whose penalty is the
    grid value with the smallest cross-validated squared error.  Returns (β, b, λ)."""
    cols = list(range(p))
    best = None
    for lam in grid:
        err, rows = 0.0, 0
        for k, held in moments.items():
            rest = [m for j, m in moments.items() if j != k]
            if not rest or held["n"] == 0:
                continue
            fit = _sum_moments(rest)
            if fit["n"] < 2:
                continue
            beta, b = ridge_from_moments(fit, cols, lam)
            err += held_out_sse(held, cols, beta, b)
            rows += held["n"]
        score = err / rows if rows else float("inf")
        if best is None or score < best[0]:
            best = (score, lam)
    lam = best[1] if best else grid[-1]
    beta, b = ridge_from_moments(_sum_moments(list(moments.values())), cols, lam)
    return beta, b, lam


def polynomial_columns(features: Sequence[str], degree: int = 2) -> dict[str, Column]:
    """Degree-2 feature map as Columns: every feature and every product of two (squares included)."""
    if degree != 2:
        raise ValueError("only degree 2 is supported")
    cols = {f: F.col(f).cast("double") for f in features}
    for i, a in enumerate(features):
        for b in features[i:]:
            cols[f"{a}*{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return cols


def linear_score(beta: np.ndarray, b: float, names: Sequence[str]) -> Column:
    return F.lit(float(b)) + sum(F.lit(float(w)) * F.col(n) for w, n in zip(beta, names))


# ---------------------------------------------------------------------------------------------
# MLlib wrappers


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="skip").transform(df)


def class_count(df: DataFrame, label: str = "label") -> list:
    return sorted(r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().collect())


def fit_predict_binary(estimator, train: DataFrame, test: DataFrame, label: str = "label",
                       prob: str | None = None) -> DataFrame:
    """Fit an MLlib classifier on ``train`` and add an int ``prediction`` (and ``prob`` = P(1)) to
    ``test``.  With a single class in the training rows the model is that constant."""
    classes = class_count(train, label)
    if len(classes) < 2:
        const = float(classes[0]) if classes else 0.0
        out = test.withColumn("prediction", F.lit(int(const)))
        if prob:
            out = out.withColumn(prob, F.lit(const))
        return out
    model = estimator.fit(train.withColumn(label, F.col(label).cast("double")))
    scored = model.transform(test)
    if prob:
        p1 = vector_to_array("probability")[1]
        scored = scored.withColumn(prob, p1).withColumn("prediction", (p1 > 0.5).cast("int"))
    else:
        scored = scored.withColumn("prediction", F.col("prediction").cast("int"))
    return scored.drop("rawPrediction", "probability")
