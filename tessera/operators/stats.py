"""Association tests, correlation screens and least squares as distributed aggregates.

Only model-sized results reach the driver: level lists, Gram matrices and one row per test.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import (
    chi2_sf_udf, f_sf, t_quantile, t_two_sided, t_two_sided_udf,
)
from tessera.operators.ranking import average_rank


def _aliased_columns(g: np.ndarray, tol: float = 1e-9) -> list[bool]:
    """A column is aliased when it lies in the span of the earlier kept columns of the Gram matrix."""
    kept: list[int] = []
    out = []
    for j in range(g.shape[0]):
        if g[j, j] <= 0:
            out.append(True)
            continue
        if kept:
            gk = g[np.ix_(kept, kept)]
            v = g[kept, j]
            resid = g[j, j] - v @ np.linalg.solve(gk, v)
        else:
            resid = g[j, j]
        if resid / g[j, j] < tol:
            out.append(True)
        else:
            out.append(False)
            kept.append(j)
    return out


def contingency_table(df: DataFrame, row: str, col: str) -> DataFrame:
    """Observed, expected and observed/expected for every pair of occurring levels.

    Empty cells are included: the column levels are pivoted (their list is model-sized), filled
    with zero and stacked back.
    """
    both = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = both.groupBy(row, col).agg(F.count(F.lit(1)).alias("observed"))
    levels = [r[0] for r in cells.select(col).distinct().orderBy(col).collect()]
    if not levels:
        return cells.select(row, col, "observed", F.lit(None).cast("double").alias("expected"),
                            F.lit(None).cast("double").alias("ratio"))
    wide = cells.groupBy(row).pivot(col, levels).agg(F.first("observed")).na.fill(0)
    long = wide.select(row, F.explode(F.array(*[
        F.struct(F.lit(v).cast(both.schema[col].dataType).alias(col),
                 F.col(f"`{v}`").cast("long").alias("observed")) for v in levels])).alias("c"))
    long = long.select(row, "c.*")
    w_row, w_col, w_all = Window.partitionBy(row), Window.partitionBy(col), Window.partitionBy()
    out = long.withColumns({
        "__r": F.sum("observed").over(w_row), "__c": F.sum("observed").over(w_col),
        "__n": F.sum("observed").over(w_all)})
    out = out.withColumn("expected", F.col("__r").cast("double") * F.col("__c") / F.col("__n"))
    return out.select(row, col, "observed", "expected",
                      F.try_divide(F.col("observed").cast("double"), F.col("expected")).alias("ratio"))


def chi_square_screen(df: DataFrame, target: str, variables: Sequence[str]) -> DataFrame:
    """Pearson chi-square (no continuity correction), dof, p-value and Cramér's V per variable.

    Uses chi² = Σ O²/E − N over the occupied cells, so empty cells need no zero fill; all
    variables are stacked and counted in one pass.
    """
    stacked = df.select(F.col(target).alias("__t"), F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level")) for v in variables
    ])).alias("s")).select("s.variable", "s.level", "__t")
    stacked = stacked.where(F.col("level").isNotNull() & F.col("__t").isNotNull())
    cells = stacked.groupBy("variable", "level", "__t").agg(F.count(F.lit(1)).alias("o"))
    wv = Window.partitionBy("variable")
    cells = cells.withColumns({
        "__r": F.sum("o").over(Window.partitionBy("variable", "level")),
        "__c": F.sum("o").over(Window.partitionBy("variable", "__t")),
        "__n": F.sum("o").over(wv)})
    per = cells.groupBy("variable").agg(
        F.first("__n").alias("n"),
        F.sum(F.col("o").cast("double") * F.col("o") * F.col("__n") / (F.col("__r").cast("double") * F.col("__c"))).alias("__s"),
        F.count_distinct("level").alias("__nr"), F.count_distinct("__t").alias("__nc"))
    per = per.withColumns({
        "chi2": F.greatest(F.col("__s") - F.col("n"), F.lit(0.0)),
        "dof": ((F.col("__nr") - 1) * (F.col("__nc") - 1)).cast("int"),
        "__k": F.least("__nr", "__nc") - 1})
    return per.select(
        "variable", F.col("n").cast("long").alias("n"), "chi2", "dof",
        chi2_sf_udf(F.col("chi2"), F.col("dof").cast("double")).alias("p_value"),
        F.when(F.col("__k") > 0, F.sqrt(F.col("chi2") / F.col("n") / F.col("__k"))).alias("cramers_v"))


def correlation_screen(df: DataFrame, target: str, variables: Sequence[str], alpha: float = 0.01,
                       out: str = "r") -> DataFrame:
    """Pearson r of ``target`` with each variable over rows where both are present.

    p-value is two-sided from t = r·sqrt((n−2)/(1−r²)); ``passes`` applies a Bonferroni bound.
    """
    stacked = _stack_pairs(df, target, variables)
    return _pearson_from_pairs(stacked, alpha / len(variables), out)


def _stack_pairs(df: DataFrame, target: str, variables: Sequence[str]) -> DataFrame:
    s = df.select(F.col(target).cast("double").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables
    ])).alias("s")).select("s.variable", "s.x", "y")
    return s.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _pearson_from_pairs(pairs: DataFrame, bound: float, out: str) -> DataFrame:
    agg = pairs.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("__cov"),
        F.stddev_pop("x").alias("__sx"), F.stddev_pop("y").alias("__sy"))
    r = F.when((F.col("__sx") > 0) & (F.col("__sy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("__cov") / (F.col("__sx") * F.col("__sy")))))
    agg = agg.withColumn(out, r)
    t = F.col(out) * F.sqrt(F.try_divide((F.col("n") - 2).cast("double"), 1 - F.col(out) * F.col(out)))
    t = F.when(F.abs(F.col(out)) >= 1, F.lit(float("inf"))).otherwise(t)
    agg = agg.withColumn("p_value", F.when(F.col("n") > 2, t_two_sided_udf(t, (F.col("n") - 2).cast("double"))))
    return agg.select("variable", F.col("n").cast("long").alias("n"), out, "p_value",
                      F.coalesce(F.col("p_value") < bound, F.lit(False)).alias("passes"))


def spearman_screen(df: DataFrame, target: str, variables: Sequence[str], alpha: float = 0.01) -> DataFrame:
    """Spearman rho: Pearson correlation of average ranks, ranked within each pair's rows."""
    pairs = _stack_pairs(df, target, variables)
    rx = average_rank(pairs, "x", ["variable"], out="rx")
    ry = average_rank(rx, "y", ["variable"], out="ry")
    ranked = ry.select("variable", F.col("rx").alias("x"), F.col("ry").alias("y"))
    return _pearson_from_pairs(ranked, alpha / len(variables), "rho")


def ols(df: DataFrame, response: Column, predictors: dict[str, Column], intercept: bool = True,
        names: Sequence[str] | None = None, rcond: float = 1e-10) -> tuple[DataFrame, dict]:
    """Ordinary least squares from one distributed pass for the cross-products.

    The (k+1)×(k+1) matrix of sums of [X, y] products is aggregated on the executors; the
    pseudo-inverse solve runs on the driver (k is small), so collinear designs still fit and
    their aliased terms are reported.  Returns the coefficient table and model statistics.
    """
    terms = (["const"] if intercept else []) + list(predictors)
    cols = ([F.lit(1.0)] if intercept else []) + [c.cast("double") for c in predictors.values()]
    design = df.select(*[c.alias(f"__x{i}") for i, c in enumerate(cols)], response.cast("double").alias("__y"))
    design = design.dropna()
    k = len(cols)
    xs = [f"__x{i}" for i in range(k)] + ["__y"]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k + 1):
        for j in range(i, k + 1):
            aggs.append(F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"s_{i}_{j}"))
    row = design.agg(*aggs).collect()[0]
    n = int(row["n"])
    m = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            m[i, j] = m[j, i] = float(row[f"s_{i}_{j}"] or 0.0)
    xtx, xty, yty = m[:k, :k], m[:k, k], m[k, k]
    # Equilibrate so that the pseudo-inverse threshold is relative to comparable column scales.
    scale = np.where(np.diag(xtx) > 0, 1.0 / np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0)), 0.0)
    g = xtx * np.outer(scale, scale)
    aliased = _aliased_columns(g)
    pinv_g = np.linalg.pinv(g, rcond=rcond, hermitian=True)
    beta = scale * (pinv_g @ (scale * xty))
    pinv = pinv_g * np.outer(scale, scale)
    rank = k - int(sum(aliased))
    sse = float(max(yty - 2 * beta @ xty + beta @ xtx @ beta, 0.0))
    ybar = (m[0, k] / n) if intercept and n else 0.0
    sst = float(yty - n * ybar * ybar) if intercept else float(yty)
    return _fit_table(df.sparkSession, names or terms, beta, np.diag(pinv), aliased, n, rank, sse, sst, intercept)


def _fit_table(spark: SparkSession, names: Sequence[str], beta: np.ndarray, variances: np.ndarray, aliased: Sequence[bool], n: int, rank: int,
               sse: float, sst: float, intercept: bool = True) -> tuple[DataFrame, dict]:
    """Coefficient table and statistics of a fit; ``variances`` are those of the coefficients for errors of variance 1."""
    dof_resid = n - rank
    sigma2 = sse / dof_resid if dof_resid > 0 else float("nan")
    se = np.sqrt(np.maximum(variances * sigma2, 0.0))
    r2 = 1 - sse / sst if sst > 0 else float("nan")
    dof_model = rank - (1 if intercept else 0)
    adj = 1 - (1 - r2) * (n - (1 if intercept else 0)) / dof_resid if dof_resid > 0 else float("nan")
    f_stat = ((sst - sse) / dof_model) / sigma2 if dof_model > 0 and sigma2 > 0 else float("nan")
    tcrit = t_quantile(0.975, dof_resid) if dof_resid > 0 else float("nan")
    rows = []
    for i, term in enumerate(names):
        b, s = float(beta[i]), float(se[i])
        t = b / s if s > 0 else float("nan")
        p = t_two_sided(t, dof_resid) if s > 0 and dof_resid > 0 else None
        rows.append((term, b, s, t, p, b - tcrit * s, b + tcrit * s, r2, adj, f_stat, n, bool(aliased[i])))
    stats = {"n": n, "rank": rank, "sse": sse, "sst": sst, "r2": r2, "adj_r2": adj, "f_stat": f_stat,
             "f_p_value": f_sf(f_stat, dof_model, dof_resid) if dof_model > 0 and dof_resid > 0 else None}
    schema = ("term string, coef double, std_err double, t double, p_value double, ci_low double, "
              "ci_high double, r2 double, adj_r2 double, f_stat double, n bigint, aliased boolean")
    return spark.createDataFrame(rows, schema), stats


def ols_by_group(df: DataFrame, response: Column, predictors: dict[str, Column], group: str, label: str,
                 rcond: float = 1e-10) -> tuple[DataFrame, dict]:
    """``ols`` with an intercept, one indicator ``label[value]`` per value of ``group`` but the first, and ``predictors``.

    Indicators are never multiplied out: within groups, deviations from the group's means give the
    other coefficients, and the means give each group's effect.  So one pass adds up a few figures a
    group, and the work grows with the groups, not with their square.  As in ``ols``, aliased terms
    share their effect in the way that keeps the coefficients smallest, each in units of its column.
    """
    cols, k = [*[c.cast("double") for c in predictors.values()], response.cast("double")], len(predictors)
    xs = [f"__x{i}" for i in range(k + 1)]
    design = df.select(group, *[c.alias(x) for c, x in zip(cols, xs)])
    whole = reduce(and_, [F.col(x).isNotNull() & ~F.isnan(x) for x in xs])
    design = design.select(group, *[F.when(whole, F.col(x)).alias(x) for x in xs])
    pairs = [(i, j) for i in range(k + 1) for j in range(i + 1)]
    found = design.groupBy(group).agg(F.count(xs[0]).alias("n"), *[F.avg(x) for x in xs], *[F.covar_pop(xs[i], xs[j]) for i, j in pairs]).orderBy(group).collect()
    levels = [r[0] for r in found]
    figures = np.array([[v or 0.0 for v in r[1:]] for r in found], float).reshape(len(found), 2 + k + len(pairs))
    size, means = figures[:, 0], figures[:, 1:k + 2]
    within = np.zeros((k + 1, k + 1))
    for (i, j), total in zip(pairs, size @ figures[:, k + 2:]):
        within[i, j] = within[j, i] = total
    n, centres, squares = int(size.sum()), means[:, :k], np.diag(within)[:k] + size @ means[:, :k] ** 2
    scale = np.where(squares > 0, 1 / np.sqrt(np.where(squares > 0, squares, 1.0)), 0.0)
    g = within[:k, :k] * np.outer(scale, scale)
    inverse = np.linalg.pinv(g, rcond=rcond, hermitian=True) * np.outer(scale, scale)
    slopes = inverse @ within[:k, k]
    spread, axes = np.linalg.eigh(g)
    free = (axes * scale[:, None])[:, (spread <= rcond * max(spread.max(initial=0.0), rcond)) & (np.abs(axes * scale[:, None]).sum(axis=0) > 0)]

    # One solution: effects relative to the first group, or to 0 if that has no complete row.
    full = size > 0
    share = np.where(full, 1 / np.where(full, size, 1.0), 0.0)
    based = bool(len(full)) and bool(full[0])

    def terms(effects: np.ndarray, others: np.ndarray) -> np.ndarray:
        first = effects[:1] if based else np.zeros((1, effects.shape[1]))
        return np.vstack([first, np.where(full[1:, None], effects[1:] - first, 0.0), others])

    beta = terms((means[:, k] - centres @ slopes)[:, None], slopes[:, None])[:, 0]
    # Ways to change the coefficients without changing the fit.
    ways = terms(-centres @ free, free)
    if n and not based:
        ways = np.hstack([ways, np.concatenate([[1.0], -full[1:].astype(float), np.zeros(k)])[:, None]])
    weight = np.concatenate([[float(n)], size[1:], squares])[:, None]
    back = ways @ np.linalg.pinv(ways.T @ (weight * ways), hermitian=True)
    beta = beta - back @ ((weight * ways).T @ beta)

    pull = weight * ways
    on_groups = np.vstack([pull[:1] - pull[1:len(size)].sum(axis=0) if based else 0 * pull[:1], pull[1:len(size)]])
    on_slopes = inverse @ (pull[len(pull) - k:] - centres.T @ on_groups)
    shared = terms(on_groups * share[:, None] - centres @ on_slopes, on_slopes)
    start = centres[:1] if based else np.zeros((1, k))
    apart = np.vstack([start, centres[1:] - start])
    own = np.concatenate([share[:1], np.where(full[1:], share[1:] + share[0], 0.0)]) + np.where(np.append(based, full[1:]), ((apart @ inverse) * apart).sum(axis=1), 0.0)
    variances = np.concatenate([own, np.diag(inverse)]) - 2 * (shared * back).sum(axis=1) + ((back @ (pull.T @ shared)) * back).sum(axis=1)

    aliased = np.concatenate([[n == 0], ~full[1:], _aliased_columns(np.where(np.abs(g) > rcond, g, 0.0))]).astype(bool)
    if n and not based:
        aliased[np.flatnonzero(full)[-1]] = True
    explained = float(within[:k, k] @ slopes)
    sst = float(within[k, k] + size @ (means[:, k] - (size @ means[:, k] / n if n else 0.0)) ** 2)
    names = ["intercept", *[f"{label}[{level}]" for level in levels[1:]], *predictors]
    return _fit_table(df.sparkSession, names, beta, variances, aliased, n, len(names) - int(aliased.sum()), max(float(within[k, k]) - explained, 0.0), sst)

