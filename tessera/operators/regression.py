"""Least squares with group effects, and the usual summary of a fit.

Group effects are absorbed: subtracting each group's means from all columns leaves the other
coefficients and all residuals as they would be with one indicator column per group.  Only the
products of the remaining columns reach the driver, however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def residuals(df: DataFrame, response: str, predictors: Sequence[str], group: str | None, out: str) -> tuple[DataFrame, int]:
    """``df`` with the residuals ``out`` of a fit with an intercept, or one per ``group``, and its number of terms.

    Terms that others determine, such as a constant of the group, are not counted.
    """
    columns = [response, *predictors]
    by = [F.col(group)] if group else [F.lit(0)]
    means = df.groupBy(*[b.alias("__group") for b in by]).agg(*[F.avg(c).alias(f"__mean_{i}") for i, c in enumerate(columns)])
    inner = df.withColumn("__group", by[0]).join(means, "__group")
    own = [F.col(c) - F.col(f"__mean_{i}") for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = inner.agg(*[F.sum(own[i] * own[j]) for i, j in pairs]).first()
    # Squared spreads over all rows say which of the remaining columns are nothing but rounding.
    spread = np.array([v or 0.0 for v in df.agg(*[F.var_pop(c) * F.count(F.lit(1)) for c in columns]).first()])
    size = np.sqrt(np.where(spread > 0, spread, 1.0))
    gram = np.zeros((len(columns),) * 2)
    for (i, j), value in zip(pairs, sums):
        gram[i, j] = gram[j, i] = (value or 0.0) / (size[i] * size[j])
    weights = np.linalg.pinv(gram[1:, 1:], rcond=1e-10, hermitian=True) @ gram[1:, 0] * size[0] / size[1:]
    rank = int(np.linalg.matrix_rank(gram[1:, 1:], tol=1e-10, hermitian=True)) if predictors else 0
    fitted = sum((F.lit(float(w)) * x for w, x in zip(weights, own[1:])), F.lit(0.0))
    return inner.withColumn(out, own[0] - fitted).select(*df.columns, out), rank + means.count()


def _successive_differences(df: DataFrame, value: str, group: str, order: str) -> float:
    """Sum of squared differences of neighbours in the order of ``group`` and ``order``.

    Each group is walked on its own; where one ends and the next begins, their edge rows are compared.
    """
    before = F.lag(value).over(Window.partitionBy(group).orderBy(order))
    within = df.select(((F.col(value) - before) ** 2).alias("d")).agg(F.sum("d")).first()[0] or 0.0
    edges = df.groupBy(group).agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
    last = F.lag("last").over(Window.orderBy(group))
    return within + (edges.select(((F.col("first") - last) ** 2).alias("d")).agg(F.sum("d")).first()[0] or 0.0)


def fit_summary(df: DataFrame, response: str, residual: str, terms: int, group: str, order: str) -> dict[str, float | int | None]:
    """Fit, likelihood, information criteria and residual checks of one regression; null where a divisor is 0."""
    e = F.col(residual)
    n, s, cubes, fourths, total = df.agg(F.count(F.lit(1)), F.sum(e ** 2), F.sum(e ** 3), F.sum(e ** 4), F.var_pop(response) * F.count(F.lit(1))).first()
    out = dict.fromkeys(["r2", "adj_r2", "log_likelihood", "aic", "bic", "skew", "kurtosis", "jarque_bera", "durbin_watson"])
    if n and total:
        out["r2"] = 1 - s / total
        out["adj_r2"] = 1 - (1 - out["r2"]) * (n - 1) / (n - terms) if n != terms else None
    if n and s:
        likelihood = -n / 2 * (np.log(2 * np.pi * s / n) + 1)
        skew, kurtosis = (cubes / n) / (s / n) ** 1.5, (fourths / n) / (s / n) ** 2
        out |= {"log_likelihood": float(likelihood), "aic": float(2 * terms - 2 * likelihood), "bic": float(terms * np.log(n) - 2 * likelihood),
                "skew": skew, "kurtosis": kurtosis, "jarque_bera": n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4),
                "durbin_watson": _successive_differences(df, residual, group, order) / s}
    return {"n": n, "terms": terms, **out}
