"""Order statistics and descriptive summaries without holding a group in one task.

Values are reduced to (group, value, count) first, which map-side aggregation makes cheap even
for a hot group.  Cumulative counts come from :func:`tessera.operators.ranking.ordered_running`,
and each requested order statistic is a small set of 0-based positions with weights, joined to
the value ranges that contain them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_running

PositionSpec = Callable[[Column], list[tuple[Column, Column, Column]]]
"""Maps the group size ``n`` to ``(pos, weight, valid)`` triples; the statistic is Σ weight·x[pos]."""


def _median_of(start: Column, length: Column) -> list[tuple[Column, Column, Column]]:
    lo = start + F.floor((length - 1) / 2)
    hi = start + F.floor(length / 2)
    ok = length > 0
    return [(lo, F.lit(0.5), ok), (hi, F.lit(0.5), ok)]


def median_spec(n: Column) -> list[tuple[Column, Column, Column]]:
    """Middle value, or the mean of the two middle values."""
    return _median_of(F.lit(0), n)


def halves_spec(which: str) -> PositionSpec:
    """Quartiles by halves: q1 is the median of the first floor(n/2) values, q3 of the rest."""
    def spec(n: Column):
        half = F.floor(n / 2)
        if which == "q1":
            return _median_of(F.lit(0), half)
        return _median_of(half, n - half)
    return spec


def interpolated_spec(p: float) -> PositionSpec:
    """Linear interpolation at position (n - 1)·p of the sorted values."""
    def spec(n: Column):
        h = (n - 1) * F.lit(p)
        lo = F.floor(h)
        frac = h - lo
        ok = n > 0
        return [(lo, 1 - frac, ok), (F.least(lo + 1, n - 1), frac, ok)]
    return spec


def position_spec(pos_of_n: Callable[[Column], Column]) -> PositionSpec:
    """The single value at a computed 0-based position."""
    def spec(n: Column):
        return [(pos_of_n(n), F.lit(1.0), n > 0)]
    return spec


def min_spec(n: Column):
    return [(F.lit(0), F.lit(1.0), n > 0)]


def max_spec(n: Column):
    return [(n - 1, F.lit(1.0), n > 0)]


def value_counts(df: DataFrame, value: str, group_by: Sequence[str] = (), keep_empty: bool = False) -> DataFrame:
    """(group, value, cnt) over non-null values; ``keep_empty`` keeps nulls with a count of 0, so
    that a group without any value does not disappear."""
    rows = df if keep_empty else df.where(F.col(value).isNotNull())
    return rows.groupBy(*group_by, value).agg(F.count(value).alias("cnt"))


def order_statistics(
    df: DataFrame,
    value: str,
    specs: dict[str, PositionSpec],
    group_by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """One row per group with ``n`` and one double column per named statistic.

    ``counts`` may pass a precomputed :func:`value_counts` result to share it between callers.
    """
    group = list(group_by)
    vc = counts if counts is not None else value_counts(df, value, group)
    cum = ordered_running(vc, [F.col(value)], group, position=None, sums={"__cum": F.col("cnt")})
    cum = cum.withColumn("__start", F.col("__cum") - F.col("cnt"))
    sizes = vc.groupBy(*group).agg(F.sum("cnt").alias("n"))
    n = F.col("n")
    entries = []
    for tag, spec in specs.items():
        for pos, weight, ok in spec(n):
            entries.append(F.when(ok, F.struct(F.lit(tag).alias("tag"), pos.cast("long").alias("pos"),
                                              weight.cast("double").alias("w"))))
    targets = (sizes.select(*group, F.explode(F.array(*entries)).alias("t"))
               .where(F.col("t").isNotNull()).select(*group, "t.*"))
    hits = (targets.join(cum, on=group, how="inner")
            .where((F.col("pos") >= F.col("__start")) & (F.col("pos") < F.col("__cum"))))
    stats = hits.groupBy(*group, "tag").agg(F.sum(F.col("w") * F.col(value).cast("double")).alias("v"))
    wide = stats.groupBy(*group).pivot("tag", list(specs)).agg(F.first("v"))
    if group:
        return sizes.join(wide, on=group, how="left").select(*group, "n", *list(specs))
    return _single(sizes, wide, specs)


def _single(sizes: DataFrame, wide: DataFrame, specs) -> DataFrame:
    key = "__one"
    return (sizes.withColumn(key, F.lit(1)).join(wide.withColumn(key, F.lit(1)), on=key, how="left")
            .select("n", *list(specs)))


def long_values(parts: dict[str, tuple[DataFrame, str]], skip_values: Sequence[int] = (-1,)) -> DataFrame:
    """Stack several (table, column) pairs into ``(variable, value)`` rows, with null for sentinels."""
    frames = []
    for name, (df, col) in parts.items():
        c = F.col(col)
        known = F.when(~c.isin(list(skip_values)), c.cast("double"))
        frames.append(df.select(F.lit(name).alias("variable"), known.alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def five_number_summary(long_df: DataFrame, group_by: Sequence[str] = ("variable",)) -> DataFrame:
    """min, q1, median, q3 and max with quartiles taken as medians of the two halves.

    For odd n the upper half includes the median (1..5 gives q1 1.5, median 3, q3 4).  A group
    with only nulls has n = 0 and null statistics.
    """
    return order_statistics(long_df, "value", {
        "min": min_spec, "q1": halves_spec("q1"), "median": median_spec,
        "q3": halves_spec("q3"), "max": max_spec,
    }, group_by, counts=value_counts(long_df, "value", group_by, keep_empty=True)).select(*group_by, "n", "min", "q1", "median", "q3", "max")


def boxplot_stats(long_df: DataFrame, group_by: Sequence[str] = ("variable",), whisker: float = 1.5) -> DataFrame:
    """Interpolated quartiles, whisker ends at the extreme values inside the fences, outlier counts."""
    group = list(group_by)
    vc = value_counts(long_df, "value", group)
    q = order_statistics(long_df, "value", {
        "q1": interpolated_spec(0.25), "median": interpolated_spec(0.5), "q3": interpolated_spec(0.75),
    }, group, counts=vc)
    fences = q.select(*group, "n", "q1", "median", "q3",
                      (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("__lo"),
                      (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("__hi"))
    v = F.col("value")
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    ends = (vc.join(fences.select(*group, "__lo", "__hi"), on=group)
            .groupBy(*group).agg(
                F.min(F.when(inside, v)).cast("double").alias("whisker_low"),
                F.max(F.when(inside, v)).cast("double").alias("whisker_high"),
                F.coalesce(F.sum(F.when(~inside, F.col("cnt"))), F.lit(0)).cast("long").alias("n_outliers")))
    return (fences.join(ends, on=group, how="left")
            .select(*group, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    "whisker_low", "whisker_high", "n_outliers"))


def describe(long_df: DataFrame, group_by: Sequence[str] = ("variable",)) -> DataFrame:
    """count, mean, sample sd, min, interpolated quartiles and max per group; nulls are skipped,
    and a group with only nulls has count 0."""
    group = list(group_by)
    moments = long_df.groupBy(*group).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("sd"),
        F.min("value").cast("double").alias("min"), F.max("value").cast("double").alias("max"))
    q = order_statistics(long_df, "value", {
        "p25": interpolated_spec(0.25), "p50": interpolated_spec(0.5), "p75": interpolated_spec(0.75),
    }, group)
    return (moments.join(q.drop("n"), on=group, how="left")
            .select(*group, "count", "mean", "sd", "min", "p25", "p50", "p75", "max"))


def midpoint_iqr(df: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    """IQR where each quartile is the mean of the values at floor and ceil of (n - 1)·q."""
    def mid(p: float) -> PositionSpec:
        def spec(n: Column):
            h = (n - 1) * F.lit(p)
            return [(F.floor(h), F.lit(0.5), n > 0), (F.ceil(h), F.lit(0.5), n > 0)]
        return spec
    q = order_statistics(df, value, {"q1": mid(0.25), "q3": mid(0.75)}, group_by)
    return q.select(*group_by, (F.col("q3") - F.col("q1")).alias("iqr"))


def histogram(df: DataFrame, value: str, bins: int, group_by: Sequence[str] = (),
              bounds: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width bin counts and shares of ``value`` per group, every bin present (zero-filled).

    Bins split [lo, hi] into ``bins`` equal parts, the last one closed; ``bounds`` default to
    the overall minimum and maximum (two numbers fetched once).  Nulls are skipped.
    Returns group_by..., bin (0-based), lower, upper, count, share.
    """
    part = list(group_by)
    vals = df.where(F.col(value).isNotNull()).select(*part, F.col(value).cast("double").alias("__v"))
    lo, hi = bounds if bounds is not None else vals.agg(F.min("__v"), F.max("__v")).first()
    if lo is None:
        return vals.select(*part, F.lit(0).alias("bin"), F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper"),
                           F.lit(0).cast("long").alias("count"), F.lit(0.0).alias("share")).limit(0)
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col("__v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.where(F.col("__v").between(lo, hi)).groupBy(*part, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("__c"))
    groups = vals.select(*part).distinct() if part else vals.sparkSession.range(1).select()
    grid = groups.select(*part, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, [*part, "bin"], "left").withColumn("count", F.coalesce("__c", F.lit(0)).cast("long"))
    total = F.sum("count").over(Window.partitionBy(*part)) if part else F.sum("count").over(Window.partitionBy())
    return full.select(*part, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                       (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"), "count",
                       F.when(total > 0, F.col("count") / total).otherwise(F.lit(0.0)).alias("share"))
