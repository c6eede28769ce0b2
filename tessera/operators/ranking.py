"""Positions, running sums and average ranks in a global or per-group sort order.

A window ordered over a whole table (or over one huge group) runs in a single task.  These
operators avoid that: rows are range-partitioned on the sort key, each range bucket is numbered
by a window that stays inside the bucket, and per-bucket totals are turned into offsets by a
window over the small table of bucket totals.  The result is exact and independent of the
physical partitioning, provided the sort key is a total order (callers pass a tie-breaking key).
The bucketed rows are written once to the shared checkpoint folder, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import reliable_checkpoint


def _buckets(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_running(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    position: str | None = "position",
    sums: dict[str, Column] | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and running sums (inclusive) in ``order_by`` order.

    ``order_by`` must be a total order within each ``partition_by`` group.  ``sums`` maps an
    output name to a numeric Column whose running total (this row included) is wanted.
    """
    sums = dict(sums or {})
    if position:
        sums[position] = F.lit(1).cast("long")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    part = list(partition_by)
    vals = {f"__v_{i}": c for i, c in enumerate(sums.values())}
    names = dict(zip(vals, sums))
    staged = df.withColumns(vals)
    ranged = staged.repartitionByRange(_buckets(df, num_buckets), *[F.col(p) for p in part], *order_cols)
    # Bucket ids come from one sampled range partitioning; the checkpoint pins them so that the
    # local numbering and the bucket totals below read the same assignment (a re-sample could differ).
    ranged = reliable_checkpoint(ranged.withColumn("__bucket", F.spark_partition_id()))
    w_local = (Window.partitionBy("__bucket", *part).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"__l{k}": F.sum(k).over(w_local) for k in vals})
    totals = local.groupBy("__bucket", *part).agg(*[F.sum(k).alias(f"__t{k}") for k in vals])
    w_off = (Window.partitionBy(*part).orderBy("__bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "__bucket", *part,
        *[F.coalesce(F.sum(f"__t{k}").over(w_off), F.lit(0)).alias(f"__o{k}") for k in vals],
    )
    out = local.join(offsets, on=["__bucket", *part], how="inner")
    out = out.withColumns({names[k]: F.col(f"__o{k}") + F.col(f"__l{k}") for k in vals})
    return out.drop("__bucket", *vals, *[f"__l{k}" for k in vals], *[f"__o{k}" for k in vals])


def average_rank(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    out: str = "rank",
    ascending: bool = True,
) -> DataFrame:
    """Rank ``value`` within ``partition_by``; ties share the mean of their positions.

    Works on the distinct values only: rows before a value plus (ties + 1) / 2.  Nulls are not
    ranked (the rank is null).
    """
    part = list(partition_by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*part, value).agg(F.count(F.lit(1)).alias("__ties"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    ranked = ordered_running(counts, [order], part, position=None, sums={"__upto": F.col("__ties")})
    ranked = ranked.select(*part, value, (F.col("__upto") - F.col("__ties") + (F.col("__ties") + 1) / 2.0).alias(out))
    return df.join(ranked, on=[*part, value], how="left")


def hash_order_key(key: Column, seed: int | str) -> Column:
    """Repeatable pseudo-random sort key: the md5 digest of ``key:seed``."""
    return F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed))))
