"""Data-quality checks: shapes, missing values, key integrity, orphans, selector agreement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """rows, column count and comma-joined column names of one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(",".join(df.columns)).alias("column_names"))


def missing_condition(field: T.StructField, int_sentinel: int | None = -1) -> Column:
    """True where a value counts as missing: null, the integer sentinel, NaN, or a blank string."""
    c = F.col(f"`{field.name}`")
    cond = c.isNull()
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) and int_sentinel is not None:
        cond = cond | (c == int_sentinel)
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    elif isinstance(field.dataType, T.StringType):
        cond = cond | c.rlike(r"^\s*$")
    return F.coalesce(cond, F.lit(True))


def null_profile(df: DataFrame, int_sentinel: int | None = -1) -> DataFrame:
    """Missing-value count and share per column, in one pass over the table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing_condition(f, int_sentinel)).alias(f"__m{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("n_missing"))
        for i, f in enumerate(fields)]))
    return wide.select("__rows", stack.alias("s")).select(
        "s.column_name", "s.n_missing",
        F.try_divide(F.col("s.n_missing").cast("double"), F.col("__rows")).alias("share"))


def key_integrity(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Row count, null keys, distinct non-null keys and a uniqueness flag for one key column."""
    k = F.col(key)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(k.isNull()).alias("n_null"),
                  F.count_distinct(k).alias("n_distinct")).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "n_null",
        "n_distinct", ((F.col("n_null") == 0) & (F.col("n_distinct") == F.col("n_rows"))).alias("is_unique"))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, child_name: str) -> DataFrame:
    """Distinct child keys that no parent row carries, with the number of child rows per key."""
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return (counts.join(parents, on=key, how="left_anti")
            .select(F.lit(child_name).alias("child_table"), key, "child_rows"))


def filter_agreement(df: DataFrame, pred_a: Column, pred_b: Column,
                     names: tuple[str, str] = ("by_a", "by_b")) -> DataFrame:
    """Counts of rows picked by each selector and by both, and whether the selections agree."""
    a = F.coalesce(pred_a, F.lit(False))
    b = F.coalesce(pred_b, F.lit(False))
    out = df.agg(F.count_if(a).alias(names[0]), F.count_if(b).alias(names[1]), F.count_if(a & b).alias("both"))
    return out.withColumn("agree", (F.col("both") == F.col(names[0])) & (F.col("both") == F.col(names[1])))


def sentinel_to_null(df: DataFrame, columns: Sequence[str], sentinel: int = -1) -> DataFrame:
    """Replace a missing-value code by NULL in the given columns."""
    return df.withColumns({c: F.when(F.col(c) != sentinel, F.col(c)) for c in columns})


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn NaN into NULL so that aggregates skip it."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def decode_codes(df: DataFrame, codebook: DataFrame, columns: Sequence[str], on_unknown: str = "null",
                 suffix: str = "_label") -> DataFrame:
    """Add ``<column><suffix>``: the codebook label of each coded column.

    ``codebook`` is long (variable, code, label); labels are trimmed, and a (variable, code)
    listed twice takes the smallest spelling.  An unknown code gives NULL, or with
    ``on_unknown="raise"`` a ValueError naming the columns that hold unknown codes.  Spark
    broadcasts the codebook if its size in bytes allows.
    """
    book = (codebook.where(F.col("variable").isin(list(columns)))
            .groupBy("variable", "code").agg(F.min(F.trim("label")).alias("label")))
    out = df
    for c in columns:
        lab = book.where(F.col("variable") == c).select(F.col("code").alias(f"__code_{c}"),
                                                        F.col("label").alias(f"{c}{suffix}"))
        out = out.join(lab, out[c] == lab[f"__code_{c}"], "left").drop(f"__code_{c}")
    if on_unknown == "raise":
        bad = out.agg(*[F.count_if(F.col(c).isNotNull() & F.col(f"{c}{suffix}").isNull()).alias(c)
                        for c in columns]).first()
        unknown = [c for c in columns if bad[c]]
        if unknown:
            raise ValueError(f"codes missing from the codebook in: {', '.join(unknown)}")
    return out
