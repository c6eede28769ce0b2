"""Mix documents from several sources to target amounts of words by entropy balancing.

Each source's target follows from its weight, but never exceeds ``MOST`` times its size.  The rates
closest to 1 in relative entropy (each document weighing its words) that meet the targets are
exp(theta) with one dual variable per source.  The dual separates by source, so a Newton step needs
only the sources' totals, which one distributed aggregation gathers before.  Rates are then rounded
to whole copies: systematic rounding over the documents in order of size, and a correction from the
shortest documents on, whose last step is made if it brings the source closer to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_running
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST = 3
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(plain, " "), "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Add ``place`` and ``target`` to ``source``, ``source_size``: shares of the whole by weight, capped.

    Weights repeat along the sources in code point order, null last.  What a capped source leaves
    goes to the others by weight until no target is above its cap.
    """
    ranked = ordered_running(sources, [F.col("source").asc_nulls_last()], position="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = write_and_reload(ranked.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * most
    level, full = 0.0, -1
    while True:
        capped = cap <= F.lit(level) * F.col("weight")
        now = ranked.agg(F.sum("source_size").alias("total"), F.sum(F.when(capped, cap)).alias("held"),
                         F.sum(F.when(~capped, F.col("weight"))).alias("open"), F.count_if(capped).alias("full")).first()
        if now.full == full or not now.open:
            break
        level, full = (now.total - (now.held or 0)) / now.open, now.full
    return ranked.select("source", "place", "source_size", F.least(cap.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def balanced_rate(size: Column, target: Column) -> Column:
    """exp(theta) at the root of size * exp(theta) = target, found by Newton steps from theta = 0."""
    ratio = target / size
    theta = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda t, _: t - 1 + ratio * F.exp(-t))
    return F.when(size > 0, F.round(F.exp(theta), 9)).otherwise(F.lit(0.0))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``; other columns are ignored.  A null
    source is a source of its own.  Documents without words have size 0 and no copies.  The same
    input gives the same result on every run.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = write_and_reload(sized, "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rated = sources.withColumn("rate", balanced_rate(F.col("source_size"), F.col("target")))
    rows = (sized.alias("d").join(rated.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("doc_id", F.col("place").alias("source_no"), "size", "source_size", "target", "rate"))

    order = ["size", F.xxhash64("doc_id"), "doc_id"]
    part = F.col("rate") - F.floor("rate")
    placed = ordered_running(rows, order, ["source_no"], position="place")
    extra = F.floor(F.col("place") * part) - F.floor((F.col("place") - 1) * part)
    first = write_and_reload(placed.withColumn("copies", F.when(F.col("size") > 0, F.floor("rate") + extra).otherwise(0)),
                             "copies")

    gaps = first.groupBy("source_no").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    movable = (F.col("size") > 0) & F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    fixed = ordered_running(first.drop("place").join(gaps, "source_no"), order, ["source_no"], position=None,
                            sums={"upto": F.when(movable, F.col("size")).otherwise(0)})
    closer = F.col("upto") - F.col("size") / 2 < F.abs("gap")
    step = F.when(movable & closer, F.signum("gap")).otherwise(0)
    copies = (F.col("copies") + step).cast("long")
    return fixed.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mixed corpus itself: each document once per copy, numbered in ``copy``.

    A column ``copy`` of ``docs`` is replaced; all others stay, whatever their names.
    """
    taken = (mix_sources(docs, weights, most).where("copies > 0")
             .select(F.col("doc_id").alias("__taken_id"), F.col("copies").cast("int").alias("__copies")))
    kept = [c for c in docs.columns if c.lower() != "copy"]
    return (docs.select(*[F.col(f"`{c}`") for c in kept]).join(taken, F.col("doc_id") == F.col("__taken_id"))
            .select(*[F.col(f"`{c}`") for c in kept], F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy")))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    return mix_sources(spark.read.parquet(table_path(sf_dir, "documents")))
