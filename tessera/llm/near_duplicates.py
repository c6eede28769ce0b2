"""Near-duplicate documents by fast similarity sketches, banding and exact confirmation.

A document's set holds its distinct hashed word shingles.  The sketch places every element into
a random coordinate, round after round, and keeps the smallest (round, hash) per coordinate; a
last series of rounds visits each coordinate once, so all of them fill.  Two sets agree in a
coordinate with a probability equal to their Jaccard similarity.

Documents whose sketches agree in one band are candidates.  Their groups are then compared on
the full sets, read from the texts again, so every reported link is exact.  The number of bands
follows from the threshold and makes the chance to miss a pair at the threshold at most ``MISS``.

Equal sets are collapsed first.  A large candidate group is split into blocks, and each pair of
blocks is compared in a task of its own; only links that join two components leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, shingles, text_slices, word_hashes
from tessera.operators.geo import connected_components
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

ROWS = 6
MISS = 1e-6
BLOCK = 4000
_U = np.uint64
_EMPTY = np.iinfo(np.uint64).max


def band_count(percent: int, rows: int = ROWS) -> int:
    """Bands needed to miss a pair at the threshold with a probability of at most ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-min((percent / 100) ** rows, 1 - 1e-9)))


def sketch(values: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of each set, one row of ``size`` coordinates per set."""
    sets = len(offsets) - 1
    out = np.full(sets * size, _EMPTY, _U)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    for turn in range(2 * size):
        if not len(values):
            break
        h = mix(values + _U((turn + 1) * 0xD1342543DE82EF95 & (2**64 - 1)))
        place = (h >> _U(32)) % _U(size) if turn < size else np.full(len(h), turn - size, _U)
        key = (_U(turn) << _U(32)) | (h & _U(0xFFFFFFFF))
        np.minimum.at(out, owner * size + place.astype(np.int64), key)
        if turn < 4 or turn % 8 == 0:
            open_sets = (out.reshape(sets, size) == _EMPTY).any(axis=1)[owner]
            values, owner = values[open_sets], owner[open_sets]
    return out.reshape(sets, size)


def _features(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=1 << 20):
            values, offsets = shingles(*word_hashes(batch.column("text")), width)
            n = np.diff(offsets)
            sums = [np.concatenate([np.zeros(1, _U), np.cumsum(mix(values + _U(seed)))]) for seed in (11, 77)]
            first, second = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
            coordinates = sketch(values, offsets, bands * ROWS).reshape(len(n), bands, ROWS)
            band = np.broadcast_to(np.arange(bands, dtype=_U), (len(n), bands))
            for k in range(ROWS):
                band = mix(band * _U(31) + coordinates[:, :, k])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(first.view(np.int64)),
                pa.array(second.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands),
                                         pa.array(np.ascontiguousarray(band).view(np.int64).ravel())),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def linked_labels(owner_group: np.ndarray, values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Smallest row index that each set reaches over exact links inside its group."""
    sets = len(offsets) - 1
    n = np.diff(offsets)
    owner = np.repeat(np.arange(sets), n)
    element = mix(values) ^ mix(owner_group[owner].astype(np.int64).view(_U))
    order = np.argsort(element, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = element[order][1:] != element[order][:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    holders = owner[order]
    bounds = np.append(np.flatnonzero(new), len(order))
    label = np.arange(sets)
    for a in range(sets):
        ids = number[offsets[a]:offsets[a + 1]]
        ids = ids[bounds[ids + 1] - bounds[ids] > 1]
        if not len(ids):
            continue
        near, shared = np.unique(np.concatenate([holders[bounds[i]:bounds[i + 1]] for i in ids]), return_counts=True)
        linked = near[100 * shared >= percent * (n[a] + n[near] - shared)]
        roots = np.unique(label[linked]) if len(linked) > 1 else linked[:0]
        if len(roots) > 1:
            label[np.isin(label, roots)] = roots[0]
    return label


def _confirm(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        batches = text_slices(table.to_batches(), target=4 << 20)
        parts = [shingles(*word_hashes(b.column("text")), width) for b in batches]
        values = np.concatenate([p[0] for p in parts])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
        ids = table.column("doc_id").to_numpy()
        label = linked_labels(table.column("grp").to_numpy(), values, offsets, percent)
        moved = label != np.arange(len(label))
        return pa.table({"src": ids[moved], "dst": ids[label[moved]]})
    return run


def _components(edges: DataFrame, node: str) -> DataFrame:
    """Component label (its smallest id) of every id that has an edge in ``src``, ``dst``."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = write_and_reload(both.distinct(), "edges")
    return connected_components(both, both.select(F.col("src").alias(node)).distinct(), [], node)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of both.
    ``component_id`` is the smallest id reachable over links, and that document is kept.  A null
    text or one without words has an empty set, is linked with nothing and kept.  An empty table
    gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = write_and_reload(source.mapInArrow(
        _features(width, band_count(percent)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = write_and_reload(features.where("n_shingles > 0").groupBy(*same)
                            .agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands")), "distinct-sets")
    banded = sets.select("rep", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("band", "hub"))
    # Each set is tied to the smallest of its hubs, and its other hubs to the same one: the same
    # groups as with one edge per shared band, from about one edge per set.
    near = (banded.join(hubs, "band").groupBy("rep").agg(F.min("hub").alias("dst"), F.collect_set("hub").alias("hubs"))
            .select("dst", F.explode(F.array_union("hubs", F.array("rep"))).alias("src")))
    candidates = near.where("src <> dst").select("src", "dst").distinct()
    groups = _components(candidates, "doc_id").withColumnRenamed("label", "grp")

    sizes = groups.groupBy("grp").agg(F.count(F.lit(1)).alias("members"))
    tasks = max(1, math.ceil(groups.count() / block))
    blocks = F.ceil(F.col("members") / block).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    paired = (groups.join(sizes, "grp")
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("doc_id", "grp", F.least(mine, "other").alias("low"), F.greatest(mine, "other").alias("high"),
                      F.when(blocks == 1, F.pmod(F.xxhash64("grp"), F.lit(tasks))).otherwise(-1 - F.col("grp")).alias("task")))
    links = (source.join(paired, "doc_id").groupBy("task", "low", "high")
             .applyInArrow(_confirm(width, percent), "src long, dst long"))
    labels = _components(links, "rep")

    reps = sets.select(*same, "rep").join(labels, "rep", "left").select(*same, F.coalesce("label", "rep").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (features.drop("bands").join(reps, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")), width=3, percent=85)
