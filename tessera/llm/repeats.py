"""Remove every byte that lies in a 200-byte string occurring anywhere else in the corpus.

Sorting the suffixes of all texts would move a few hundred bytes for every byte of text.  Instead,
each 200-byte window is represented by the smallest hash of the short strings inside it.  Equal
windows have equal representatives, and neighbouring windows mostly share theirs, so a text becomes
a short list of runs.  A run that occurs twice as a whole is repeated as a whole.  Where runs share
the representative but differ, at the edges of a repeated passage, the windows of one run of each
kind are compared: up to ``PACK`` kinds in one task, and more by a grouped count of window hashes,
so no group has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import byte_hasher, mix, text_buffer, text_slices
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

LENGTH = 200
SEED = 40
PACK = 5000
_U = np.uint64
_TOP = np.iinfo(np.uint64).max


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, _TOP, _U)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether a window that starts at each byte ends inside the same text."""
    ok = np.zeros(int(bounds[-1]), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ok[a:max(a, b - length + 1)] = True
    return ok


def _find_runs(length: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=1 << 20):
            data, bounds = text_buffer(batch.column("text"))
            ok = _window_starts(bounds, length)[:max(0, len(data) - length + 1)]
            if not ok.any():
                continue
            hashed = byte_hasher(data)
            places = np.arange(len(data) - seed + 1)
            least = _sliding_min(mix(hashed(places, places + seed)), length - seed + 1)
            edge = np.ones(len(ok), bool)
            edge[1:] = (least[1:] != least[:-1]) | ~ok[:-1]
            edge[bounds[bounds < len(ok)]] = True
            first = np.flatnonzero(edge & ok)
            stop = np.flatnonzero(np.append((edge | ~ok)[1:], True) & ok) + 1
            whole = mix(hashed(first, stop - 1 + length) + (stop - first).astype(_U))
            owner = np.searchsorted(bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), pa.array(least[first].view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array((first - bounds[owner]).astype(np.int32)), pa.array((stop - first).astype(np.int32))],
                names=["doc_id", "least", "whole", "start", "windows"])
    return run


def _edge_texts(length: int):
    """Bytes of each run listed in ``edges`` (start, windows, kind, least, pack) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=1 << 20):
            data, bounds = text_buffer(batch.column("text"))
            edges = batch.column("edges")
            at = np.repeat(bounds[:-1], edges.value_lengths().to_numpy())
            flat = edges.flatten()
            start, windows = at + flat.field(0).to_numpy(), flat.field(1).to_numpy()
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(start.tolist(), (start + windows - 1 + length).tolist())]
            yield pa.RecordBatch.from_arrays([flat.field(4), flat.field(3), flat.field(2), pa.array(texts, pa.binary())],
                                             names=["pack", "least", "kind", "bytes"])
    return run


def _windows(kinds: np.ndarray, texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and offset of every window of the texts."""
    sizes = np.array([len(t.as_buffer()) for t in texts], np.int64)
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    windows = sizes - length + 1
    row = np.repeat(np.arange(len(kinds)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
    return mix(byte_hasher(data)(at, at + length)), row, offset


def _shared_parts(length: int):
    """Stretches of each run (offset, end) whose windows another run of the pack has as well."""
    def run(table: pa.Table) -> pa.Table:
        kinds = table.column("kind").to_numpy()
        value, row, offset = _windows(kinds, table.column("bytes").combine_chunks(), length)
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        hit = np.zeros(len(order), bool)
        hit[order] = np.append(same, False) | np.append(False, same)
        at = np.flatnonzero(hit)
        first = np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) > 0))[:len(at)]
        last = np.append(first[1:], True)[:len(at)]
        return pa.table({"kind": kinds[row[at[first]]], "offset": offset[at[first]].astype(np.int32),
                         "end": (offset[at[last]] + length).astype(np.int32)})
    return run


def _spread_windows(length: int):
    """One row per window of each run, for representatives with too many runs for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                kinds = part.column("kind").to_numpy()
                value, row, offset = _windows(kinds, part.column("bytes"), length)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(kinds[row]), pa.array(offset.astype(np.int32))],
                                                 names=["value", "kind", "offset"])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=1 << 20):
            data, bounds = text_buffer(batch.column("text"))
            hashed = byte_hasher(data)
            change = np.zeros(len(data) + 1, np.int64)
            cuts = batch.column("cuts")
            owner = np.repeat(np.arange(len(bounds) - 1), cuts.value_lengths().fill_null(0).to_numpy())
            flat = cuts.flatten()
            np.add.at(change, bounds[owner] + flat.field(0).to_numpy(), 1)
            np.add.at(change, bounds[owner] + flat.field(1).to_numpy(), -1)
            starts = np.flatnonzero(_window_starts(bounds, length))
            value = hashed(starts, starts + length) ^ mix(np.searchsorted(bounds, starts, "right").astype(_U))
            order = np.argsort(value)
            twin = value[order][1:] == value[order][:-1]
            again = starts[order[np.append(twin, False) | np.append(False, twin)]] if len(starts) else starts
            np.add.at(change, again, 1)
            np.add.at(change, again + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                mask = gone[a:b]
                spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(b > a and mask[0])
                kept = data[a:b][~mask].tobytes()
                rows.append((b - a, b - a - len(kept), spans, sha256(kept).hexdigest(), kept))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED, most: int = PACK) -> DataFrame:
    """Texts without their repeated parts, one row per document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and
    ``kept_bytes``; what is left need not be valid UTF-8, because cuts fall between any two bytes.
    ``docs`` needs ``doc_id`` (unique) and ``text``; a null text is empty.  Texts shorter than
    ``length`` bytes never change.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    runs = write_and_reload(source.mapInArrow(_find_runs(length, seed), "doc_id long, least long, whole long, start int, windows int"), "runs")
    kinds = runs.groupBy("least", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("one"))
    mixed = kinds.groupBy("least").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("runs")).where("runs > 1")
    kinds = write_and_reload(kinds.join(mixed, "least").withColumn("kind", F.xxhash64("least", "whole")), "run-kinds")

    packs = math.ceil((kinds.count() + 1) / most)
    pack = F.when(F.col("kinds") <= most, F.pmod(F.xxhash64("least"), F.lit(packs))).otherwise(-1)
    edges = (kinds.where("kinds > 1").groupBy("one.doc_id")
             .agg(F.collect_list(F.struct("one.start", "one.windows", "kind", "least", pack.alias("pack"))).alias("edges")))
    texts = write_and_reload(source.join(edges, "doc_id").mapInArrow(_edge_texts(length), "pack long, least long, kind long, bytes binary"), "edges")
    packed = texts.where("pack >= 0").groupBy("pack").applyInArrow(_shared_parts(length), "kind long, offset int, end int")
    windows = texts.where("pack < 0").mapInArrow(_spread_windows(length), "value long, kind long, offset int")
    shared = windows.groupBy("value").agg(F.min("kind").alias("low"), F.max("kind").alias("high")).where("low <> high").select("value")
    spread = windows.join(shared, "value").select("kind", "offset", (F.col("offset") + length).alias("end"))
    part = packed.unionByName(spread)

    full = kinds.where("n > 1").select("kind", F.lit(0).alias("offset"), (F.col("one.windows") - 1 + length).alias("end"))
    pieces = part.unionByName(full).groupBy("kind").agg(F.collect_set(F.struct("offset", "end")).alias("pieces"))
    cuts = (runs.withColumn("kind", F.xxhash64("least", "whole")).join(pieces, "kind")
            .select("doc_id", F.explode(F.transform("pieces", lambda p: F.struct(
                (F.col("start") + p["offset"]).alias("start"), (F.col("start") + p["end"]).alias("end")))).alias("cut"))
            .groupBy("doc_id").agg(F.collect_list("cut").alias("cuts")))
    return source.join(cuts, "doc_id", "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document, without the texts."""
    return remove_repeats(spark.read.parquet(table_path(sf_dir, "documents"))).drop("kept_bytes")
