"""Remove passages of 50 words or more that an earlier document of the corpus holds as well.

Recompression names word sequences so that equal sequences get equal names everywhere.  A round
replaces each run of one symbol by a symbol for the run, then joins every pair of a "left" and a
"right" symbol to a new one; which side a symbol is on, and every new name, follow from a hash of
what it stands for, so all tasks agree without exchanging a dictionary.  Only the outermost
symbols of a stretch of words depend on what lies around it: its inner symbols are the same
wherever the stretch occurs.

Each 50-word window is represented by the inner symbol that stands for most words.  Neighbouring
windows mostly share it, so a text becomes a short list of runs of windows.  Symbols that only one
document has need no further look.  A run that an earlier document holds as a whole is a repeat; where
runs share a symbol but differ, at the edges of a passage, their windows are compared one by one.
All comparisons are grouped counts and joins, so no symbol has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, range_hasher, text_slices, word_hashes
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

WINDOW = 50
ROUNDS = 3
_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_LAST_ID = 2**63 - 1
_KEY = ["id", "text_key"]


class _Symbols:
    """Symbols of one level: names, how many words each stands for, and where texts begin."""

    def __init__(self, names: np.ndarray, sizes: np.ndarray, begins: np.ndarray):
        self.names, self.sizes, self.begins = names, sizes, begins

    def _merge(self, first: np.ndarray, names: np.ndarray) -> _Symbols:
        return _Symbols(names, np.add.reduceat(self.sizes, first), self.begins[first])

    def join_runs(self, low: np.ndarray, high: np.ndarray) -> tuple[_Symbols, np.ndarray, np.ndarray]:
        """Name runs of equal symbols.  Of the symbols low..high, the outer runs may go on outside."""
        new = self.begins.copy()
        new[1:] |= self.names[1:] != self.names[:-1]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        length = np.diff(np.append(first, len(new))).astype(_U)
        names = self.names[first]
        return self._merge(first, np.where(length > 1, mix(names * _ODD + length), names)), group[low] + 1, group[high] - 1

    def join_pairs(self, turn: int, low: np.ndarray, high: np.ndarray) -> tuple[_Symbols, np.ndarray, np.ndarray]:
        """Name pairs of a left and a right symbol.  The outer symbols may have a partner outside."""
        right = mix(self.names + _U(turn)) >> _U(63) > 0
        pair = np.append(~right[:-1] & right[1:] & ~self.begins[1:], False)
        new = np.append(True, ~pair[:-1])
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        after = np.append(self.names[1:], _U(0))
        names = np.where(pair, mix(self.names * _ODD + mix(after)), self.names)[first]
        return self._merge(first, names), group[low] + right[low], group[high] - ~right[high]

    def longest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Of the symbols low..high, the one for most words; between equals the hash decides."""
        table = [(np.minimum(self.sizes, 63).astype(_U) << _U(58)) | (self.names >> _U(6))]
        level = np.frexp(high - low + 1)[1] - 1
        for k in range(int(level.max(initial=0))):
            table.append(np.maximum(table[-1][:-(1 << k)], table[-1][1 << k:]))
        out = np.empty(len(low), _U)
        for k, best in enumerate(table):
            at = np.flatnonzero(level == k)
            out[at] = np.maximum(best[low[at]], best[high[at] - (1 << k) + 1])
        return out


def representatives(words: np.ndarray, offsets: np.ndarray, width: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of ``width`` words inside one text, and the window's symbol.

    The symbol depends on nothing but the words of the window.
    """
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    starts = np.flatnonzero(room >= width)
    out = np.empty(len(starts), _U)
    if not len(starts):
        return starts, out
    begins = np.zeros(len(words), bool)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    level = _Symbols(words, np.ones(len(words), np.int64), begins)
    left, low, high = np.arange(len(starts)), starts, starts + width - 1
    for turn in range(rounds):
        runs, a, b = level.join_runs(low, high)
        inner = a <= b
        a, b = np.where(inner, a, 0), np.where(inner, b, 0)
        pairs, a, b = runs.join_pairs(turn, a, b)
        inner &= a <= b
        # A window without an inner symbol on the next level is represented on this one.
        out[left[~inner]] = level.longest(low[~inner], high[~inner])
        level, left, low, high = pairs, left[inner], a[inner], b[inner]
    out[left] = level.longest(low, high)
    return starts, out


def _find_runs(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=1 << 20):
            words, offsets = word_hashes(batch.column("text"), lower=False)
            starts, symbol = representatives(words, offsets, width)
            if not len(starts):
                continue
            new = np.append(True, (np.diff(starts) > 1) | (symbol[1:] != symbol[:-1]))
            first = np.flatnonzero(new)
            windows = np.diff(np.append(first, len(starts)))
            begin = starts[first]
            whole = mix(range_hasher(words)(begin, begin + windows - 1 + width) + windows.astype(_U))
            owner = np.searchsorted(offsets, begin, "right") - 1
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c).take(pa.array(owner)) for c in _KEY], pa.array(symbol[first].view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array((begin - offsets[owner]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                names=[*_KEY, "symbol", "whole", "start", "windows"])
    return run


def _list_windows(width: int):
    """Hash and place of every window of the runs listed in ``edges`` (start, windows) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=1 << 20):
            words, offsets = word_hashes(batch.column("text"), lower=False)
            edges = batch.column("edges")
            owner = np.repeat(np.arange(batch.num_rows), edges.value_lengths().to_numpy())
            start, windows = (edges.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            owner, start = np.repeat(owner, windows), np.repeat(start, windows)
            start += np.arange(len(start)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = offsets[owner] + start
            value = mix(range_hasher(words)(at, at + width))
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(owner)) for c in _KEY], pa.array(value.view(np.int64)),
                                              pa.array(start.astype(np.int32))], names=[*_KEY, "value", "start"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, target=1 << 20):
        rows = []
        for text, cuts in zip(batch.column("text"), batch.column("cuts")):
            words = text.as_buffer().to_pybytes().split()
            kept, upto = [], 0
            for cut in sorted((c["start"], c["end"]) for c in cuts.as_py() or ()):
                kept += words[upto:max(upto, cut[0])]
                upto = max(upto, cut[1])
            kept += words[upto:]
            left = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), sha256(left).hexdigest(), left.decode()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def drop_copied_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Texts without the passages that they share with documents of smaller ``doc_id``.

    Every word goes that lies in a window of ``width`` words whose sequence also starts in a document
    with a smaller id.  Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``,
    one row per row of ``docs``; kept words are joined by one space.  Words are compared as they
    are, capitals and punctuation included.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is empty.  Rows
    without an id come after all others.  Rows with the same id never take anything from each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumns(
        {"id": F.coalesce("doc_id", F.lit(_LAST_ID)), "text_key": F.xxhash64("text")})
    runs = write_and_reload(source.drop("doc_id").mapInArrow(
        _find_runs(width), "id long, text_key long, symbol long, whole long, start int, windows int"), "window-runs")
    shared = (runs.groupBy("symbol").agg(F.min("id").alias("low"), F.max("id").alias("high"), (F.min("whole") != F.max("whole")).alias("mixed"))
              .where("low < high").select("symbol", "mixed"))
    runs = write_and_reload(runs.join(shared, "symbol"), "shared-runs")
    holders = runs.groupBy("symbol", "whole").agg(F.min("id").alias("holder"))
    runs = runs.join(holders, ["symbol", "whole"])
    repeats = runs.where("id > holder").selectExpr(*_KEY, "start", f"start + windows + {width - 1} AS end")

    edges = runs.where("mixed AND id = holder").groupBy(*_KEY).agg(F.collect_set(F.struct("start", "windows")).alias("edges"))
    windows = write_and_reload(source.drop("doc_id").join(edges, _KEY).mapInArrow(
        _list_windows(width), "id long, text_key long, value long, start int"), "edge-windows")
    known = windows.groupBy("value").agg(F.min("id").alias("holder"), F.max("id").alias("last")).where("holder < last").drop("last")
    parts = windows.join(known, "value").where("id > holder").selectExpr(*_KEY, "start", f"start + {width} AS end")
    cuts = repeats.unionByName(parts).groupBy(*_KEY).agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    return source.join(cuts, _KEY, "left").select("doc_id", "text", "cuts").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing copied 50-word passages takes from every document, without the texts."""
    return drop_copied_passages(spark.read.parquet(table_path(sf_dir, "documents"))).drop("kept_text")
