"""Phrases whose words keep company more often than their frequencies suggest, per language.

The texts are read twice.  The first pass sends short hashes of all word sequences to hash
partitions, in Misra-Gries summaries: counts of at most ``capacity`` keys, from which a common
amount was taken whenever there were more.  Summaries merge by adding and taking again.  As long as
the capacity exceeds a partition's mass divided by the least count wanted, less than that count is
ever taken, so every frequent phrase survives.  Survivors are marked in a bitmap of fixed size.

The second pass counts the marked phrases exactly, by their words.  A stray mark costs a little
work and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import hash_spans, mix, text_buffer, text_slices
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

LONGEST = 4
LEAST = 30
PERCENT = 80
BEST = 2000
PARTITION_MASS = 1 << 22
SLICES = 64
MARK_BITS = 27
_U = np.uint64
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BLANKS = _BREAKS.copy()
_BLANKS[list(b" \t")] = True


class _Words:
    """Words of a batch of texts: lower-cased bytes, spans, hashes, and how far each piece goes on."""

    def __init__(self, batch: pa.RecordBatch):
        data, bounds = text_buffer(batch.column("text"))
        self.data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = np.append(~_BLANKS[data], False)
        first, last = inside.copy(), inside[:-1].copy()
        first[1:] &= ~inside[:-1]
        first[bounds] = inside[bounds]
        last &= ~inside[1:]
        ends = bounds[1:][bounds[1:] > 0] - 1
        last[ends] = inside[ends]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        offsets = np.searchsorted(self.starts, bounds)
        self.hashes = hash_spans(self.data, self.starts, self.ends, offsets, lower=False)[0]
        breaks = _BREAKS[data]
        breaks[bounds[:-1][bounds[:-1] < len(data)]] = True
        piece = np.cumsum(breaks)[self.starts]
        ends = np.append(np.flatnonzero(np.diff(piece)) + 1, len(piece))
        self.left = np.repeat(ends, np.diff(np.append(0, ends))) - np.arange(len(piece))
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
        seeds = hash_spans(*_plain_spans(self.langs), lower=False)[0]
        self.seed = mix(seeds + _U(7))[self.lang]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, first words and language-wise hashes of all phrases of two words or more."""
        value = mix(self.seed ^ self.hashes)
        for size in range(2, longest + 1):
            at = np.flatnonzero(self.left >= size)
            value[at] = mix(value[at] * _U(0x9E3779B97F4A7C15) + self.hashes[at + size - 1])
            yield size, at, value[at]


def _plain_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_buffer(column)
    return data, bounds[:-1], bounds[1:], np.arange(len(bounds))


def summarise(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries summary of counted 32-bit keys, which may repeat: keys, counts, amount taken."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    taken = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    return keys[counts > taken], counts[counts > taken] - taken, taken


def _first_pass(partitions: int, capacity: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=3 << 20):
            value = np.concatenate([v for _, _, v in _Words(batch).phrases(longest)])
            part = ((value >> _U(32)) % _U(partitions)).astype(np.int32)
            value = np.sort((part.astype(_U) << _U(32)) | (value & _U(0xFFFFFFFF)))
            cuts = np.searchsorted(value, np.arange(partitions + 1, dtype=_U) << _U(32))
            rows = []
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                keys = value[cuts[k]:cuts[k + 1]].astype(np.uint32)
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                counts = np.diff(np.append(first, len(keys)))
                kept, counts, taken = summarise(keys[first], counts, capacity)
                rows.append((k, len(keys), taken, kept.tobytes(), counts.astype(np.uint32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SUMMARY)], schema=_SUMMARY_SCHEMA)
    return run


_SUMMARY = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
_SUMMARY_SCHEMA = pa.schema(list(zip(["part", "mass", "taken", "keys", "counts"], _SUMMARY)))


def _merge(least: int):
    """Merge the summaries of one hash partition and mark the keys that may be frequent."""
    def run(table: pa.Table) -> pa.Table:
        joined = [b"".join(v.as_buffer() for v in table.column(c)) for c in ("keys", "counts")]
        keys, counts = np.frombuffer(joined[0], np.uint32), np.frombuffer(joined[1], np.uint32).astype(np.int64)
        mass, before = (int(pc.sum(table.column(c)).as_py()) for c in ("mass", "taken"))
        keys, counts, taken = summarise(keys, counts, mass // least + 1)
        found = keys[counts + taken + before >= least].astype(_U)
        mark = _marks((_U(table.column("part")[0].as_py()) << _U(32)) | found)
        return pa.table({"block": (mark >> _U(15)).astype(np.int32), "bit": (mark & _U(32767)).astype(np.int32)})
    return run


def _marks(keys: np.ndarray) -> np.ndarray:
    return mix(keys + _U(3)) >> _U(64 - MARK_BITS)


def _bitmap(marks: DataFrame) -> np.ndarray:
    """Marks as a bitmap of 2**MARK_BITS bits (16 MB), whatever the size of the corpus."""
    def run(table: pa.Table) -> pa.Table:
        bits = np.zeros(32768, bool)
        bits[table.column("bit").to_numpy()] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(bits).tobytes()])})
    blocks = marks.distinct().groupBy("block").applyInArrow(run, "block int, bits binary")
    out = np.zeros((1 << (MARK_BITS - 15), 4096), np.uint8)
    for row in blocks.toLocalIterator():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _join_words(words: _Words, at: np.ndarray, size: int) -> pa.Array:
    """The texts of phrases, with one space between words."""
    # Words and the gaps between them are the items of one string array over the same bytes.
    items = np.column_stack([words.starts, words.ends]).ravel().astype(np.int32)
    texts = pa.StringArray.from_buffers(len(items) - 1, pa.py_buffer(items), pa.py_buffer(words.data)) if len(items) else pa.array([], pa.string())
    return pc.binary_join_element_wise(*[texts.take(pa.array(2 * (at + k))) for k in range(size)], " ")


def _second_pass(bitmap, partitions: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in text_slices(batches, target=3 << 20):
            words = _Words(batch)
            single = np.arange(len(words.starts)), mix(words.seed ^ words.hashes)
            for size, at, value in [(1, *single), *words.phrases(longest)]:
                if size > 1:
                    mark = _marks((((value >> _U(32)) % _U(partitions)) << _U(32)) | (value & _U(0xFFFFFFFF)))
                    marked = (bits[mark >> _U(3)] >> (7 - (mark & _U(7))).astype(np.uint8)) & 1 > 0
                    at, value = at[marked], value[marked]
                _, first, counts = np.unique(value, return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays([
                    words.langs.take(pa.array(words.lang[at])), pa.array(np.full(len(at), size, np.int32)), _join_words(words, at, size),
                    pa.array(counts.astype(np.int64))], names=["lang", "size", "phrase", "f"])
    return run


def _contained(size: str, words: str) -> str:
    """SQL for all shorter phrases of two words or more inside a phrase."""
    return (f"flatten(transform(sequence(2, {size} - 1), n -> transform(sequence(1, {size} - n + 1), "
            f"k -> array_join(slice({words}, k, n), ' '))))")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Exact counts ``f`` of all words and all phrases that occur ``least`` times: ``lang``, ``size``, ``phrase``.

    Some rarer phrases are counted as well.  A null ``lang`` is ``und``; a null text is empty.
    """
    spark = docs.sparkSession
    source = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # A text has at most one word for every two bytes, and each word starts one phrase of each size.
    size = source.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    mass = (longest - 1) * size // 2
    partitions = mass // PARTITION_MASS + 1
    summaries = source.mapInArrow(_first_pass(partitions, mass // least + 1, longest),
                                  "part int, mass long, taken long, keys binary, counts binary")
    bitmap = spark.sparkContext.broadcast(_bitmap(summaries.groupBy("part").applyInArrow(_merge(least), "block int, bit int")))
    counted = source.mapInArrow(_second_pass(bitmap, partitions, longest), "lang string, size int, phrase string, f long")
    return write_and_reload(counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")), "phrase-counts")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, percent: int = PERCENT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A phrase has 2 to ``longest``
    words with only blanks between them, A-Z lower-cased, and occurs ``a`` >= ``least`` times.  It is
    cut in two parts, which occur ``l`` and ``r`` times, where 2000000 * a / (l + r) is lowest; that
    is its score.  A phrase is left out if a longer one that contains it occurs at least ``percent`` %
    as often.  ``n`` counts the words of the language.  Texts without words add nothing.
    """
    counts = phrase_counts(docs, longest, least)
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = write_and_reload(counts.where(F.col("f") >= least), "frequent-phrases")
    phrases = frequent.where("size > 1")
    around = (phrases.where("size > 2").select("lang", F.col("f").alias("longer"), F.explode(F.expr(_contained("size", "split(phrase, ' ')"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = phrases.join(around, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {percent} * f")
    cuts = free.select("lang", "phrase", F.col("f").alias("a"), "size", F.expr("explode(sequence(1, size - 1)) AS k")).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS head", "substring_index(phrase, ' ', k - size) AS tail")
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .withColumn("score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each slice first, so that no task has to sort a whole language.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    top = scored.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= best)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(table_path(sf_dir, "documents")))
