"""Score texts with an interpolated trigram model whose n-grams lie in compact tries.

Every word, word pair and word triple of the training texts counts, at any corpus size.  Documents
are packed into batches of a bounded size.  A batch sends its distinct n-grams with their counts to
shards, each of which owns a range of n-gram hashes, and receives the corpus counts of just these
n-grams.  It builds a trie of them, so no task and no broadcast holds the model of the whole corpus.
Hashes of words have 62 bits.  Those of pairs and triples grow with the corpus, so that fewer than
one in 50,000 unseen ones is taken for a known one.

A level of a trie stores, for each context in order, its successor words as one rising sequence
(context number * vocabulary + word number) in Elias-Fano form: low bits packed plainly, high bits
as a bitmap.  A successor is searched only among the few entries that share its high bits.  Each
level is mixed with the shorter context, whose share is the chance that a context meets a new
successor.  It falls as a power of the context's count, and the power is set for each level so that
the corpus has as many n-grams seen once as expected.  Probabilities are rounded down to 16-bit codes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, text_slices, word_hashes
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

BATCH_BYTES = 4 << 20
BATCHES_PER_SHARD = 2
LEVELS = 3
WORD_BITS, SPARE_BITS = 62, 14
_U = np.uint64
START, END = 0x5354415254, 0x454E44
_STEPS = 1900  # codes per factor e: the smallest probability is about 1e-15


class EliasFano:
    """A rising sequence of non-negative integers, compressed, with vectorised search."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        top = int(values[-1]) + 1 if self.n else 1
        self.shift = min(56, max(0, int(math.log2(top / max(1, self.n)))))
        low = (values & ((1 << self.shift) - 1)).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(low, axis=1, count=self.shift, bitorder="little") if self.shift else low[:, :0]
        self.low = np.append(np.packbits(bits, axis=None, bitorder="little"), np.zeros(8, np.uint8))
        high = values >> self.shift
        bits = np.zeros(self.n + (top >> self.shift) + 2, bool)
        bits[high + np.arange(self.n)] = True
        self.high = np.packbits(bits, bitorder="little")
        self.buckets = (top >> self.shift) + 1

    @classmethod
    def load(cls, shift: int, low: bytes, high: bytes) -> EliasFano:
        """A sequence from its stored parts; it can be read, not searched."""
        new = cls.__new__(cls)
        new.shift, new.low, new.high = shift, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        new.n = int(np.unpackbits(new.high).sum())
        return new

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        return high << self.shift | self._low(np.arange(self.n))

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.shift
        window = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        return (window[bit >> 3] >> (bit & 7)) & ((1 << self.shift) - 1)

    def _bounds(self) -> np.ndarray:
        """First entry of each group with equal high bits, read off the zeros of the bitmap."""
        zeros = np.flatnonzero(np.unpackbits(self.high, bitorder="little") == 0)[:self.buckets]
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted value, or -1."""
        out = np.full(len(wanted), -1)
        if not self.n:
            return out
        if not hasattr(self, "_first"):
            self._first = self._bounds()
        high = wanted >> self.shift
        todo = np.flatnonzero((wanted >= 0) & (high < self.buckets))
        left, stop = self._first[high[todo]].copy(), self._first[high[todo] + 1]
        right = stop.copy()
        low = wanted[todo] & ((1 << self.shift) - 1)
        going = np.flatnonzero(left < right)
        while len(going):
            middle = (left[going] + right[going]) // 2
            smaller = self._low(middle) < low[going]
            left[going[smaller]] = middle[smaller] + 1
            right[going[~smaller]] = middle[~smaller]
            going = going[left[going] < right[going]]
        hit = left < stop
        hit[hit] = self._low(left[hit]) == low[hit]
        out[todo[hit]] = left[hit]
        return out


class Trie:
    """Probabilities of pairs and triples of numbered words, found by their contexts."""

    def __init__(self, words: int, pairs: np.ndarray, pair_shares: np.ndarray, triples: np.ndarray, triple_shares: np.ndarray):
        """``pairs``: columns of two numbers below ``words``, ``triples``: of three, each once; ``shares``: what each adds to its last word."""
        self.words = words
        key = self._successor(*pairs)
        order = np.argsort(key)
        self.pairs, self.pair_codes = EliasFano(key[order]), self._code(pair_shares[order])
        key = self._successor(self.pairs.find(self._successor(*triples[:2])), triples[2])
        order = np.argsort(key)
        self.triples, self.triple_codes = EliasFano(key[order]), self._code(triple_shares[order])

    @staticmethod
    def _code(shares: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(-np.log(shares) * _STEPS), 65535).astype(np.uint16)

    def _successor(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.where(context >= 0, context * self.words + word, -1)

    def shares(self, earlier: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the pair and the triple that end in each word add to its probability; 0 for unknown ones.  A missing ``earlier`` is -1."""
        pair = self.pairs.find(self._successor(before, word))
        triple = self.triples.find(self._successor(self.pairs.find(self._successor(earlier, before)), word))
        return tuple(np.where(at >= 0, np.exp(-np.append(codes, 0)[at] / _STEPS), 0.0)
                     for at, codes in ((pair, self.pair_codes), (triple, self.triple_codes)))


class _Batch:
    """Tokens of a batch of texts, and its distinct n-grams of each length in the order of their hashes."""

    def __init__(self, table: pa.Table, bits: int):
        words, offsets = word_hashes(table.column("text"))
        tokens, self.offsets = np.insert(words, offsets[1:], _U(END)), offsets + np.arange(len(offsets))
        self.train = np.repeat(~table.column("held_out").to_numpy(), np.diff(self.offsets))
        before, earlier = self.contexts(tokens, _U(START), _U(0))
        pair = mix(before + _U(1)) ^ tokens
        triple = mix(mix(earlier + _U(1)) ^ before) ^ tokens
        # The first word of a text has no triple; its entry only repeats the pair and is never read.
        self.grams = [np.unique((k >> _U(64 - b)).astype(np.int64), return_index=True, return_inverse=True)
                      for k, b in ((tokens, WORD_BITS), (pair, bits), (triple, bits))]

    def contexts(self, tokens: np.ndarray, start: int, nothing: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each token and the one before that; ``start``, then ``nothing``, ahead of a text."""
        before = np.append(tokens[:1], tokens[:-1])
        before[self.offsets[:-1]] = start
        earlier = np.append(before[:1], before[:-1])
        earlier[self.offsets[:-1]] = nothing
        return before, earlier

    def counts(self, replies: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Corpus counts of the n-grams that end in each token, and of the contexts of its pair and triple."""
        replies = replies.sort_by([("level", "ascending"), ("shard", "ascending")])
        level, sent = replies.column("level").to_numpy(), replies.column("counts").to_pylist()
        found = [np.concatenate([_wide(sent[i]) for i in np.flatnonzero(level == k)])[self.grams[k][2]] for k in range(LEVELS)]
        first = self.offsets[:-1]
        contexts = [np.append(0, c[:-1]) for c in found[:2]]
        contexts[0][first] = found[0][self.offsets[1:] - 1]  # as many texts start as end
        contexts[1][first] = 0
        return found, contexts


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes each, after a byte that says how many."""
    kind = np.min_scalar_type(int(counts.max()))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _wide(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{counts[0]}", offset=1).astype(np.int64)


def _pack(batch_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts as compressed batches, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, target=batch_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["texts"])
    return run


def _unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all().combine_chunks()


_SENT = pa.schema([("batch", pa.int64()), ("level", pa.int32()), ("shard", pa.int64()), ("shift", pa.int32()),
                   ("low", pa.binary()), ("high", pa.binary()), ("counts", pa.binary())])


def _send(shards: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct n-grams of each batch with their training counts, one row per length and shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, packed in ((r["batch"], r["texts"]) for b in batches for r in b.to_pylist()):
            batch = _Batch(_unpack(packed), bits)
            for level, (keys, _, place) in enumerate(batch.grams):
                n = np.bincount(place, weights=batch.train, minlength=len(keys)).astype(np.int64)
                width = (1 << (bits if level else WORD_BITS)) // shards + 1
                owner, start = np.unique(keys // width, return_index=True)
                rows = []
                for shard, a, b in zip(owner.tolist(), start, np.append(start[1:], len(keys))):
                    part = EliasFano(keys[a:b] - shard * width)
                    rows.append((number, level, shard, part.shift, part.low.tobytes(), part.high.tobytes(), _narrow(n[a:b])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SENT.types)], schema=_SENT)
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Corpus counts of the n-grams of a shard, returned to each batch in the order in which it sent them.

    One row also says how many n-grams have a count of each binary length, and the sum of these counts.
    """
    counts = [_wide(c) for c in table.column("counts").to_pylist()]
    parts = zip(*(table.column(c).to_pylist() for c in ("shift", "low", "high")))
    keys, place = np.unique(np.concatenate([EliasFano.load(*p).values() for p in parts]), return_inverse=True)
    total = np.bincount(place, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)
    replies = np.split(total[place], np.cumsum([len(c) for c in counts])[:-1])
    length = np.frexp(total.astype(float))[1]
    sizes = [{"n": int(n), "sum": int(s)} for n, s in zip(np.bincount(length, minlength=64), np.bincount(length, weights=total, minlength=64))]
    return pa.table({"batch": table.column("batch"), "level": table.column("level"), "shard": table.column("shard"),
                     "counts": pa.array([_narrow(r) for r in replies], pa.binary()),
                     "sizes": pa.array([sizes] + [None] * (len(counts) - 1), pa.list_(pa.struct([("n", pa.int64()), ("sum", pa.int64())])))})


def falling_power(contexts: np.ndarray, sums: np.ndarray, once: int) -> float:
    """Power x for which contexts of count c, each expected to have c ** (1 - x) successors seen once, have ``once`` in all.

    ``contexts``: how many there are in each class of similar counts, ``sums``: the sum of their counts.
    """
    held = contexts > 0
    n, mean = contexts[held], sums[held] / contexts[held]
    low, high = 0.0, 1.0
    for _ in range(40):
        x = (low + high) / 2
        low, high = (x, high) if (n * mean ** (1 - x)).sum() > once else (low, x)
    return (low + high) / 2


def _score(bits: int, total: int, distinct: int, powers: list[float]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a batch; ``powers``: how fast the share of the shorter context falls, for pairs and triples."""
    base = math.log10(total + 0.5 * (distinct + 1))

    def run(packed: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _unpack(packed.column("texts")[0].as_py())
        batch = _Batch(texts, bits)
        found, contexts = batch.counts(replies)
        # A context seen once says little, but more than nothing.
        left = [np.where(c > 0, np.minimum(np.maximum(c, 1.0) ** -x, 0.99), 1.0) for c, x in zip(contexts, powers)]
        known, _, tokens = batch.grams[0]
        before, earlier = batch.contexts(tokens, len(known), -1)
        levels = [len(known) + 1]
        for k in (0, 1):
            one = batch.grams[k + 1][1]
            one = one[(found[k + 1][one] > 0) & (contexts[k][one] > 0)]
            levels += [np.stack([w[one] for w in (earlier, before, tokens)[1 - k:]]), (1 - left[k][one]) * found[k + 1][one] / contexts[k][one]]
        plain = np.log10(found[0] + 0.5) - base
        model = 10.0 ** plain
        for share, shorter in zip(Trie(*levels).shares(earlier, before, tokens), left):
            model = share + shorter * model
        add = lambda values: np.add.reduceat(values, batch.offsets[:-1])
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": np.diff(batch.offsets).astype(np.int64),
                         "n_known": add((found[0] > 0).astype(np.int64)), "train_tokens": np.full(len(texts), total, np.int64),
                         "base_score": add(plain), "score": add(np.log10(model))})
    return run


def score_texts(docs: DataFrame, held_out: Column, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Token counts and log10 probabilities of each document, learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (single words with 0.5 added to each count) and ``score`` (the trigram model).
    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and consists of its end mark.  A row
    whose ``held_out`` is null is trained on.  Equal texts have equal scores.  ``batch_bytes`` bounds
    the text of a task, but for a single longer one, and does not change the scores.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, bits = math.ceil((size + 1) / batch_bytes / BATCHES_PER_SHARD), min(WORD_BITS, size.bit_length() + SPARE_BITS)
    packed = write_and_reload(source.mapInArrow(_pack(batch_bytes), "texts binary")
                              .withColumn("batch", F.monotonically_increasing_id()), "text-batches")
    sent = packed.mapInArrow(_send(shards, bits), "batch long, level int, shard long, shift int, low binary, high binary, counts binary")
    replies = write_and_reload(sent.groupBy("level", "shard").applyInArrow(
        _add_up, "batch long, level int, shard long, counts binary, sizes array<struct<n: long, sum: long>>"), "ngram-counts")
    sizes = np.zeros((LEVELS, 64, 2), np.int64)
    for r in (replies.where("sizes is not null").select("level", F.posexplode("sizes")).groupBy("level", "pos")
              .agg(F.sum("col.n").alias("n"), F.sum("col.sum").alias("sum")).collect()):
        sizes[r.level, r.pos] = r.n, r.sum
    distinct, total = sizes[0, 1:].sum(axis=0).tolist()
    powers = [falling_power(*sizes[k, 1:].T, sizes[k + 1, 1, 0]) for k in (0, 1)]
    return packed.groupBy("batch").cogroup(replies.select("batch", "level", "shard", "counts").groupBy("batch")).applyInArrow(
        _score(bits, total, distinct, powers),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by checksum of the id, is held out of training."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
