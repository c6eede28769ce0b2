"""Find benchmark passages in documents, paraphrased ones too, by latent semantic retrieval.

Terms are hashed words, weighted by how few documents hold them.  The benchmark is dealt into small
groups of passages, and a randomised singular value decomposition of each group's TF-IDF rows gives
it a latent space of its own, so that the space keeps most of every passage however large the
benchmark is.  Every document is cut into overlapping windows, and a window whose projection comes
close to a benchmark passage is a candidate.  A candidate counts when the passage's words largely
return in order (longest common subsequence), or when about half do and the passage's last sentence,
its answer, returns whole.  Word-for-word copies are also looked up by their first words, so finding
them does not depend on how rare their words are.

Some groups at a time are broadcast to all tasks; documents are never shuffled.  Passages of fewer
than ``LEAST_WORDS`` words are too common to prove anything and match nothing.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_slices, word_hashes
from tessera.sources.tables import table_path

TERM_BITS = 15
RANK = 128
PIECE = 48
STEP = 16
LEAST_WORDS = 8
COSINE = 0.28
SAME_ORDER = 0.7
WITH_ANSWER = 0.5
GROUP_PASSAGES = 256
GROUP_BYTES = 64 << 10
GROUPS_AT_ONCE = 16
_TERMS = 1 << TERM_BITS
_U = np.uint64


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> _U(64 - TERM_BITS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """log(documents / documents with the term) of each hashed term, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(_TERMS, np.int64), 0
        for batch in text_slices(batches):
            words, offsets = word_hashes(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            total += np.bincount(np.unique(owner * _TERMS + _terms(words)) % _TERMS, minlength=_TERMS)
            rows += batch.num_rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(total[held], rows))], names=["term", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "term long, n long")
    rows = counted.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(_TERMS + 1)
    found[rows.term.to_numpy()] = rows.n.to_numpy()
    return np.log((found[-1] + 1) / (found[:-1] + 0.5)).clip(0).astype(np.float32)


def _pieces(n: int) -> list[tuple[int, int]]:
    """Cut n words into near-equal pieces of at most ``PIECE`` words."""
    parts = max(1, math.ceil(n / PIECE))
    return [(n * k // parts, n * (k + 1) // parts) for k in range(parts)]


def _passage_vectors(passages: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    out = np.zeros((len(passages), _TERMS), np.float32)
    for row, words in zip(out, passages):
        term = _terms(words)
        np.add.at(row, term, idf[term])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def latent_space(passages: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Columns x rank matrix of leading right singular vectors of the passages' TF-IDF rows."""
    start = np.random.default_rng(7).standard_normal((passages.shape[1], rank + 10), np.float32)
    basis, _ = np.linalg.qr(passages.T @ (passages @ start))
    small = passages @ basis
    values, turn = np.linalg.eigh(small.T @ small)
    return (basis @ turn[:, np.argsort(-values)[:rank]]).astype(np.float32)


def _heads(words: np.ndarray) -> np.ndarray:
    """Hash of the ``LEAST_WORDS`` words from each place on, as far as there are so many."""
    n = max(0, len(words) - LEAST_WORDS + 1)
    value = np.zeros(n, _U)
    for k in range(LEAST_WORDS):
        value = value * _U(0x9E3779B97F4A7C15) + words[k:k + n]
    return value


def common_order(passage: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for k, word in enumerate(passage):
        places[word] = places.get(word, 0) | (1 << k)
    full = (1 << len(passage)) - 1
    row = full
    for word in text:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(passage) - row.bit_count()


def _returns(passage: list[int], text: list[int], share: float) -> bool:
    """Whether a stretch of half as many words again as the passage holds this share of it in order."""
    least, n = share * len(passage), len(passage)
    return common_order(passage, text) >= least and any(
        common_order(passage, text[k:k + n * 3 // 2]) >= least for k in range(0, len(text), max(1, n // 4)))


def _holds(text: list[int], part: list[int]) -> bool:
    return any(text[k:k + len(part)] == part for k in range(len(text) - len(part) + 1))


class Texts:
    """Words of a string column, and the steps of ``STEP`` words from which windows start."""

    def __init__(self, column: pa.Array, idf: np.ndarray):
        self.words, self.offsets = word_hashes(column)
        n = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(n)), n)
        self.heads = _heads(self.words)
        self.terms = _terms(self.words)
        self.inside = (np.arange(len(self.words)) - self.offsets[:-1][self.owner]) % STEP
        self.first = np.flatnonzero(self.inside == 0)
        self.step = np.cumsum(self.inside == 0) - 1
        text = np.append(self.owner[self.first], [-1, -1, -1])
        # Whether the step k further on belongs to the same text, for windows of four steps.
        self.same = [text[:len(self.first)] == text[k:len(self.first) + k] for k in range(4)]
        weight = idf[self.terms]
        power = np.add.reduceat(weight * weight, self.first) if len(self.first) else np.zeros(0, np.float32)
        self.norms = np.sqrt(np.maximum(self.windows(power[:, None])[:, 0], 1e-9))

    def windows(self, steps: np.ndarray) -> np.ndarray:
        """Sum of the rows of each window's steps."""
        total = steps.copy()
        for k in (1, 2, 3):
            total[:-k] += np.where(self.same[k][:-k, None], steps[k:], 0)
        return total


class PassageIndex:
    """A group of benchmark passages with their latent space, ready to be looked up in texts."""

    def __init__(self, passages: list[tuple[str, np.ndarray, list[int]]], idf: np.ndarray):
        self.ids = [item for item, _, _ in passages]
        self.words = [words.tolist() for _, words, _ in passages]
        self.answers = [answer for _, _, answer in passages]
        full = _passage_vectors([words for _, words, _ in passages], idf)
        known = np.flatnonzero(full.any(axis=0))
        space = latent_space(full[:, known])
        vectors = full[:, known] @ space
        # Divided by the squared norm: once for unit length, once for the share that the space keeps.
        self.vectors = vectors / np.maximum(np.sum(vectors * vectors, axis=1, keepdims=True), 1e-9)
        # Weighted projections of the group's terms; all other terms share the last row, of zeros.
        self.place = np.full(_TERMS, len(known))
        self.place[known] = np.arange(len(known))
        self.table = np.append(space * idf[known, None], np.zeros((1, space.shape[1])), axis=0).astype(np.float32)
        self.starts: dict[int, list[int]] = {}
        self.seen = np.zeros(1 << 16, bool)
        for k, (_, words, _) in enumerate(passages):
            head = int(_heads(words[:LEAST_WORDS])[0])
            self.starts.setdefault(head, []).append(k)
            self.seen[head >> 48] = True

    def copies(self, texts: Texts) -> set[tuple[int, int]]:
        """Pairs (text, passage) where the text holds the passage word for word."""
        out = set()
        for at in np.flatnonzero(self.seen[texts.heads >> _U(48)]).tolist():
            for passage in self.starts.get(int(texts.heads[at]), ()):
                row, wanted = int(texts.owner[at]), self.words[passage]
                end = at + len(wanted)
                if (row, passage) not in out and end <= texts.offsets[row + 1] and texts.words[at:end].tolist() == wanted:
                    out.add((row, passage))
        return out

    def matches(self, texts: Texts) -> set[tuple[int, int]]:
        """Pairs (text, passage) where the text holds the passage, also paraphrased."""
        out = self.copies(texts)
        places = np.full((STEP, len(texts.first)), len(self.table) - 1)
        places[texts.inside, texts.step] = self.place[texts.terms]
        latent = self.table[places[0]]
        for line in places[1:]:
            latent += self.table[line]
        close = texts.windows(latent) @ self.vectors.T >= COSINE * texts.norms[:, None]
        for window, passage in zip(*np.nonzero(close)):
            first = int(texts.first[window])
            row = int(texts.owner[first])
            if (row, int(passage)) in out:
                continue
            a = max(first - STEP, int(texts.offsets[row]))
            part = texts.words[a:min(first + 5 * STEP, int(texts.offsets[row + 1]))].tolist()
            wanted, answer = self.words[passage], self.answers[passage]
            present = set(part)
            if sum(map(present.__contains__, wanted)) < WITH_ANSWER * len(wanted):
                continue
            answered = len(answer) >= 3 and _holds(part, answer)
            if _returns(wanted, part, WITH_ANSWER if answered else SAME_ORDER):
                out.add((row, int(passage)))
        return out


class PassageBlock:
    """Some groups of passages, looked up together."""

    def __init__(self, groups: list[PassageIndex], idf: np.ndarray):
        self.groups, self.idf = groups, idf

    def matches(self, column: pa.Array) -> list[tuple[int, str]]:
        """Pairs (row of the column, item) that the texts hold."""
        texts = Texts(column, self.idf)
        if not len(texts.words):
            return []
        return sorted({(row, group.ids[passage]) for group in self.groups for row, passage in group.matches(texts)})


def index_passages(ids: list[str], texts: list[str], idf: np.ndarray) -> list[PassageIndex]:
    """Indexes over the pieces of these items, of at most ``GROUP_PASSAGES`` pieces each."""
    answers = [t.rstrip(" .!?\n")[max(t.rstrip(" .!?\n").rfind(c) for c in ".!?\n") + 1:] for t in texts]
    words, offsets = word_hashes(pa.array(texts, pa.string()))
    ends, bounds = word_hashes(pa.array(answers, pa.string()))
    found = []
    for k, item in enumerate(ids):
        whole = words[offsets[k]:offsets[k + 1]]
        for a, b in _pieces(len(whole)):
            if b - a >= LEAST_WORDS:
                found.append((item, whole[a:b], ends[bounds[k]:bounds[k + 1] - 1].tolist() if b == len(whole) else []))
    groups = math.ceil(len(found) / GROUP_PASSAGES)
    return [PassageIndex(found[k::groups], idf) for k in range(groups)]


def passage_blocks(docs: DataFrame, items: DataFrame) -> Iterator[PassageBlock]:
    """Indexes over the benchmark's ``item_id`` and ``text``, ``GROUPS_AT_ONCE`` groups of items at a time."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0]
    if not size:
        return
    idf = rarity(docs)
    groups = math.ceil(size / GROUP_BYTES)

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        made = index_passages(table["item_id"].to_pylist(), table["text"].to_pylist(), idf)
        return pa.table({"built": pa.array([pickle.dumps(m) for m in made], pa.binary())})

    dealt = items.withColumn("group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    for k in range(0, groups, GROUPS_AT_ONCE):
        some = dealt.where(F.col("group").between(k, k + GROUPS_AT_ONCE - 1))
        made = some.groupBy("group").applyInArrow(build, "built binary").collect()
        if made:
            yield PassageBlock([pickle.loads(r.built) for r in made], idf)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct pairs ``doc_id``, ``item_id`` of a document and a benchmark item that it holds.

    Null and empty texts hold nothing; with an empty benchmark there are no pairs.
    """
    kind = items.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for block in passage_blocks(docs, items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, target=1 << 19):
                pairs = shared.value.matches(batch.column("text"))
                ids = batch.column("doc_id").take(pa.array([r for r, _ in pairs], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([item for _, item in pairs], pa.string())], names=["doc_id", "item_id"])

        found = found.unionByName(texts.mapInArrow(search, found.schema))
    return found.distinct().withColumn("item_id", F.col("item_id").cast(kind))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark item."""
    clean = docs
    for block in passage_blocks(docs, items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, target=1 << 19):
                mask = np.ones(batch.num_rows, bool)
                mask[[r for r, _ in shared.value.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(mask))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the ``benchmark`` table, with the item."""
    return find_leaks(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))
