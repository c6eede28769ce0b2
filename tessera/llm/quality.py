"""Text quality as an ordered grade: cumulative-link regression on hashed text features.

One weight vector gives each text a score s; ordered thresholds t1 < t2 < ... turn it into
P(grade >= k) = 1 / (1 + exp(t_k - s)).  The features are the distinct hashed words of the text and
their beginnings (inflected and compound words share them), the share of words of each shape
(capitals, digits, symbols) and the share of distinct words.

The model is fitted on a sample of rated texts that holds at most ``SAMPLE`` rows, in one task,
because its size is bounded.  All texts are scored where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import hash_spans, mix, text_slices, word_spans
from tessera.sources.tables import table_path

SAMPLE = 15_000
BITS = 18
STEPS = 100
PENALTY = 2e-4
KEEP_AT = 0.5
WORD_VALUE = 0.5
LEAST_SHARE = 0.002
_SHAPES = 64
_SPREAD = 12
_STEM = 4
WIDTH = (1 << BITS) + _SHAPES + _SPREAD


@dataclass(frozen=True)
class GradeModel:
    """Weights of the hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values and each text's offsets into both."""
    data, starts, ends, offsets = word_spans(column)
    texts, n = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(texts), n)
    words, _ = hash_spans(data, starts, ends, offsets)
    stems, _ = hash_spans(data, starts, np.minimum(ends, starts + _STEM), offsets)
    feature = (np.concatenate([words, mix(stems)]) >> np.uint64(64 - BITS)).astype(np.int64)
    distinct = np.unique(np.tile(owner, 2) * (1 << BITS) + feature)
    kinds = np.full(256, 1, np.int8)
    kinds[33:128], kinds[48:58], kinds[65:91], kinds[97:123] = 3, 2, 0, 1
    kind = kinds[data]

    def count(k: int) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind == k)])
        return total[ends] - total[starts]

    shape = (np.minimum(count(0), 3) * 16 + np.minimum(count(1), 1) * 8 + np.minimum(count(2), 1) * 4
             + np.minimum(count(3), 3))
    shapes, often = np.unique(owner * _SHAPES + shape, return_counts=True)
    used = np.bincount(np.unique(owner * (1 << BITS) + feature[:len(words)]) >> BITS, minlength=texts)
    full = np.flatnonzero(n)
    spread = np.minimum(10 * used[full] // n[full], 10) + np.where(n[full] < 20, 1, 0)
    row = np.concatenate([distinct >> BITS, shapes // _SHAPES, full])
    number = np.concatenate([distinct & ((1 << BITS) - 1), (1 << BITS) + shapes % _SHAPES, (1 << BITS) + _SHAPES + spread])
    value = np.concatenate([np.full(len(distinct), WORD_VALUE), 4.0 * often / n[shapes // _SHAPES], np.ones(len(full))])
    order = np.argsort(row, kind="stable")
    return number[order], value[order], np.searchsorted(row[order], np.arange(texts + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def fit_grades(number: np.ndarray, value: np.ndarray, offsets: np.ndarray, grade: np.ndarray, grades: int) -> GradeModel:
    """Full-batch fit by Adam; the thresholds stay ordered because their gaps are exponentials.

    Features of fewer than ``LEAST_SHARE`` of the texts, or of fewer than three, get no weight:
    they would only memorise single texts.
    """
    rows = len(grade)
    common = np.bincount(number, minlength=WIDTH)[number] >= max(3, LEAST_SHARE * rows)
    offsets = np.concatenate([[0], np.cumsum(common)])[offsets]
    number, value = number[common], value[common]
    params = np.zeros(WIDTH + grades - 1)
    params[WIDTH] = -1.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    at = np.arange(rows)
    for step in range(1, STEPS + 1 if rows else 1):
        gaps = np.exp(params[WIDTH + 1:])
        cuts = np.concatenate([[-np.inf], params[WIDTH] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = _sums(params[number] * value, offsets)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts[None, :], -40, 40)))
        below[:, 0], below[:, -1] = 0, 1
        low, high = below[at, grade], below[at, grade + 1]
        chance = np.maximum(high - low, 1e-12)
        by_cut = np.zeros((rows, grades + 1))
        by_cut[at, grade + 1] += high * (1 - high) / chance
        by_cut[at, grade] -= low * (1 - low) / chance
        cut_slope = by_cut[:, 1:-1].sum(axis=0) / rows
        slope = np.zeros_like(params)
        slope[:WIDTH] = np.bincount(number, weights=value * (1 - low - high)[owner], minlength=WIDTH) / rows
        slope[WIDTH] = -cut_slope.sum()
        slope[WIDTH + 1:] = -np.cumsum(cut_slope[::-1])[::-1][1:] * gaps
        slope[:WIDTH] += PENALTY * params[:WIDTH]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        params -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    gaps = np.exp(params[WIDTH + 1:]) if rows else np.zeros(grades - 2)
    start = params[WIDTH] if rows else 0.0
    return GradeModel(params[:WIDTH].astype(np.float32), start + np.concatenate([[0.0], np.cumsum(gaps)]))


def train(docs: DataFrame, grades: DataFrame, levels: int = 3, sample: int = SAMPLE) -> GradeModel:
    """Fit on the texts of ``docs`` that ``grades`` (``doc_id``, ``grade`` from 0 to levels - 1) rates.

    At most ``sample`` rated documents are used, chosen by a hash of their id.  Rows without a grade
    are ignored; with none left the model gives every text the same middling chance.
    """
    rated = (grades.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rated), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            number, value, offsets = text_features(batch.column("text"))
            bounds = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("grade"),
                pa.ListArray.from_arrays(bounds, pa.array(number.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(value.astype(np.float32)))], names=["doc_id", "grade", "number", "value"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("grade", "ascending")]).combine_chunks()
        number = table.column("number").combine_chunks()
        model = fit_grades(number.flatten().to_numpy(), table.column("value").combine_chunks().flatten().to_numpy(),
                           np.concatenate([[0], np.cumsum(number.value_lengths().to_numpy())]),
                           table.column("grade").to_numpy(), levels)
        return pa.table({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tolist()]})

    row = (texts.mapInArrow(features, "doc_id long, grade int, number array<int>, value array<float>")
           .groupBy(F.lit("all").alias("part")).applyInArrow(fit, "weights binary, thresholds array<double>").first())
    if row is None:
        return GradeModel(np.zeros(WIDTH, np.float32), np.zeros(levels - 1))
    return GradeModel(np.frombuffer(row.weights, np.float32), np.array(row.thresholds))


def tail_chances(model: GradeModel, column: pa.Array) -> np.ndarray:
    """P(grade >= k) for k = 1, 2, ... of each text, one row per text."""
    number, value, offsets = text_features(column)
    score = _sums(model.weights[number] * value, offsets)
    return 1 / (1 + np.exp(np.clip(model.thresholds[None, :] - score[:, None], -500, 500)))


def score_grades(docs: DataFrame, model: GradeModel, keep_at: float = KEEP_AT) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_chance`` and ``kept`` for each row of ``docs``.

    ``top_chance`` is the probability of the best grade; a text is kept when it reaches ``keep_at``.
    Null and empty texts have no features, so the thresholds alone decide about them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tails = tail_chances(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]),
                                              pa.array(tails[:, -1] >= keep_at)],
                                             names=["doc_id", "expected_grade", "top_chance", "kept"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, expected_grade double, top_chance double, kept boolean")


def keep_good(docs: DataFrame, model: GradeModel, keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text reaches the best grade likely enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(tail_chances(model, batch.column("text"))[:, -1] >= keep_at))

    return docs.mapInArrow(run, docs.schema)


def rating(quality: Column, toxic: Column) -> Column:
    """Grade 0 for low quality, 1 for good but toxic text, 2 for good text; null if unknown."""
    return F.when(quality == 0, 0).when((quality == 1) & (toxic == 1), 1).when((quality == 1) & (toxic == 0), 2)


def train_on_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> GradeModel:
    """Model from the ``labels`` table beside the documents."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return train(docs, labels.select("doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade")))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade and selection of every document, learned from the rated ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return score_grades(docs, train_on_labels(spark, docs, sf_dir))
