"""Identify the language of texts by fusing several kinds of evidence with Bayes' rule.

A word model, fitted on a bounded sample of texts with known language, gives the likelihood of the
text.  Where a web page of the text is known, the language that its markup declares and the country
suffix of its address count too.  The prior comes from the page's host: grouped counts of what the
texts alone suggest, smoothed towards the counts of the wider site, and these towards those of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_slices, word_hashes
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

SAMPLE = 10_000
BITS = 16
MOST_WORDS = 60
SMOOTHING = 5.0
DECLARED_RIGHT = 0.95
SUFFIX_RIGHT = 0.7

# Main language of some country suffixes.
SUFFIX_LANGUAGE = {"at": "de", "br": "pt", "de": "de", "es": "es", "fr": "fr", "it": "it", "mx": "es", "nl": "nl", "pl": "pl", "pt": "pt", "uk": "en", "us": "en"}


def train_words(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of hashed words in each.

    Uses at most ``sample`` rows of ``doc_id``, ``text`` and ``lang`` with a known language, chosen by a hash.
    """
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = word_hashes(batch.column("text"))
            langs, code = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            key = np.repeat(code, np.diff(offsets)) << BITS | (words >> np.uint64(64 - BITS)).astype(np.int64)
            key, n = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs[key >> BITS], pa.string()), pa.array(key & ((1 << BITS) - 1)), pa.array(n)],
                                             names=["lang", "word", "n"])

    table = rows.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), 1 << BITS), 0.1)
    counts[np.searchsorted(langs, table["lang"].to_numpy(str)) if langs else [], table["word"].to_numpy(np.int64)] += table["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_likelihoods(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """``doc_id`` and ``likelihoods``: the log-likelihood of the text in each of ``langs``, in their order.

    Words of one text depend on each other, so a text counts as ``MOST_WORDS`` words at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = word_hashes(batch.column("text"))
            n = np.diff(offsets)
            total = np.cumsum(np.pad(model[:, (words >> np.uint64(64 - BITS)).astype(np.int64)], ((0, 0), (1, 0))), axis=1, dtype=np.float64)
            mean = (total[:, offsets[1:]] - total[:, offsets[:-1]]) / np.maximum(n, 1) * np.minimum(n, MOST_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(mean.T.tolist(), pa.list_(pa.float64()))], names=["doc_id", "likelihoods"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, likelihoods array<double>")


def _agrees(said: Column, lang: Column, right: float, others: int) -> Column:
    """log P(said | lang); silent evidence counts nothing."""
    return F.when(said.isNull(), 0.0).when(said == lang, float(np.log(right))).otherwise(float(np.log((1 - right) / max(1, others))))


def _smoothed(counts: Column, wider: Column) -> Column:
    """Shares of ``counts``, drawn towards the shares of a wider group as if ``SMOOTHING`` more rows followed these."""
    size = F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)
    return F.zip_with(counts, wider, lambda n, share: (n + SMOOTHING * share) / (size + SMOOTHING))


def identify_languages(docs: DataFrame, evidence: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """``doc_id``, ``language`` and ``probability`` of each row of ``docs``.

    ``evidence`` has any number of rows per ``doc_id`` with ``declared`` (language code) and ``host``;
    both may be null.  Every different host and declared language of a document counts once.  A text
    without words is judged by its evidence and the prior alone, and adds nothing to the priors.  Ties
    go to the first language by name.  Without known languages the result is ``und`` with probability 0.
    """
    if not langs:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("language"), F.lit(0.0).alias("probability"))
    each = range(len(langs))
    rows = write_and_reload(text_likelihoods(docs, langs, model), "language_likelihoods")
    hosts = write_and_reload(evidence.where("host <> ''").select("doc_id", "host").distinct(), "language_hosts")

    # Texts without words are equally likely in all languages.
    best = F.array_max("likelihoods")
    first = rows.select("doc_id", F.when(best < 0, F.array_position("likelihoods", best)).alias("first"))
    votes = [F.count_if(F.col("first") == k + 1) for k in each]
    by_host = (hosts.join(first, "doc_id").groupBy(F.substring_index("host", ".", -2).alias("site"), "host")
               .agg(F.array(*votes).alias("in_host")))
    by_site = by_host.groupBy("site").agg(F.array(*[F.sum(F.col("in_host")[k]) for k in each]).alias("in_site"))
    found = list(first.agg(*votes).first())
    shares = [(n + 1) / (sum(found) + len(langs)) for n in found]
    overall = F.array(*[F.lit(x) for x in shares])
    prior = by_host.join(by_site, "site").select("host", _smoothed(F.col("in_host"), _smoothed(F.col("in_site"), overall)).alias("prior"))

    table = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair])
    spoken = table[F.substring_index("host", ".", -1)]
    others = len(langs) - 1
    # The priors of a document's hosts all contain its own vote, so they are averaged, not added up.
    by_hosts = hosts.join(prior, "host").groupBy("doc_id").agg(F.array(*[
        F.avg(F.log(F.col("prior")[k] / shares[k])) + F.sum(_agrees(spoken, F.lit(lang), SUFFIX_RIGHT, others)) for k, lang in enumerate(langs)
    ]).alias("by_hosts"))
    by_pages = evidence.where("declared IS NOT NULL").select("doc_id", "declared").distinct().groupBy("doc_id").agg(F.array(*[
        F.sum(_agrees(F.col("declared"), F.lit(lang), DECLARED_RIGHT, others)) for lang in langs]).alias("by_pages"))
    belief = F.array(*[F.col("likelihoods")[k] + float(np.log(shares[k])) + F.coalesce(F.col("by_hosts")[k], F.lit(0.0))
                       + F.coalesce(F.col("by_pages")[k], F.lit(0.0)) for k in each])
    fused = (rows.join(by_hosts, "doc_id", "left").join(by_pages, "doc_id", "left").select("doc_id", belief.alias("belief"))
             .withColumn("top", F.array_max("belief")))
    weight = F.aggregate("belief", F.lit(0.0), lambda total, b: total + F.exp(b - F.col("top")))
    language = F.element_at(F.array(*[F.lit(x) for x in langs]), F.array_position("belief", F.col("top")).cast("int"))
    return fused.select("doc_id", language.alias("language"), (1 / weight).alias("probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Declared language and host of each page, for the document whose number ends its address."""
    number = F.regexp_extract("url", r"^[^?#]*/([0-9]{1,18})(?:\.html?)?/?(?:[?#].*)?$", 1)
    said = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1))
    return pages.select(number.try_cast("long").alias("doc_id"), F.nullif(said, F.lit("")).alias("declared"),
                        F.lower(F.regexp_extract("url", r"://([^/?#:]+)", 1)).alias("host")).where("doc_id IS NOT NULL")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, with the evidence of its web page where there is one."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return identify_languages(docs, page_evidence(spark.read.parquet(table_path(sf_dir, "pages"))), *train_words(docs))
