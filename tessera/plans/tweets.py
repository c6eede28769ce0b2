"""Short-text study: ingest, cleaning and tokenizing, corpus statistics, features, annotator
agreement and text classifiers.

The cleaning chain is ``unescape → lower-case → strip noise → tokenize``; each step is a Column
expression, so the whole chain is one narrow stage.  Token arrays stay on the tweet row; only
corpus-level results (vocabularies, document frequencies) shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import agreement, sampling
from tessera.operators import text as textops
from tessera.operators.ranking import ordered_running
from tessera.sources import storage
from tessera.sources.tables import read_table

DEV_LINES = 200
HATE = "hate"
SENTIMENT = "sentiment"
SEED = 42


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def ingest(raw: DataFrame, dev_lines: int = DEV_LINES) -> DataFrame:
    """Number lines 1..n within each (task, split) file in line order; drop training development lines."""
    pos = ordered_running(raw, [F.col("line_no"), F.col("tweet_id")], ["task", "split"], position="position")
    kept = pos.where(~((F.col("split") == "train") & (F.col("position") <= dev_lines)))
    return kept.select("tweet_id", "task", "split", F.col("position").cast("long"), "text", "label")


def cleaned(raw: DataFrame) -> DataFrame:
    """Adds ``clean``: unescaped, lower-cased text with mentions, links and numeric words removed."""
    return raw.withColumn("clean", T.strip_noise(F.lower(T.unescape_text(F.col("text")))))


def tokenized(raw: DataFrame) -> DataFrame:
    """Adds ``clean`` and ``tokens``."""
    return cleaned(raw).withColumn("tokens", T.tokens(F.col("clean")))


def tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets with their 1-based line position per file; training development lines left out."""
    return ingest(tweets(spark, data_dir))


def unescape_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet text with HTML entities and literal backslash-u escapes decoded."""
    return tweets(spark, data_dir).select("tweet_id", T.unescape_text(F.col("text")).alias("text"))


def strip_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, unescaped text without mentions, links and numeric words."""
    return cleaned(tweets(spark, data_dir)).select("tweet_id", F.col("clean").alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each tweet and the number of characters no token covers."""
    return cleaned(tweets(spark, data_dir)).select(
        "tweet_id", T.tokens(F.col("clean")).alias("tokens"), T.unmatched_count(F.col("clean")).alias("n_unmatched"))


def emoji_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescaped text with emoji spaced out and replaced by their names."""
    return tweets(spark, data_dir).select("tweet_id", T.emoji_to_words(T.unescape_text(F.col("text"))).alias("text"))


def emoticons_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescaped text with whole-word emoticons replaced by names."""
    return tweets(spark, data_dir).select("tweet_id",
                                          T.emoticons_to_words(T.unescape_text(F.col("text"))).alias("text"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescaped text with contractions expanded word by word."""
    return tweets(spark, data_dir).select("tweet_id",
                                          T.expand_contractions(T.unescape_text(F.col("text"))).alias("text"))


def preprocess(raw: DataFrame, extended: bool = True, stop_words: list[str] | None = None) -> DataFrame:
    """The full cleaning chain; ``extended`` adds emoji, emoticon and contraction handling."""
    t = T.unescape_text(F.col("text"))
    if extended:
        t = T.expand_contractions(T.emoticons_to_words(T.emoji_to_words(t)))
    clean = T.strip_noise(F.lower(t))
    stops = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    toks = T.drop_words(T.tokens(clean), stops)
    return raw.withColumn("tokens", toks)


def preprocess_corpus(spark: SparkSession, data_dir: str, extended: bool = True) -> DataFrame:
    """Clean and tokenize every ingested tweet, write one space-joined token line per tweet
    (partitioned by task and split), and return the written lines."""
    docs = preprocess(ingest(tweets(spark, data_dir)), extended)
    lines = docs.select("tweet_id", "task", "split", "position", "tokens",
                        F.array_join("tokens", " ").alias("line"), "label")
    return storage.write_and_reload(lines, "token_lines", partition_by=["task", "split"]).select(
        "tweet_id", "task", "split", "position", "tokens", "line", "label")


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset Dice similarity of pattern tokens and white-space pieces of the cleaned text."""
    docs = tokenized(tweets(spark, data_dir)).withColumn("__b", T.words(F.col("clean")))
    shared = T.multiset_shared(F.col("tokens"), F.col("__b"))
    na, nb = F.size("tokens"), F.size("__b")
    return docs.select(
        "tweet_id",
        F.when(na + nb == 0, F.lit(1.0)).otherwise(2.0 * shared / (na + nb)).alias("similarity"),
        (na - shared).cast("int").alias("only_a"), (nb - shared).cast("int").alias("only_b"))


def vocabulary_zipf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies of the whole corpus with index, shares and log frequency and rank."""
    toks = tokenized(tweets(spark, data_dir)).select(F.explode("tokens").alias("token"))
    return textops.frequency_table(toks, "token")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, distinct tokens and type-token ratio per (task, split)."""
    return textops.vocabulary_stats(tokenized(tweets(spark, data_dir)), "tokens", ["task", "split"])


def task_ngrams(spark: SparkSession, data_dir: str, task: str = HATE, orders=(1, 2, 3)) -> DataFrame:
    docs = tokenized(tweets(spark, data_dir).where(F.col("task") == task))
    return textops.ngram_counts(docs, "tweet_id", "tokens", orders)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of 1- to 3-grams per hate-task tweet."""
    return task_ngrams(spark, data_dir).select("tweet_id", "ngram", F.col("n").cast("int"),
                                               F.col("count").cast("long"))


def tfidf_weights(spark: SparkSession, data_dir: str, task: str = HATE) -> DataFrame:
    raw = tweets(spark, data_dir).where(F.col("task") == task)
    counts = task_ngrams(spark, data_dir, task, (1, 2))
    return textops.tfidf(counts, raw.where(F.col("split") == "train").select("tweet_id"), "tweet_id")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of 1- and 2-grams of hate tweets, fitted on the training split, L2-normalised."""
    return tfidf_weights(spark, data_dir).select("tweet_id", F.col("ngram").alias("term"), "weight")


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed hashed 1- and 2-gram counts of every tweet in 2^20 buckets, L2-normalised."""
    counts = textops.ngram_counts(tokenized(tweets(spark, data_dir)), "tweet_id", "tokens", (1, 2))
    return textops.hashed_features(counts, "tweet_id")


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label per task and split (null labels as their own group)."""
    counts = tweets(spark, data_dir).groupBy("task", "split", "label").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("task", "split").agg(F.sum("count").alias("__n"))
    return counts.join(totals, ["task", "split"]).select(
        "task", "split", "label", F.col("count").cast("long"), (F.col("count") / F.col("__n")).alias("share"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations").distinct()


def cohen_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's kappa of every annotator pair, and their mean."""
    return agreement.cohen_kappa(ratings(spark, data_dir), "tweet_id", "rater", "label")


def fleiss_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleiss' kappa over items that every annotator rated."""
    return agreement.fleiss_kappa(ratings(spark, data_dir), "tweet_id", "rater", "label")


def multi_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-rater kappa from mean pairwise observed and chance agreement."""
    return agreement.multi_kappa(ratings(spark, data_dir), "tweet_id", "rater", "label")


def rated_against_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = tweets(spark, data_dir).where(F.col("label").isNotNull()).select("tweet_id", F.col("label").alias("gold"))
    return ratings(spark, data_dir).join(gold, "tweet_id", "inner").select(
        "tweet_id", "rater", F.col("gold").alias("label"), F.col("label").alias("prediction"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each annotator against the gold label."""
    return agreement.binary_scores(rated_against_gold(spark, data_dir), ["rater"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled confusion counts of each annotator against the gold label, with row shares."""
    return agreement.confusion_counts(rated_against_gold(spark, data_dir), ["rater"], [0, 1])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the annotators' vote share for hate as a score of the gold label."""
    votes = ratings(spark, data_dir).groupBy("tweet_id").agg(F.avg(F.col("label").cast("double")).alias("score"))
    gold = tweets(spark, data_dir).where(F.col("label").isNotNull()).select("tweet_id", "label")
    return agreement.roc_auc(votes.join(gold, "tweet_id", "inner"), "score", "label")


def _nb_predictions(spark: SparkSession, data_dir: str, task: str, train_split: str, test_split: str,
                    positive: int | None) -> DataFrame:
    docs = ingest(tweets(spark, data_dir).where(F.col("task") == task))
    counts = textops.ngram_counts(tokenized(docs), "tweet_id", "tokens", (1,))
    train = docs.where(F.col("split") == train_split)
    test = docs.where(F.col("split") == test_split)
    log_probs, priors = textops.naive_bayes_fit(counts.join(train.select("tweet_id"), "tweet_id", "left_semi"),
                                                train, "tweet_id")
    pred = textops.naive_bayes_predict(log_probs, priors, counts.join(test.select("tweet_id"), "tweet_id", "left_semi"),
                                       test, "tweet_id", positive=positive)
    return test.select("tweet_id", "label").join(pred, "tweet_id", "inner")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on unigram counts, trained on hate training tweets, applied to test."""
    return _nb_predictions(spark, data_dir, HATE, "train", "test", 1).select(
        "tweet_id", "label", "prediction", "prob_1")


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and macro scores of naive Bayes sentiment predictions (fitted on 'val', tested on 'test')."""
    pred = _nb_predictions(spark, data_dir, SENTIMENT, "val", "test", None)
    return agreement.multiclass_scores(pred.where(F.col("label").isNotNull()), [0, 1, 2])


def hate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(tweets(spark, data_dir)).where((F.col("task") == HATE) & (F.col("split") == "train"))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hate training tweets with positions 1..n in a repeatable pseudo-random order."""
    rows = hate_training_rows(spark, data_dir).select("tweet_id", "label")
    return sampling.shuffle_positions(rows, "tweet_id", seed).select("tweet_id", "label",
                                                                     F.col("position").cast("long"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hate training tweets split 80/20 into train and test within each label."""
    rows = hate_training_rows(spark, data_dir).select("tweet_id", "label")
    return sampling.stratified_split(rows, "tweet_id", "label", 0.2, seed).select("tweet_id", "label", "part")


# Reference SQL (DuckDB, tables as views under their names) for the jobs SQL can state.

LABEL_SHARES_SQL = """
SELECT task, split, label, count(*)::BIGINT AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY task, split) AS share
FROM tweets GROUP BY task, split, label
"""

_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT tweet_id, rater, label FROM annotations),
j AS (SELECT a.rater AS rater_a, b.rater AS rater_b, a.label AS la, b.label AS lb
      FROM r a JOIN r b ON a.tweet_id = b.tweet_id AND a.rater < b.rater),
t AS (SELECT rater_a, rater_b, count(*) AS items, avg(CASE WHEN la = lb THEN 1.0 ELSE 0.0 END) AS agreement
      FROM j GROUP BY ALL),
ma AS (SELECT rater_a, rater_b, la AS l, count(*) AS c FROM j GROUP BY ALL),
mb AS (SELECT rater_a, rater_b, lb AS l, count(*) AS c FROM j GROUP BY ALL),
e AS (SELECT ma.rater_a, ma.rater_b, sum(ma.c * mb.c) AS mm FROM ma
      JOIN mb ON ma.rater_a = mb.rater_a AND ma.rater_b = mb.rater_b AND ma.l = mb.l GROUP BY ALL),
p AS (SELECT t.rater_a, t.rater_b, t.items::BIGINT AS items, t.agreement,
             coalesce(e.mm, 0) / (t.items * t.items)::DOUBLE AS expected
      FROM t LEFT JOIN e ON t.rater_a = e.rater_a AND t.rater_b = e.rater_b),
k AS (SELECT *, CASE WHEN expected <> 1 THEN (agreement - expected) / (1 - expected) END AS kr FROM p)
"""

COHEN_KAPPA_SQL = _PAIRS_SQL + """
SELECT rater_a, rater_b, items, agreement, expected, round(kr, 3) AS kappa,
       round(avg(kr) OVER (), 3) AS mean_kappa
FROM k
"""

MULTI_KAPPA_SQL = _PAIRS_SQL + """
SELECT count(*)::INTEGER AS pairs, avg(agreement) AS mean_agreement, avg(expected) AS mean_expected,
       CASE WHEN avg(expected) <> 1 THEN (avg(agreement) - avg(expected)) / (1 - avg(expected)) END AS kappa
FROM k
"""

FLEISS_KAPPA_SQL = """
WITH r AS (SELECT DISTINCT tweet_id, rater, label FROM annotations),
m AS (SELECT count(DISTINCT rater) AS m FROM r),
full_items AS (SELECT tweet_id FROM r GROUP BY tweet_id HAVING count(*) = (SELECT m FROM m)),
c AS (SELECT tweet_id, label, count(*) AS n FROM r WHERE tweet_id IN (SELECT tweet_id FROM full_items)
      GROUP BY ALL),
i AS (SELECT tweet_id, sum(n * n) AS sq FROM c GROUP BY tweet_id),
l AS (SELECT label, sum(n) AS nj FROM c GROUP BY label),
s AS (SELECT (SELECT count(*) FROM i) AS n_items, (SELECT sum(sq) FROM i) AS sq,
             (SELECT sum(nj * nj) FROM l) AS nj2, (SELECT m FROM m) AS m)
SELECT n_items::BIGINT AS items, m::INTEGER AS raters,
       round(((sq - n_items * m) / (n_items * m * (m - 1.0)) - nj2 / ((n_items * m) * (n_items * m * 1.0)))
             / (1 - nj2 / ((n_items * m) * (n_items * m * 1.0))), 4) AS kappa
FROM s
"""

_GOLD_SQL = """
WITH g AS (SELECT a.rater, t.label AS y, a.label AS p
           FROM (SELECT DISTINCT tweet_id, rater, label FROM annotations) a
           JOIN tweets t ON a.tweet_id = t.tweet_id WHERE t.label IS NOT NULL)
"""

BINARY_METRICS_SQL = _GOLD_SQL + """,
c AS (SELECT rater, count(*) AS n, count_if(y = 1 AND p = 1) AS tp, count_if(y <> 1 AND p = 1) AS fp,
             count_if(y = 1 AND p <> 1) AS fn, count_if(y <> 1 AND p <> 1) AS tn FROM g GROUP BY rater)
SELECT rater, n::BIGINT AS n, (tp + tn) / n::DOUBLE AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0 END AS f1,
       ((CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0 END)
        + (CASE WHEN 2 * tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn)::DOUBLE ELSE 0 END)) / 2 AS macro_f1
FROM c
"""

CONFUSION_MATRIX_SQL = _GOLD_SQL + """,
grid AS (SELECT r.rater, l.v AS label, p.v AS prediction FROM (SELECT DISTINCT rater FROM g) r,
         (VALUES (0), (1)) l(v), (VALUES (0), (1)) p(v)),
c AS (SELECT rater, y AS label, p AS prediction, count(*) AS n FROM g GROUP BY ALL),
f AS (SELECT grid.*, coalesce(c.n, 0)::BIGINT AS count FROM grid LEFT JOIN c USING (rater, label, prediction))
SELECT rater, label::INTEGER AS label, prediction::INTEGER AS prediction, count,
       CASE WHEN sum(count) OVER (PARTITION BY rater, label) > 0
            THEN count / sum(count) OVER (PARTITION BY rater, label)::DOUBLE ELSE 0 END AS share
FROM f
"""

ROC_AUC_SQL = """
WITH v AS (SELECT tweet_id, avg(label::DOUBLE) AS score
           FROM (SELECT DISTINCT tweet_id, rater, label FROM annotations) GROUP BY tweet_id),
s AS (SELECT v.score, t.label FROM v JOIN tweets t USING (tweet_id) WHERE t.label IS NOT NULL),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label <> 1)
SELECT (SELECT count(*) FROM pos)::BIGINT AS positives, (SELECT count(*) FROM neg)::BIGINT AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
         (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
          FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""
