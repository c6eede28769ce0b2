import html
import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.plans import tweets as W
from tests.oracle import assert_matches

ORACLE = {
    "label_shares": W.LABEL_SHARES_SQL,
    "cohen_kappa": W.COHEN_KAPPA_SQL,
    "fleiss_kappa": W.FLEISS_KAPPA_SQL,
    "multi_kappa": W.MULTI_KAPPA_SQL,
    "binary_metrics": W.BINARY_METRICS_SQL,
    "confusion_matrix": W.CONFUSION_MATRIX_SQL,
    "roc_auc": W.ROC_AUC_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, sf001, name):
    assert_matches(getattr(W, name)(spark, sf001), sf001, ORACLE[name])


@pytest.mark.parametrize("name", ["cohen_kappa", "fleiss_kappa", "binary_metrics", "label_shares"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(W, name)(spark, odd), odd, ORACLE[name])


# Plain-Python statements of the cleaning rules, applied to every tweet.

def py_unescape(s):
    named = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'"}

    def ent(m):
        body = m.group(1)
        if body in named:
            return named[body]
        code = int(body[2:], 16) if body[1] in "xX" else int(body[1:])
        ok = 1 <= code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF
        return chr(code) if ok else "�"

    s = re.sub(r"&(amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);", ent, s)
    return re.sub(r"(?:\\u[0-9a-fA-F]{4})+",
                  lambda m: bytes.fromhex(m.group(0).replace("\\u", "")).decode("utf-16-be", "replace"), s)


def py_strip(s):
    kept = [w for w in s.split() if not re.match(r"@|https?://|www\.", w) and not re.search(r"\d", w)]
    return " ".join(kept)


PY_TOKEN = re.compile(r"[A-Za-z]+'[A-Za-z]+|[A-Za-z]+[-/&.][A-Za-z]+|w/|[A-Za-z@#_$']+|[!?,]|\.+|…")


def py_tokenize(s):
    toks, unmatched, i = [], 0, 0
    while i < len(s):
        m = PY_TOKEN.match(s, i)
        if m:
            toks.append(m.group(0))
            i = m.end()
            continue
        if not (s[i].isspace() or s[i] in '()"'):
            unmatched += 1
        i += 1
    return toks, unmatched


@pytest.fixture(scope="module")
def corpus(sf001):
    df = pd.read_parquet(f"{sf001}/tweets.parquet")
    df["u"] = df["text"].map(py_unescape)
    df["clean"] = df["u"].str.lower().map(py_strip)
    tk = df["clean"].map(py_tokenize)
    df["tokens"] = tk.map(lambda t: t[0])
    df["n_unmatched"] = tk.map(lambda t: t[1])
    return df.set_index("tweet_id")


def test_unescape_strip_tokenize_match_plain_python(spark, sf001, corpus):
    got = W.tokenize(spark, sf001).join(W.strip_noise(spark, sf001), "tweet_id").join(
        W.unescape_text(spark, sf001).withColumnRenamed("text", "u"), "tweet_id").toPandas().set_index("tweet_id")
    assert len(got) == len(corpus)
    got = got.loc[corpus.index]
    assert (got["u"] == corpus["u"]).all()
    assert (got["text"] == corpus["clean"]).all()
    assert (got["tokens"].map(list) == corpus["tokens"]).all()
    assert (got["n_unmatched"] == corpus["n_unmatched"]).all()


def test_tokenizer_agreement_matches_counter_dice(spark, sf001, corpus):
    got = W.tokenizer_agreement(spark, sf001).toPandas().set_index("tweet_id").loc[corpus.index]
    for tid, row in corpus.iterrows():
        a, b = Counter(row["tokens"]), Counter(row["clean"].split())
        shared = sum((a & b).values())
        na, nb = sum(a.values()), sum(b.values())
        sim = 1.0 if na + nb == 0 else 2 * shared / (na + nb)
        g = got.loc[tid]
        assert math.isclose(g["similarity"], sim) and g["only_a"] == na - shared and g["only_b"] == nb - shared


def test_ngram_counts_and_tfidf_match_plain_python(spark, sf001, corpus):
    hate = corpus[corpus["task"] == "hate"]

    def grams(toks, orders):
        return Counter(" ".join(toks[i:i + n]) for n in orders for i in range(len(toks) - n + 1))

    want = {(tid, g): c for tid, toks in hate["tokens"].items() for g, c in grams(toks, (1, 2, 3)).items()}
    got = {(r.tweet_id, r.ngram): r["count"] for r in W.ngram_counts(spark, sf001).collect()}
    assert got == want
    train = hate[hate["split"] == "train"]
    m = len(train)
    df = Counter(g for toks in train["tokens"] for g in grams(toks, (1, 2)))
    idf = {g: math.log((1 + m) / (1 + d)) + 1 for g, d in df.items()}
    tf = {}
    for tid, toks in hate["tokens"].items():
        raw = {g: c * idf[g] for g, c in grams(toks, (1, 2)).items() if g in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        tf[tid] = {g: v / norm for g, v in raw.items()}
    rows = W.tfidf(spark, sf001).collect()
    assert len(rows) == sum(len(v) for v in tf.values())
    for r in rows:
        assert math.isclose(r.weight, tf[r.tweet_id][r.term], rel_tol=1e-9)


def test_vocabulary_zipf_and_corpus_stats(spark, sf001, corpus):
    freq = Counter(t for toks in corpus["tokens"] for t in toks)
    order = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    rows = {r.token: r for r in W.vocabulary_zipf(spark, sf001).collect()}
    total = sum(freq.values())
    cum = 0
    for i, (tok, f) in enumerate(order, start=1):
        r = rows[tok]
        cum += f
        assert r.frequency == f and r["index"] == i
        assert math.isclose(r.cumulative_share, cum / total)
        ties = [j for j, (_, g) in enumerate(order, start=1) if g == f]
        assert math.isclose(r.ln_rank, math.log(sum(ties) / len(ties)))
    stats = {(r.task, r.split): r for r in W.corpus_stats(spark, sf001).collect()}
    for (task, split), grp in corpus.groupby(["task", "split"]):
        toks = [t for ts in grp["tokens"] for t in ts]
        assert stats[(task, split)].tokens == len(toks) and stats[(task, split)].types == len(set(toks))


def test_hand_worked_text_cases(spark):
    # Made-up tweets for the test, with entities, escapes, emoji, no-break spaces and noise words.
    rows = [(1, "I&amp;you &lt;3 &#128512;&#x41; \\u2019ok\\ud83d\\ude00"),
            (2, "@User Hi there www.x.io 3rd b4 12% http://a.b/c fine"),
            (3, ""),
            (4, "a.b w/ (x) \"y\" ... it's… don't-stop ~~"),
            (5, "😀😡 done :) :-) :( I'm")]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r.id: r for r in df.select(
        "id", T.unescape_text(F.col("text")).alias("u"),
        T.strip_noise(F.lower(T.unescape_text(F.col("text")))).alias("s")).select(
        "id", "u", "s", T.tokens(F.col("s")).alias("t"), T.unmatched_count(F.col("s")).alias("n")).collect()}
    assert out[1].u == "I&you <3 \U0001F600A ’ok\U0001F600"
    assert out[2].s == "hi there fine"
    assert out[3].s == "" and out[3].t == [] and out[3].n == 0
    assert out[4].t == py_tokenize(out[4].s)[0] and out[4].n == py_tokenize(out[4].s)[1]
    conv = df.select("id", T.emoticons_to_words(T.emoji_to_words(F.col("text"))).alias("e"),
                     T.expand_contractions(F.col("text")).alias("c")).where("id = 5").first()
    assert conv.e == "grinning_face pouting_face done smiley_face smiley_face sad_face I'm"
    assert conv.c.endswith("i am")
    assert html.unescape("&amp;") == "&"


def test_naive_bayes_matches_plain_python(spark, sf001):
    got = {r.tweet_id: r for r in W.naive_bayes(spark, sf001).collect()}
    docs = W.tokenized(W.ingest(W.tweets(spark, sf001)).where("task = 'hate'")).select(
        "tweet_id", "split", "label", "tokens").toPandas()
    train, test = docs[docs.split == "train"], docs[docs.split == "test"]
    vocab = {t for ts in train.tokens for t in ts}
    counts = {c: Counter(t for ts in train[train.label == c].tokens for t in ts) for c in (0, 1)}
    tok = {c: sum(counts[c].values()) for c in (0, 1)}
    prior = {c: math.log((train.label == c).mean()) for c in (0, 1)}
    assert len(got) == len(test)
    for _, r in test.iterrows():
        s = {c: prior[c] + sum(math.log((counts[c][t] + 1) / (tok[c] + len(vocab))) for t in r.tokens if t in vocab)
             for c in (0, 1)}
        g = got[r.tweet_id]
        assert g.prediction == (1 if s[1] > s[0] else 0)
        assert math.isclose(g.prob_1, 1 / (1 + math.exp(s[0] - s[1])), rel_tol=1e-9)


def test_split_and_shuffle_properties(spark, sf001):
    split = W.stratified_split(spark, sf001).toPandas()
    for label, grp in split.groupby("label"):
        assert (grp.part == "test").sum() == math.floor(0.2 * len(grp) + 0.5)
    again = W.stratified_split(spark.newSession(), sf001).toPandas()
    assert split.sort_values("tweet_id").part.tolist() == again.sort_values("tweet_id").part.tolist()
    sh = W.shuffle_rows(spark, sf001).toPandas()
    assert sorted(sh.position) == list(range(1, len(sh) + 1))


def test_tweet_ingest_positions(spark, sf001):
    got = W.tweet_ingest(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/tweets.parquet").sort_values(["task", "split", "line_no", "tweet_id"])
    raw["position"] = raw.groupby(["task", "split"]).cumcount() + 1
    want = raw[~((raw.split == "train") & (raw.position <= 200))]
    m = got.merge(want, on="tweet_id", suffixes=("", "_w"))
    assert len(got) == len(want) == len(m)
    assert (m.position == m.position_w).all()
