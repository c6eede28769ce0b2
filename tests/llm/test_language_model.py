import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.language_model import EliasFano, Trie, falling_power, score_texts


def test_elias_fano_finds_exactly_its_values():
    rng = np.random.default_rng(1)
    for top, n in ((50, 40), (10**9, 5000), (7, 1), (2000, 2000)):
        values = np.sort(rng.choice(top, n, replace=False)).astype(np.int64)
        wanted = np.concatenate([values, rng.integers(-3, top + 10, 500)])
        at = EliasFano(values).find(wanted)
        assert (at[:n] == np.arange(n)).all()
        assert ((at >= 0) == np.isin(wanted, values)).all()
    assert EliasFano(np.zeros(0, np.int64)).find(np.array([1])).tolist() == [-1]


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for top, n in ((2**62, 1), (2**62, 3000), (40, 3000), (5, 0)):
        values = np.sort(rng.integers(0, top, n))
        packed = EliasFano(values)
        assert (EliasFano.load(packed.shift, packed.low.tobytes(), packed.high.tobytes()).values() == values).all()


def test_trie_returns_the_shares_of_its_ngrams():
    pairs = np.array([(1, 2), (1, 3), (2, 3), (9, 1)]).T
    triples = np.array([(1, 2, 3), (9, 1, 2)]).T
    trie = Trie(10, pairs, np.array([0.5, 1e-9, 0.25, 1.0]), triples, np.array([0.125, 0.75]))
    asked = np.array([(-1, 1, 2), (7, 1, 3), (1, 2, 3), (9, 1, 2), (2, 2, 2), (0, 9, 8)]).T
    pair, triple = trie.shares(*asked)
    assert pair == pytest.approx([0.5, 1e-9, 0.25, 0.5, 0, 0], rel=1e-3)
    assert triple == pytest.approx([0, 0, 0.125, 0.75, 0, 0], rel=1e-3)


def test_base_scores_are_exact_and_the_model_predicts_better(spark):
    rng = random.Random(3)
    after = {k: [rng.randrange(60) for _ in range(3)] for k in range(60)}
    rows = [(0, None), (1, ""), (2, "Neverseen é"), (5, "W1 w1\tW1")]
    for k in range(6, 500):
        word, text = rng.randrange(60), []
        for _ in range(rng.randint(1, 80)):
            word = rng.choice(after[word])
            text.append(f"w{word}")
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, batch int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 2).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 2 for w in t)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, t in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 2, len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_scores_equal_a_plain_model_for_any_batch_size(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 12)))) for k in range(120)] + [(500, "a b c"), (501, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts, contexts = [Counter(), Counter(), Counter()], [None, Counter(), Counter()]

    def ngrams(text):
        words = ["<s>", *text.split(), "</s>"]
        for i in range(1, len(words)):
            yield [tuple(words[i - k:i + 1]) for k in range(3) if i >= k]

    trained = [g for i, t in rows if i % 5 != 2 for g in ngrams(t)]
    for grams in trained:
        for k, gram in enumerate(grams):
            counts[k][gram] += 1
            if k:
                contexts[k][gram[:-1]] += 1
    counts[2].update((None, *grams[0]) for t in (t for i, t in rows if i % 5 != 2) for grams in [next(ngrams(t))])
    powers = [0.0]
    for shorter, longer in zip(counts, counts[1:]):
        size = np.array([(c.bit_length(), c) for c in shorter.values()])
        n, sums = np.bincount(size[:, 0], minlength=64), np.bincount(size[:, 0], weights=size[:, 1], minlength=64)
        powers.append(falling_power(n, sums, sum(c == 1 for c in longer.values())))
    total = sum(counts[0].values())

    def score(text):
        out = 0
        for grams in ngrams(text):
            p = (counts[0][grams[0]] + 0.5) / (total + 0.5 * (len(counts[0]) + 1))
            for k, gram in list(enumerate(grams))[1:]:
                if n := contexts[k][gram[:-1]]:
                    new = min(n ** -powers[k], 0.99)
                    p = new * p + (1 - new) * counts[k][gram] / n
            out += math.log10(p)
        return out

    for size in (1 << 20, 100):
        got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 == 2, size).collect()}
        assert got == pytest.approx({i: score(t) for i, t in rows}, rel=1e-3)
        assert got[500] == got[501]


def test_falling_power_meets_the_number_seen_once():
    contexts, sums = np.array([100, 10, 1]), np.array([100, 60, 900])
    x = falling_power(contexts, sums, 180)
    assert (contexts * (sums / contexts) ** (1 - x)).sum() == pytest.approx(180)
    assert falling_power(contexts, sums, 0) == pytest.approx(1)
