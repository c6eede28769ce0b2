import random

import pyarrow as pa
import numpy as np

from tessera.llm.near_duplicates import near_duplicate_groups, sketch
from tessera.llm.words import shingles, word_hashes


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\v\f\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def corpus():
    """Texts made up for the test: copies, edited copies, short, empty and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "a b"), (6, "A b"), (7, "É é"), (8, "é É")]
    for base in range(6):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(40, 160))]
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), " ".join(rng.choice(vocabulary) for _ in range(20000)))]
    return rows


def test_matches_brute_force_with_and_without_split_groups(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, label string, grp int")
    for width, percent, block in ((3, 85, 4000), (3, 85, 15), (5, 80, 4000)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
               for r in near_duplicate_groups(docs, width, percent, block).collect()}
        assert got == brute_force(rows, width, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0


def test_sketch_fills_and_estimates_similarity():
    texts = [" ".join(map(str, range(0, 900))), " ".join(map(str, range(100, 1000))), "single"]
    values, offsets = shingles(*word_hashes(pa.array(texts)), 1)
    s = sketch(values, offsets, 600)
    assert (s != np.iinfo(np.uint64).max).all()
    assert abs((s[0] == s[1]).mean() - 0.8) < 0.07


def test_word_hashes_do_not_depend_on_position_or_neighbours():
    texts = ["Ab cd", "x" * 3_000_000 + " ab", None, "é CD\nab"]
    words, offsets = word_hashes(pa.array(texts))
    assert np.diff(offsets).tolist() == [2, 2, 0, 3]
    assert words[0] == words[3] == words[6] and words[1] == words[5] and len(set(words.tolist())) == 4
