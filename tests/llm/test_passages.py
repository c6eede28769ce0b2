import random
from hashlib import sha256

import numpy as np

from tessera.llm.passages import drop_copied_passages, representatives


def expected(rows, width):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, order(i)), order(i))
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < order(i):
                gone.update(range(k, k + width))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        yield i, len(w), len(gone), sha256(kept).hexdigest(), kept.decode()


def corpus(width):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice(["the", "of", "The", "é", "日本,", "x", "y-z", str(rng.randrange(300))]) + rng.choice([" ", " ", "\n", "  ", "\x0b"])
                             for _ in range(n))
    passages = [text(n) for n in (width - 1, width, width + 1, 2 * width, 5 * width)]
    rows = [(1, None), (2, ""), (3, "short"), (4, "x " * 400), (5, "x " * 90), (6, "a b " * 200), (7, "b a " * 60), (8, passages[4]), (9, passages[4]),
            (9, passages[4]), (9, text(30) + passages[3]), (None, passages[4]), (None, passages[4]), (None, None)]
    for k in range(10, 160):
        middle = rng.choice(passages).split(" ")
        if rng.random() < 0.5:
            middle.insert(rng.randrange(len(middle)), "#")
        rows.append((k, text(rng.randint(0, 40)) + " ".join(middle) + text(rng.randint(0, 40)) + rng.choice(["", *passages])))
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(spark):
    for width in (50, 12):
        rows = corpus(width)
        docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, cuts string")
        order = lambda r: tuple(map(str, r))
        assert sorted(map(tuple, drop_copied_passages(docs, width).collect()), key=order) == sorted(expected(rows, width), key=order)
    assert drop_copied_passages(docs.limit(0)).count() == 0


def test_symbol_depends_on_window_only():
    rng = np.random.default_rng(2)
    for kinds in (2, 5, 1000):
        passage = rng.integers(0, kinds, 70, dtype=np.uint64)
        seen = {}
        for _ in range(50):
            around = [rng.integers(0, kinds, rng.integers(0, 60), dtype=np.uint64) for _ in range(2)]
            words = np.concatenate([around[0], passage, around[1]])
            starts, symbols = representatives(words, np.array([0, len(words)]), 50)
            for k in range(21):
                seen.setdefault(k, set()).add(int(symbols[starts == len(around[0]) + k][0]))
        assert all(len(s) == 1 for s in seen.values())
