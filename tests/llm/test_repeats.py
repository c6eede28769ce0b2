import random
from collections import Counter
from hashlib import sha256

from tessera.llm.repeats import remove_repeats


def expected(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for i, t in texts.items():
        gone = [False] * (len(t) + 1)
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield i, (len(t), len(t) - len(kept), spans, sha256(kept).hexdigest(), kept)


def test_matches_brute_force(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("ab é日\n") for _ in range(n))
    passages = [text(n) for n in (60, 70, 90, 200, 400)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "x" * 3000), (4, "ab" * 100), (5, "ba" * 40), (6, passages[4]), (7, passages[4])]
    for k in range(8, 120):
        middle = rng.choice(passages)
        if rng.random() < 0.5:
            cut = rng.randrange(len(middle))
            middle = middle[:cut] + "#" + middle[cut:]
        rows.append((k, text(rng.randint(0, 150)) + middle + text(rng.randint(0, 150)) + rng.choice(["", middle])))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, cuts string")
    for length, seed, most in ((60, 12, 5000), (60, 12, 3), (200, 40, 5000)):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept_bytes)) for r in remove_repeats(docs, length, seed, most).collect()}
        assert got == dict(expected(rows, length))
    assert remove_repeats(docs.limit(0)).count() == 0
