import random
import re
from collections import Counter

import numpy as np

from tessera.llm import phrases
from tessera.llm.phrases import collocations, summarise


def expected(rows, longest, least, percent, best):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    hidden = {(lang, p[i:i + k]) for (lang, p), b in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * b >= percent * found[lang, p[i:i + k]]}
    out = {}
    for (lang, p), a in found.items():
        if (lang, p) not in hidden:
            score, _, l, r = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, n[lang], -score)
            for lang, ranked in out.items() for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)}


def corpus():
    rng = random.Random(13)
    words = ["the", "The", "of", "New", "york", "city", "straße", "日本", "a", "b", "x-ray", "É", "é"]
    joints = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", " "]
    rows = [(None, "en"), ("", "en"), ("...", None), ("of the " * 400, "en"), ("a " * 300, None), ("x", "one")]
    for _ in range(400):
        text = "".join(rng.choice(["new york city", *words]) + rng.choice(joints) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows


def test_matches_plain_counts(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, size int, phrase string").repartition(5)
    for longest, least, percent, best in ((4, 30, 80, 2000), (3, 5, 50, 20)):
        got = {tuple(r) for r in collocations(docs, longest, least, percent, best).collect()}
        assert got == expected(rows, longest, least, percent, best)
    monkeypatch.setattr(phrases, "PARTITION_MASS", 5000)
    assert {tuple(r) for r in collocations(docs).collect()} == expected(rows, 4, 30, 80, 2000)
    assert collocations(docs.limit(0)).count() == 0


def test_merged_summaries_keep_frequent_keys():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 5000, 20000), np.repeat(np.arange(6000, 6040), 60)]).astype(np.uint32)
    rng.shuffle(keys)
    capacity = len(keys) // 50 + 1
    parts = [summarise(p, np.ones(len(p), np.int64), capacity) for p in np.array_split(keys, 7)]
    found, counts, taken = summarise(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), capacity)
    assert len(found) <= capacity and set(range(6000, 6040)) <= set(found.tolist())
    assert taken + sum(p[2] for p in parts) < 50
