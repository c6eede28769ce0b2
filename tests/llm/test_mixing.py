import random
from collections import defaultdict

import pytest

from tessera.llm.mixing import mix_sources, take_mix


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, fixed, left = {}, set(), float(sum(sizes.values()))
    while len(fixed) < len(names):
        share = left / sum(weight[s] for s in names if s not in fixed)
        over = [s for s in names if s not in fixed and share * weight[s] >= most * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in names if s not in fixed}
        for s in over:
            fixed.add(s)
            target[s] = most * sizes[s]
            left -= target[s]
    return target


def test_targets_caps_and_repeatable_copies(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(["w"] * rng.choice([1, 5, 40, 90, 300])), rng.choice(["a", "b", "b", "b", "c", "é", None]), 1)
            for k in range(2000)]
    rows += [(2000, None, "a", 1), (2001, "", "zz", 1), (2002, "\tx \n y", "rare", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    size, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and r.taken <= 3 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    target = expected_targets(size)
    for r in got:
        assert r.source_size == size[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
    for s in size:
        assert abs(taken[s] - target[s]) <= 40
    assert sorted(mix_sources(docs).collect()) == sorted(got)
    mixed = take_mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    assert mixed.count() == sum(r.copies for r in got)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_sources_of_one_large_document_end_at_the_nearest_amount(spark):
    rows = [(k, "w " * n, s, 7) for k, (s, n) in enumerate([("a", 100), ("b", 1000), ("c", 170)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert [round(got[k].target) for k in range(3)] == [300, 647, 323]
    assert [got[k].taken for k in range(3)] == [300, 1000, 340]
    mixed = take_mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "copies", "copy"]
    assert sorted((r.doc_id, r.copies, r.copy) for r in mixed.collect()) == [
        (0, 7, 1), (0, 7, 2), (0, 7, 3), (1, 7, 1), (2, 7, 1), (2, 7, 2)]
