import random

from tessera.llm.decontaminate import common_order, drop_leaks, find_leaks


def plain_common_order(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b):
            last, best[k + 1] = best[k + 1], last + 1 if x == y else max(best[k + 1], best[k])
    return best[-1]


def test_common_order_matches_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(0, 70))] for _ in range(2))
        assert common_order(a, b) == plain_common_order(a, b)


def test_copied_and_paraphrased_passages_are_found(spark):
    rng = random.Random(4)
    words = [a + b + c for a in "bcdfghjklmnp" for b in ("ade", "ilo", "oru", "est", "ing") for c in "aeioubcdfghjklmnpqrst"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([12, 30, 40, 130, 40])] + [(9, None), (None, text(20)), (10, ""), (11, "too short")]
    paraphrase = items[2][1].split()
    paraphrase[::6] = ["other"] * len(paraphrase[::6])
    held = {
        100: ([0], f"{text(77)} {items[0][1]} {text(5)}"),
        101: ([1], f"{text(400)}\n{items[1][1].upper()}"),
        102: ([2], f"{text(33)} {' '.join(paraphrase)} {text(90)}"),
        103: ([3], f"{items[3][1]} {text(9)}"),
        104: ([1, 4], f"{items[4][1]} {text(200)} {items[1][1]}"),
    }
    rows = [(k, t, k) for k, (_, t) in held.items()] + [(k, text(rng.randint(1, 400)), k) for k in range(60)]
    rows += [(200, None, 0), (201, "", 0), (202, "too short", 0), (203, text(50_000), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    pairs = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert pairs == {(d, i) for d, (found, _) in held.items() for i in found}
    clean = drop_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - set(held)
    assert find_leaks(docs, bench.limit(0)).count() == 0 and drop_leaks(docs, bench.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), bench).count() == 0


def test_copies_are_found_in_a_benchmark_of_thousands_of_items(spark):
    rng = random.Random(5)
    words = [a + b + c for a in "bcdfghjklmnp" for b in ("ade", "ilo", "oru", "est", "ing") for c in "aeioubcdfghjklmnpqrst"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(rng.randint(10, 45))) for k in range(4000)]
    copied = {k: f"{text(rng.randint(0, 90))} {items[k][1]} {text(60)}" for k in range(0, 4000, 20)}
    changed = {}
    for k in range(1, 4000, 40):
        other = items[k][1].split()
        other[::6] = ["other"] * len(other[::6])
        changed[k] = f"{text(40)} {' '.join(other)} {text(20)}"
    docs = spark.createDataFrame([*copied.items(), *changed.items(), *((k, text(200)) for k in range(5000, 5100))], "doc_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert {(k, k) for k in copied} <= pairs
    assert len(pairs & {(k, k) for k in changed}) >= 0.95 * len(changed)
    assert all(d == i for d, i in pairs)


def test_copies_of_common_words_among_rare_ones_are_found(spark):
    item = "what is the name of the one that is here"
    rare = lambda k: " ".join(f"w{k}x{j}" for j in range(90))
    rows = [(k, f"{' '.join(sorted(item.split()))} {rare(k)}") for k in range(50)] + [(99, f"{rare(98)} {item} {rare(99)}")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert [tuple(r) for r in found.collect()] == [(99, 1)]
