import hashlib
import re

from tessera.llm.personal_data import find_personal_data, fit_spans, redact, scan

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        twice = [d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS)
             for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m.group())]
    return sorted(spans)


# Addresses and numbers are made up for the test.
TEXTS = [
    None, "", "no data here", "a@b.c_d@e.f and x@y@z.org, a.b@c, q@w.e. é日𝄞 k@l.mn",
    "ip 1.2.3.4.5.6.7.8 256.1.1.1 10.0.0.255 00010.0.0.1 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111110000000 4379362835490466 1 2",
    "call +1 (743) 555-3824 or +44 20 7946 0958. +12 +1 (((((( +1234567890123456 1 743 555 3824",
    "+1 555 010 9999 4111 1111 1111 1111 a@b.cc", "9" * 50_000 + "@", "a" * 50_000 + "@b.c", "x@" + "a." * 30_000 + "b",
    "mail bob@localhost or tel 555 010 2345 now",
] + [f"call me at +1 555 010 {k:04d} today or write to user{k}@example.com soon" for k in range(60)] + [
    f"lot {k:08d}-{k} of 2{k:09d} items" for k in range(60)]


def test_base_spans_match_plain_regular_expressions(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = expected(text)
        listed = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(s[1] == n for s in spans) for n in range(4)], text[:80]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), (text[:80], rows[i].spans[:200])
        assert set(listed) <= set(rows[i].spans.split(",")) | {""}


def test_redacted_texts_hold_no_base_span(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_chars int")
    out = redact(docs)
    assert out.columns == docs.columns
    rows = {r.doc_id: r.text for r in out.collect()}
    assert rows[0] is None and rows[1] == "" and rows[2] == TEXTS[2]
    assert rows[12] == "call me at [PHONE] today or write to [EMAIL] soon"
    assert not any(expected(t) for t in rows.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == 0 and redact(docs).count() == 0


def test_a_rare_kind_keeps_its_threshold_beside_a_frequent_one(spark):
    # Addresses and numbers are made up for the test.
    rows = [(k, " ".join(f"lot {k:04d}{j:06d} sold" for j in range(20))) for k in range(400)]
    rows += [(1000 + k, f"write to user{k}@example.com soon") for k in range(8)]
    model = fit_spans(scan(spark.createDataFrame(rows, "doc_id long, text string")), sample=400)
    assert model.thresholds[0] < float("inf")
    assert model.thresholds[3] == float("inf")
