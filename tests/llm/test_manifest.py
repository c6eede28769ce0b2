import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import document_manifest, fold, proof_digest, row_digest, table_manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def encode(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves, fanout):
    """Root of a list of digests, and the siblings before and after each leaf on its way up."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[k:k + fanout] for k in range(0, len(leaves), fanout)]
        for i, place in enumerate(at):
            run, slot = runs[place // fanout], place % fanout
            proofs[i].append((run[:slot], run[slot + 1:]))
            at[i] = place // fanout
        leaves = [digest(*run) for run in runs]
    return leaves[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, digest(*map(encode, r)))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: tree([digest(*map(encode, r)) for r in members], fanout) for g, members in groups.items()}
    root, upper = tree([t[0] for t in trees.values()], fanout)
    for (g, members), above in zip(groups.items(), upper):
        for row, proof in zip(members, trees[g][1]):
            siblings = [d for before, after in proof + above for d in before + after]
            yield row[0], digest(*map(encode, row)), trees[g][0], root, digest(*siblings)


def rows():
    out = [(k, "en", f"Text {k}") for k in range(75)] + [(k, "de", None) for k in range(100, 109)] + [(200, None, "é\n日"), (201, "", ""), (202, "fr", "x")]
    return out + [(3, "en", "Text 3"), (3, "en", "Other"), (None, "en", "no id"), (None, None, None)] + [(300 + k, f"g{k:02}", "one") for k in range(20)]


@pytest.mark.parametrize("fanout", [2, 8])
def test_matches_plain_tree(spark, fanout):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows()], "doc_id long, lang string, text string, digest int, proof string")
    got = table_manifest(docs, "doc_id", "lang", ["doc_id", "lang", "text"], {"text": F.upper("text")}, fanout)
    got = got.select("doc_id", *[F.lower(F.hex(c)) for c in ("leaf", "subroot", "root")], F.lower(F.hex(proof_digest(F.col("proof")))),
                     fold(F.col("leaf"), F.col("proof")) == F.col("root"), fold(F.col("found_leaf"), F.col("proof")) == F.col("root"),
                     F.col("found_leaf") == F.col("leaf")).collect()
    order = lambda r: tuple(map(str, r))
    assert sorted((tuple(r[:5]) for r in got), key=order) == sorted(expected(rows(), fanout), key=order)
    assert all(r[5] for r in got)
    assert all(r[6] == r[7] for r in got) and {r[6] for r in got} == {True, False}


def test_small_tables(spark):
    schema = "doc_id long, lang string, text string"
    build = lambda data: table_manifest(spark.createDataFrame(data, schema), "doc_id", "lang", ["doc_id", "lang", "text"])
    assert build([]).count() == 0
    one = build([(1, "en", "a")]).first()
    assert one.leaf == one.subroot == one.root and one.proof == []


def test_documents_with_tampered_copy(spark, sf0001):
    got = document_manifest(spark, sf0001).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in got) == sorted(docs) and len({r.root for r in got}) == 1
    for r in got:
        text = docs[r.doc_id].text
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r.verified == (r.folded_root == r.root) == (not changed)
