"""Merkle manifest of a table: one root digest, and for every row the proof that it belongs.

Every row is a leaf.  The leaves of a group, in key order, are hashed together in runs of
``fanout`` nodes, level by level, until one digest is left; the groups' digests are hashed to the
root in the same way.  On each level a node meets its siblings through equijoins on the places
that they must have: slot + 1, slot + 2 and so on, round the run (with two nodes a run, this flips
the last bit).  The node in the first slot then emits the parent.

Digests are binary inside the tree.  Their hex text is what gets hashed, so that a proof can be
checked by hand with any SHA-256 tool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_running
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

FANOUT = 8


def _hash_digests(joined: Column) -> Column:
    """Digest of digests: SHA-256 of their lower-case hex texts, one after another."""
    return F.unhex(F.sha2(F.lower(F.hex(joined)), 256))


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add the joined digests of the siblings before (``left``) and after (``right``) each node."""
    asks = nodes.selectExpr("grp", "place AS node", f"explode(sequence(1, {fanout - 1})) AS shift").selectExpr(
        "grp", "node", f"node - node % {fanout} + (node + shift) % {fanout} AS place")
    siblings = (asks.join(nodes.select("grp", "place", "digest"), ["grp", "place"])
                .groupBy("grp", F.col("node").alias("place")).agg(F.expr("sort_array(collect_list(struct(place, digest))) AS siblings")))
    joined = "coalesce(aggregate(filter(siblings, s -> s.place {} place), X'', (all, s) -> concat(all, s.digest)), X'')"
    return (nodes.join(siblings, ["grp", "place"], "left")
            .selectExpr(*nodes.columns, joined.format("<") + " AS left", joined.format(">") + " AS right"))


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Levels of the trees of all groups, leaves first, and the last node of each group.

    ``nodes`` has ``grp``, ``place`` (from 0), ``n`` (nodes of the group) and ``digest``.  A group
    that is down to one node passes it on unchanged while other groups still shrink.
    """
    most = nodes.agg(F.max("n")).first()[0] or 1
    levels = []
    while most > 1:
        level = write_and_reload(_with_siblings(nodes, fanout), "manifest-level")
        levels.append(level)
        joined = _hash_digests(F.concat("digest", "right"))
        nodes = level.where(F.col("place") % fanout == 0).select(
            "grp", (F.col("place") / fanout).cast("long").alias("place"), F.ceil(F.col("n") / fanout).alias("n"),
            F.when(F.col("n") > 1, joined).otherwise(F.col("digest")).alias("digest"))
        most = -(-most // fanout)
    return levels, nodes


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Give every leaf the siblings on its way up, by joining each level to the proofs above it."""
    step = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
    above = tops
    for level in reversed(levels):
        kept = [c for c in level.columns if c not in ("left", "right")]
        above = (level.withColumn("parent", (F.col("place") / fanout).cast("long"))
                 .join(above.select("grp", F.col("place").alias("parent"), "proof", "subroot"), ["grp", "parent"])
                 .select(*kept, F.concat(step, "proof").alias("proof"), "subroot"))
    return above


def table_manifest(table: DataFrame, key: str, group: str, columns: Sequence[str],
                   found: dict[str, Column] | None = None, fanout: int = FANOUT) -> DataFrame:
    """One row per row of ``table``: ``key``, ``leaf``, ``subroot``, ``root``, ``proof``, ``found_leaf``.

    ``columns`` are hashed into the leaves.  ``found`` replaces some of them by what a copy of the
    table holds now; ``found_leaf`` is the digest of that copy's row, for ``fold``.  Digests are
    binary.  ``proof`` lists, from leaf to root, the joined digests before and after the node.

    Rows are ordered by group (null first), then key (null first), then content, so that repeated
    keys are allowed and equal rows change nothing.  Columns that are not named are ignored.  An
    empty table has no root and gives no rows.
    """
    found = found or {}
    leaves = table.select(
        F.col(key).alias("id"), F.col(group).isNotNull().alias("named"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        (row_digest([found.get(c, F.col(c)) for c in columns]) if found else F.lit(None).cast("binary")).alias("found_leaf"))
    leaves = write_and_reload(leaves, "leaves")
    order = ["named", "name", F.col("id").asc_nulls_first(), "digest", F.col("found_leaf").asc_nulls_first()]
    leaves = ordered_running(leaves, order)
    groups = leaves.groupBy("named", "name").agg(F.min("position").alias("grp"), F.count(F.lit(1)).alias("n"))
    nodes = leaves.join(groups, ["named", "name"]).select(
        "grp", (F.col("position") - F.col("grp")).alias("place"), "n", "digest", "id", "found_leaf")
    levels, subroots = _grow(nodes, fanout)

    subroots = write_and_reload(ordered_running(subroots.select("grp", "digest"), ["grp"]), "subroots")
    members = subroots.select(F.lit(0).cast("long").alias("grp"), (F.col("position") - 1).alias("place"),
                              F.lit(subroots.count()).cast("long").alias("n"), "digest", F.col("grp").alias("member"))
    upper, root = _grow(members, fanout)
    root_digest = root.select("digest").first()
    no_step = F.array().cast("array<struct<left:binary,right:binary>>")
    top = F.lit(None).cast("binary")
    if upper:
        above = _proofs(upper, root.select("grp", "place", no_step.alias("proof"), top.alias("subroot")), fanout)
    else:
        above = members.withColumn("proof", no_step)
    tops = above.select(F.col("member").alias("grp"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    proven = _proofs(levels, tops, fanout) if levels else nodes.join(tops.drop("place"), "grp")
    root_value = F.lit(bytearray(root_digest[0])) if root_digest else top
    return proven.select(F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", root_value.alias("root"), "proof", "found_leaf")


def fold(leaf: Column, proof: Column) -> Column:
    """Root that follows from a leaf and its proof; it equals the manifest's only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda node, step: _hash_digests(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: all siblings from leaf to root, left to right."""
    return _hash_digests(F.aggregate(proof, F.lit(bytearray()), lambda joined, step: F.concat(joined, step["left"], step["right"])))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of all documents per language, checked against a copy with tampered texts.

    In the copy, the texts of about a third of the documents, chosen by a checksum of their id,
    have lost their capital letters A-Z.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    capitals = "".join(map(chr, range(65, 91)))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", capitals, capitals.lower()))
    manifest = table_manifest(docs, "doc_id", "lang", ["doc_id", "source", "lang", "n_chars", "text"],
                              {"text": tampered.otherwise(F.col("text"))})
    folded = fold(F.col("found_leaf"), F.col("proof"))
    return manifest.withColumn("folded", folded).select(
        "doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        hex_text(proof_digest(F.col("proof"))).alias("proof_sha256"), hex_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
