"""Find and redact e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give the base spans, which always count.  Loose generators propose further
spans, which may overlap.  Boosted trees judge those by format and context: lengths, digits,
separators, the characters around them and telling words before them.  The trees learn which
proposals coincide with base spans, without seeing the signs that define these (the plus of a
phone number, the check digit of a card), so that look-alikes in the same surroundings score
high too.  They learn from a bounded sample of each kind.  Per kind, the threshold is the lowest
score from which proposals are right often enough, counted over all that the trees have not seen.

Everything runs as DataFrame expressions: the trees become one Column, and texts are neither
shuffled nor sent to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 20_000
PRECISION = 0.9
_PLACES = (1 << 63) - 1

# Each pattern starts only where a run of its first characters starts (or the last match ended),
# and gives nothing back, so that long runs cost linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
LOOSE = (r"""(?<![^\s@,;<>()"'])[^\s@,;<>()"']++@[^\s@,;<>()"']++"""
         r"|(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9]){7,}+(?![0-9A-Za-z])")

# Words that announce each kind, as found shortly before a span.
CUES = (
    "mail|contact|write|send",
    "ip|server|host|address|network",
    "card|visa|pay|account|credit",
    "tel|phone|call|fax|mobile|dial",
)
_NONE = "array<struct<start:int,kind:int,end:int,found:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that do not overlap, with their places in code points (end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("found")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_NONE).alias("spans"))
    placed = F.aggregate(steps, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(_NONE))


def base_spans(text: Column) -> Column:
    """All valid strict matches as structs (start, kind, end, found), in order."""
    count = lambda s: F.length(_digits(s["found"]))
    return F.array_sort(F.concat(
        _spans(text, EMAIL, 0),
        F.filter(_spans(text, IP, 1), lambda s: s["found"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        F.filter(_spans(text, CARD, 2), lambda s: F.call_function("luhn_check", _digits(s["found"]))),
        F.filter(_spans(text, PHONE, 3), lambda s: count(s).between(9, 15)),
    ))


def proposals(text: Column, base: Column) -> Column:
    """Loose matches as structs (start, kind, end, known, features); known: it meets a base span."""
    def judged(s: Column) -> Column:
        found = s["found"]
        digits = F.length(_digits(found))
        kind = (F.when(found.contains("@"), 0).when(found.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), 1)
                .when(digits >= 12, 2).otherwise(3))
        before = F.lower(F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        features = [
            F.length(found), digits, F.length(F.regexp_replace(found, "[^A-Za-z]", "")),
            F.length(F.regexp_replace(found, "[0-9A-Za-z]", "")), F.length(F.regexp_replace(found, "[^.]", "")),
            F.length(F.regexp_replace(before, "[^a-z]", "")), F.length(_digits(before)),
            before.rlike(r"\s$").cast("int"), after.rlike(r"^[\s.,;]?$").cast("int"),
            *[before.rlike(rf"\b(?:{cue})").cast("int") for cue in CUES],
        ]
        known = F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"), known.alias("known"),
                        F.array(*[f.cast("double") for f in features]).alias("features"))

    return F.transform(_spans(text, LOOSE, 0), judged)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested tuples (feature, threshold, left, right), their weights and thresholds."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]

    def score(self, features: Column) -> Column:
        """The ensemble's margin; above 0 means more likely than not."""
        def walk(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, walk(left)).otherwise(walk(right))

        total = F.lit(0.0)
        for weight, tree in zip(self.weights, self.trees):
            total = total + F.lit(weight) * walk(tree)
        return total

    def accepts(self, kind: Column, features: Column) -> Column:
        limit = F.element_at(F.array(*[F.lit(t) for t in self.thresholds]), kind + 1)
        return self.score(features) >= limit


NO_MODEL = SpanModel((), (), (float("inf"),) * len(KINDS))


def _tree(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def fit_spans(found: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> SpanModel:
    """Train on at most ``sample`` proposals of ``found`` (``doc_id``, ``proposed``), chosen by a hash.

    Each kind gives an equal part of the sample, but at most three quarters of its proposals; all
    others set the thresholds.  Without proposals of both sorts no model can be told apart from
    chance, and nothing is added to the base spans.
    """
    rows = found.select("doc_id", F.explode("proposed").alias("p")).select(
        F.shiftrightunsigned(F.xxhash64("doc_id", "p.start"), 1).alias("place"), "p.kind", "p.features",
        F.col("p.known").cast("int").alias("label"))
    number = {r.kind: r.n for r in rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = [min(sample // len(KINDS), number.get(k, 0) * 3 // 4) for k in range(len(KINDS))]

    def limit(places: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(p).cast("long") for p in places]), F.col("kind") + 1)

    # Places are spread evenly, so the lowest ones of each kind lie below a bound with some room.
    room = [min(_PLACES, _PLACES * (2 * n + 50) // max(number.get(k, 0), 1)) for k, n in enumerate(wanted)]
    drawn = write_and_reload(rows.where(F.col("place") <= limit(room)), "span-sample")
    places = drawn.select("kind", "place").toPandas()
    last = [int(places.place[places.kind == k].nsmallest(n).max()) if n else -1 for k, n in enumerate(wanted)]
    train, held = drawn.where(F.col("place") <= limit(last)), rows.where(F.col("place") > limit(last))
    if train.select("label").distinct().count() < 2:
        return NO_MODEL
    fitted = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(
        train.select("label", array_to_vector("features").alias("features")))
    model = SpanModel(tuple(_tree(t._call_java("rootNode")) for t in fitted.trees), tuple(fitted.treeWeights), ())
    bins = (held.groupBy("kind", F.floor(model.score(F.col("features")) * 20).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).collect())
    thresholds = []
    for kind in range(len(KINDS)):
        best, n, right = float("inf"), 0, 0
        for row in sorted((r for r in bins if r.kind == kind), key=lambda r: -r.bin):
            n, right = n + row.n, right + row.right
            if right >= precision * n:
                best = row.bin / 20
        thresholds.append(best)
    return SpanModel(model.trees, model.weights, tuple(thresholds))


def _all_spans(base: Column, proposed: Column, model: SpanModel) -> Column:
    added = F.filter(proposed, lambda p: ~p["known"] & model.accepts(p["kind"], p["features"]))
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return F.array_sort(F.array_distinct(F.concat(F.transform(base, plain), F.transform(added, plain))))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``proposed`` of each row; a null text counts as empty."""
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    based = text.withColumn("base", base_spans(F.col("text")))
    return based.select("doc_id", "base", proposals(F.col("text"), F.col("base")).alias("proposed"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document, one row per input row.

    Returns ``doc_id``, the number of base spans per kind, the SHA-256 of the base spans' list and
    ``spans``, the list of all spans as kind:start:end.  Other columns of ``docs`` are ignored.
    """
    found = write_and_reload(scan(docs), "personal-data")
    model = fit_spans(found)
    base = F.col("base")

    def number(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(_all_spans(base, F.col("proposed"), model)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, e.g. [EMAIL].

    Overlapping spans become one replacement.  Null texts stay null; all columns stay.
    """
    model = fit_spans(write_and_reload(scan(docs), "personal-data"))
    text = F.col("text")
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(done: Column, s: Column) -> Column:
        ahead = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], ahead).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    based = docs.withColumn("__base", base_spans(text))
    spanned = based.withColumn("__spans", _all_spans(F.col("__base"), proposals(text, F.col("__base")), model))
    clean = F.when(F.size("__spans") > 0, F.aggregate("__spans", start, cut, finish)).otherwise(text)
    return spanned.withColumn("text", clean).select(*docs.columns)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(table_path(sf_dir, "documents")))
