"""Clean texts line by line, then judge what is left of each document.

Lines of navigation, boilerplate, symbols, shouting, or a few words without an end mark are
removed.  A document is rejected when more than half of its characters went, when it has fewer
than ten words, or when repeated five-word windows cover more than a fifth of its words.  All
rules are column expressions over the single row; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

LEAST_WORDS = 10
MOST_REPEATED = 20
LEAST_LEFT = 50
WINDOW = 5
_BLANKS = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_FILLED = r"[^\x20\x09-\x0D]"

# Phrases of page furniture; they remove a line of at most 200 characters.
BOILERPLATE = (
    "all rights reserved|copyright|privacy policy|terms of (?:use|service)|cookies?|subscribe|newsletter"
    "|sign (?:in|up)|log ?in|click here|read more|share this|javascript|powered by"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    """Array of the runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), "")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the array."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def twins(s: Column) -> Column:
            same = lambda e, j: F.coalesce((F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"]),
                                           F.get(s, j - 1)["h"] == e["h"], F.get(s, j + 1)["h"] == e["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, same), lambda e: e["i"]))
        steps = _let(_let(placed, twins), lambda p: F.transform(
            p, lambda x, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - x, F.lit(width)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        windows = F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count).cast("long")


def good_line(line: Column) -> Column:
    """Whether a line passes every rule; blank lines pass."""
    marks = F.length(line) - F.length(_without(line, _SYMBOLS + "{}=~^_\\"))
    symbols = line.rlike(r"[#*$%&|<>{}=~^_\\]") & (marks * 10 > F.length(line))
    shouting = line.rlike("(?:[A-Z][^A-Za-z]*+){12}")
    navigation = line.rlike(r"(?:\s[|>»·]\s.*){3}")
    boilerplate = (F.length(line) <= 200) & line.rlike(rf"(?i)\b(?:{BOILERPLATE})\b")
    stub = ~line.rlike(r"""[.!?:;…。"'”»)]\s*$|\S\s+\S+\s+\S+\s+\S+\s+\S""")
    return ~line.rlike(_FILLED) | ~(symbols | shouting | navigation | boilerplate | stub)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Word and line statistics, the verdict and the cleaned text of each document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``n_bad_lines`` and ``clean_text``.  A null text
    counts as empty, which fails for having too few words.  Other columns are ignored.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", words_of(text).alias("words"), F.split(text, "\n").alias("lines"))
    filled = F.filter("lines", lambda line: line.rlike(_FILLED))
    symbols = F.when(text.rlike("[#*$%&|<>]"), F.length(text) - F.length(_without(text, _SYMBOLS))).otherwise(0)
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        _let(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.length(text).alias("n_chars"), F.filter("lines", good_line).alias("good"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    clean = F.array_join("good", "\n")
    left = F.length(clean) * 100 >= F.col("n_chars") * LEAST_LEFT
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & left).alias("kept"),
                       (F.col("n_lines") - F.size("good")).cast("long").alias("n_bad_lines"), clean.alias("clean_text"))


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, without the cleaned texts."""
    return clean_lines(spark.read.parquet(table_path(sf_dir, "documents"))).drop("clean_text")
