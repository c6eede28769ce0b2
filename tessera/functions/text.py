"""Text cleaning and tokenizing as Column expressions.

Everything here runs inside the JVM (regular expressions, array and higher-order functions), so a
corpus is cleaned in one narrow stage with no Python round trip per row.  Lexicons (emoji names,
emoticons, contractions, stop words) are plain Python dicts or lists turned into literal maps and
arrays, which Catalyst folds into constants once per query.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities that are decoded: the five named ones and numeric decimal / hexadecimal forms.
_ENTITY_PIECES = r"&(?:amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);|[^&]+|&"
_NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}
# Runs of literal backslash-u escapes, decoded together so that surrogate pairs combine.
_ESCAPE_PIECES = r"(?:\\u[0-9a-fA-F]{4})+|[^\\]+|\\"

# Word boundaries for cleaning: Unicode white space (no-break space included).
WHITESPACE = r"(?U)\s+"
# A word that is dropped as noise: a mention, a link, or anything containing a digit.
NOISE_WORD = r"^(?:@|https?://|www\.)|\p{Nd}"

# Token patterns, tried in this order at each position (the first that matches wins, greedily):
# contraction, two words joined by - / & or ., the shortcut "w/", a word of letters and @#_$',
# one of ! ? , , a run of dots, and the ellipsis character.
TOKEN_PATTERN = (
    r"[A-Za-z]+'[A-Za-z]+"
    r"|[A-Za-z]+[-/&.][A-Za-z]+"
    r"|w/"
    r"|[A-Za-z@#_$']+"
    r"|[!?,]"
    r"|\.+"
    r"|\x{2026}"
)
# Characters skipped silently between tokens: white space, parentheses and double quotes.
SKIPPED = r'(?U)\s|[()"]'


def _code_point_char(code: Column) -> Column:
    """The character of a Unicode code point (U+FFFD for invalid ones), via UTF-32 decoding."""
    valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.lit("�"))


def _decode_entity(piece: Column) -> Column:
    named = F.map_from_arrays(F.lit(list(_NAMED_ENTITIES)), F.lit(list(_NAMED_ENTITIES.values())))
    # Leading zeros do not count; longer numbers are no code points.
    dec = F.regexp_extract(piece, r"^&#0*([0-9]{1,9});$", 1).try_cast("long")
    hexa = F.conv(F.regexp_extract(piece, r"^&#[xX]0*([0-9a-fA-F]{1,8});$", 1), 16, 10).try_cast("long")
    return (F.when(named[piece].isNotNull(), named[piece])
            .when(piece.rlike(r"^&#[0-9]+;$"), F.coalesce(_code_point_char(dec), F.lit("�")))
            .when(piece.rlike(r"^&#[xX][0-9a-fA-F]+;$"), F.coalesce(_code_point_char(hexa), F.lit("�")))
            .otherwise(piece))


def unescape_html(text: Column) -> Column:
    """Decode &amp; &lt; &gt; &quot; &#39; and numeric entities in one left-to-right pass."""
    pieces = F.regexp_extract_all(text, F.lit(_ENTITY_PIECES), 0)
    decoded = F.array_join(F.transform(pieces, _decode_entity), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def unescape_backslash_u(text: Column) -> Column:
    """Replace each literal backslash-u plus four hex digits by that UTF-16 code unit's character."""
    pieces = F.regexp_extract_all(text, F.lit(_ESCAPE_PIECES), 0)

    def dec(p: Column) -> Column:
        hexes = F.regexp_replace(p, r"\\u", "")
        return F.when(p.rlike(r"^(?:\\u[0-9a-fA-F]{4})+$"), F.decode(F.unhex(hexes), "UTF-16BE")).otherwise(p)

    decoded = F.array_join(F.transform(pieces, dec), "")
    return F.when(text.contains("\\u"), decoded).otherwise(text)


def unescape_text(text: Column) -> Column:
    """HTML entities first, then literal backslash-u escapes; all other characters unchanged."""
    return unescape_backslash_u(unescape_html(text))


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(text, WHITESPACE), lambda w: F.length(w) > 0)


def strip_noise(text: Column) -> Column:
    """Drop mentions, links and words containing a digit; rejoin the rest with single spaces."""
    kept = F.filter(words(text), lambda w: ~w.rlike(NOISE_WORD))
    return F.array_join(kept, " ")


def tokens(text: Column) -> Column:
    """Tokens in order of appearance (see ``TOKEN_PATTERN``)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def unmatched_count(text: Column) -> Column:
    """Characters that belong to no token and are not skipped silently."""
    rest = F.regexp_replace(F.regexp_replace(text, TOKEN_PATTERN, ""), SKIPPED, "")
    return F.length(rest).cast("int")


def lookup_words(text: Column, lexicon: Mapping[str, str], lower_key: bool = False,
                 separator: str = r"(?U)\s+", candidate: str | None = None) -> Column:
    """Replace every whole word found in ``lexicon`` by its value and rejoin with single spaces.

    With ``lower_key`` the lower-cased word is looked up.  Words are split on ``separator``.
    A map lookup scans the lexicon's keys, so for a large lexicon pass ``candidate``, a pattern
    that every key matches: only matching words are looked up.
    """
    if not lexicon:
        return text
    table = F.map_from_arrays(F.lit(list(lexicon)), F.lit(list(lexicon.values())))
    parts = F.filter(F.split(text, separator), lambda w: F.length(w) > 0) if separator != " " else F.split(text, " ")

    def replace(w: Column) -> Column:
        found = table[F.lower(w) if lower_key else w]
        if candidate is not None:
            found = F.when(w.rlike(candidate), found)
        return F.coalesce(found, w)

    return F.array_join(F.transform(parts, replace), " ")


# Code point blocks treated as emoji (pictographs, emoticons, transport, supplemental symbols,
# miscellaneous symbols and dingbats).
EMOJI_BLOCKS = [(0x1F300, 0x1F5FF), (0x1F600, 0x1F64F), (0x1F680, 0x1F6FF), (0x1F900, 0x1F9FF),
                (0x1FA70, 0x1FAFF), (0x2600, 0x26FF), (0x2700, 0x27BF)]


def emoji_names(blocks: Iterable[tuple[int, int]] = EMOJI_BLOCKS) -> dict[str, str]:
    """Emoji → lower-case Unicode character name, words joined by ``_``."""
    out = {}
    for lo, hi in blocks:
        for cp in range(lo, hi + 1):
            name = unicodedata.name(chr(cp), "")
            if name:
                out[chr(cp)] = name.lower().replace(" ", "_")
    return out


def emoji_class(blocks: Iterable[tuple[int, int]] = EMOJI_BLOCKS) -> str:
    return "[" + "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in blocks) + "]"


def split_emoji(text: Column, blocks: Iterable[tuple[int, int]] = EMOJI_BLOCKS) -> Column:
    """Put spaces around every emoji so that adjacent emoji become separate words.  The variation
    selector that may follow an emoji only asks for a coloured picture and is dropped."""
    return F.regexp_replace(text, f"({emoji_class(blocks)})\\x{{FE0F}}?", " $1 ")


def emoji_to_words(text: Column, names: Mapping[str, str] | None = None) -> Column:
    """Space out emoji, then replace each whole-word emoji by its name."""
    if names is None:
        return lookup_words(split_emoji(text), emoji_names(), candidate=f"^{emoji_class()}$")
    return lookup_words(split_emoji(text), names)


# A small default emoticon lexicon (case-sensitive).  The last three entries are fixed overrides.
DEFAULT_EMOTICONS = {
    ":-(": "frowning_face", ":'(": "crying_face", ":D": "laughing_face", ":-D": "laughing_face",
    ";)": "winking_face", ";-)": "winking_face", ":P": "face_with_tongue", ":-P": "face_with_tongue",
    ":p": "face_with_tongue", ":O": "surprised_face", ":o": "surprised_face", ":/": "skeptical_face",
    ":|": "neutral_face", "<3": "heart", "</3": "broken_heart", "XD": "laughing_with_closed_eyes",
    ":*": "kiss",
    ":(": "sad_face", ":)": "smiley_face", ":-)": "smiley_face",
}


def emoticons_to_words(text: Column, lexicon: Mapping[str, str] | None = None) -> Column:
    """Replace whole-word emoticons by their names (case-sensitive)."""
    return lookup_words(text, lexicon if lexicon is not None else DEFAULT_EMOTICONS)


# A default English contraction lexicon, looked up on the lower-cased word.
DEFAULT_CONTRACTIONS = {
    "ain't": "are not", "aren't": "are not", "can't": "cannot", "couldn't": "could not",
    "could've": "could have", "didn't": "did not", "doesn't": "does not", "don't": "do not",
    "hadn't": "had not", "hasn't": "has not", "haven't": "have not", "he'd": "he would",
    "he'll": "he will", "he's": "he is", "how'd": "how did", "how's": "how is", "i'd": "i would",
    "i'll": "i will", "i'm": "i am", "i've": "i have", "isn't": "is not", "it'd": "it would",
    "it'll": "it will", "it's": "it is", "let's": "let us", "might've": "might have",
    "mightn't": "might not", "must've": "must have", "mustn't": "must not", "needn't": "need not",
    "shan't": "shall not", "she'd": "she would", "she'll": "she will", "she's": "she is",
    "should've": "should have", "shouldn't": "should not", "that's": "that is",
    "there's": "there is", "they'd": "they would", "they'll": "they will", "they're": "they are",
    "they've": "they have", "wasn't": "was not", "we'd": "we would", "we'll": "we will",
    "we're": "we are", "we've": "we have", "weren't": "were not", "what's": "what is",
    "where's": "where is", "who's": "who is", "won't": "will not", "wouldn't": "would not",
    "would've": "would have", "y'all": "you all", "you'd": "you would", "you'll": "you will",
    "you're": "you are", "you've": "you have",
}


def expand_contractions(text: Column, lexicon: Mapping[str, str] | None = None) -> Column:
    """Expand contractions word by word (words split on single spaces, lower-cased lookup)."""
    return lookup_words(text, lexicon if lexicon is not None else DEFAULT_CONTRACTIONS,
                        lower_key=True, separator=" ")


def drop_words(tokens_col: Column, stop_words: Iterable[str]) -> Column:
    """Remove stop words from a token array, keeping repeats and order of the others."""
    stop = F.lit(sorted(set(stop_words)))
    return F.filter(tokens_col, lambda t: ~F.array_contains(stop, t))


def multiset_shared(a: Column, b: Column) -> Column:
    """Σ over distinct tokens of min(count in a, count in b)."""
    def per(t: Column) -> Column:
        return F.least(F.size(F.filter(a, lambda x: x == t)), F.size(F.filter(b, lambda x: x == t)))
    return F.aggregate(F.transform(F.array_distinct(a), per), F.lit(0), lambda acc, x: acc + x)


def ngrams(tokens_col: Column, n: int) -> Column:
    """Arrays of space-joined n-grams; empty when there are fewer than n tokens."""
    size = F.size(tokens_col)
    grams = F.transform(F.sequence(F.lit(1), size - n + 1),
                        lambda i: F.array_join(F.slice(tokens_col, i, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))
