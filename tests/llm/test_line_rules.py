import random
import re

from tessera.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k:k + 5]), []).append(k)
    repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated), failed


def test_statistics_match_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", "\n \n", "a b c d e a b c d e", "x " * 3000, "é b 𝄞 c\x0bd\x0ce\rf", " lead\n lead\nlead\n\n\n"]
    for size in (4, 30, 300):
        for _ in range(60):
            text = "".join(rng.choice([f"w{rng.randrange(size)}", "#*", "é|"]) + rng.choice("    \n\t") for _ in range(rng.randint(1, 200)))
            texts.append(text)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text
        assert not (r.kept and r.base_failed)
    assert clean_lines(docs.limit(0)).count() == 0


def test_bad_lines_go_and_clean_documents_stay(spark):
    prose = "The river rose for three days before anyone in the village took notice of it."
    more = "By the fourth morning, boats were tied to the school fence and nobody laughed."
    page = f"Home | News | Sport | Contact\n{prose}\n{more}\nAll rights reserved.\nREAD THIS RIGHT NOW OR MISS OUT"
    junk = "\n".join(f"w{k}*** of%%% the&&& land{k}$$$" for k in range(9))
    docs = spark.createDataFrame([(1, page), (2, junk), (3, prose)], "doc_id long, text string")
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert rows[1].kept and rows[1].clean_text == f"{prose}\n{more}" and rows[1].n_bad_lines == 3
    assert not rows[2].kept and not rows[2].base_failed
    assert rows[3].kept and rows[3].clean_text == prose
