import random

from tessera.llm.language import identify_languages, page_evidence, train_words

WORDS = {"de": "der und die nicht haus", "en": "the and with not house", "fr": "le et avec pas maison"}


def texts(n, seed):
    rng = random.Random(seed)
    for k in range(n):
        lang = rng.choice(sorted(WORDS))
        yield k, " ".join(rng.choice(WORDS[lang].split() + ["x1", "x2"]) for _ in range(rng.randint(4, 40))), lang


def test_held_out_accuracy_and_evidence(spark):
    schema = "doc_id long, text string, lang string"
    langs, model = train_words(spark.createDataFrame([*texts(300, 1), (900, None, "en"), (901, "the", None)], schema))
    assert langs == ["de", "en", "fr"]
    rows = list(texts(200, 2)) + [(500, None, None), (501, "", None), (502, "x1", None)]
    pages = spark.createDataFrame(
        [(1, "https://a.example.com/x/500", "<!DOCTYPE html><html lang='fr'>"), (2, "https://b.site.de/501.html?a=1", None),
         (3, None, None), (4, "https://b.site.de/", "<html lang=de>")] + [(10 + k, f"https://c.org/{k}#top", None) for k in range(50)],
        "page_id long, url string, html string")
    found = identify_languages(spark.createDataFrame(rows, schema), page_evidence(pages), langs, model)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    assert sum(got[k].language == lang for k, _, lang in rows[:200]) >= 196
    assert all(0 < r.probability <= 1 for r in got.values())
    assert got[500].language == "fr" and got[501].language == "de"


def test_all_pages_of_a_document_count(spark):
    schema = "doc_id long, text string, lang string"
    langs, model = train_words(spark.createDataFrame(list(texts(300, 1)), schema))
    others = [(1000 + k, text, None) for k, text, _ in texts(90, 2)]
    docs = spark.createDataFrame([(k, "x1", None) for k in range(4)] + [(9, None, None), (None, "the with", None), *others], schema)
    said = [(0, None, "a.org"), (0, "fr", "a.org"), (0, "fr", "a.org"), (1, None, "a.org"), (1, "fr", "b.org"), (1, None, "c.org"),
            (2, "de", None), (3, None, "a.org"), (3, None, "d.de"), (77, "en", "a.org")]
    evidence = spark.createDataFrame(said, "doc_id long, declared string, host string")
    got = {r.doc_id: r.language for r in identify_languages(docs, evidence, langs, model).collect()}
    assert len(got) == 96 and [got[k] for k in range(4)] == ["fr", "fr", "de", "de"] and got[None] == "en"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, declared string, host string")
    assert identify_languages(docs, none, *train_words(docs)).first().language == "und"
    assert identify_languages(docs.limit(0), none, *train_words(docs.withColumn("lang", docs.text))).count() == 0
