import random
import time

import pytest

from tessera.llm.main_text import extract_main_text, page_text


def test_article_without_furniture():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div>
    <article><h1>One &amp; two</h1><p><b>Bold\n text.<br><p>Next&nbsp;&#233;<span>x</span> y</p><div class="comments"><p>Nice!</p></div>
    <form>Name <input name=a></form><p>Last &lt;b&gt;</article><footer>&copy; site</footer></body></html>"""
    assert page_text(page) == "One & two\nBold text.\nNext éx y\nLast <b>"


def test_odd_pages():
    assert page_text("") == "" and page_text("plain &am") == "plain &am" and page_text("<p>cut <b") == "cut"
    assert page_text("<div>" * 5000 + "deep") == "deep"
    assert page_text("<p>a<p>b</div>c<li>d<li>e") == "a\nbc\nd\ne"


@pytest.mark.parametrize("page, text", [
    ("<p>A <svg class='i'/> B</p><p>C</p>", "A B\nC"),
    ("<p>A <svg class='i'> B</p><p>C</p>", "A B\nC"),
    ("<p>A <svg><title>icon</title></svg> B</p><select><option>x</select><p>C", "A B\nC"),
    ("<article><h2 id='share-price-falls'>Shares fall</h2><p>A</p></article>", "Shares fall\nA"),
    ("<article><h2 id='social-history'>History</h2><p class='navy-text'>B</p></article>", "History\nB"),
    ("<article><section id='related-work'>Related work</section><div data-id='ad'>C</div></article>", "Related work\nC"),
    ("<article><p>A</p><article class='comment'>Nice!</article><article class='related'>Teaser</article></article>", "A"),
    ("<article class='related'>Teaser</article><article class='post'>A</article>", "A"),
    ("<p>A</p><div class='cookie-notice'>x</div><ul class='share_buttons'><li>x</ul><div id='siteFooter'>x</div>", "A"),
    ("<p title='a > b'>A</p><p title=it's>B</p>", "A\nB"),
])
def test_only_furniture_is_left_out(page, text):
    assert page_text(page) == text


def test_random_articles_return_every_block():
    rng = random.Random(5)
    names = ["share-price", "lead", "navy", "social-study", "noticeable", "adder", "menus-of-rome"]
    noise = ["<svg/>", "<aside>x</aside>", "<div class='ad'>x</div>", "<script>var a = '<p>x</p>'</script>", "<form>x</form>",
             "<div class='comments'><p>x</p></div>", "<!-- <p>x</p> -->"]
    for _ in range(300):
        blocks = [f"Block {k} of {rng.random()}" for k in range(rng.randrange(1, 12))]
        body = "".join(rng.choice(["<p class='{0}'>{1}</p>", "<h2 id='{0}'>{1}</h2>", "<div id={0}>{1}</div>", "<p class={0}>{1}"])
                       .format(rng.choice(names), b.replace(" of ", rng.choice([" of ", "\n <b>of</b>\t", " <i>of</i> "])))
                       + rng.choice([*noise, "", ""]) for b in blocks)
        assert page_text(f"<nav>x</nav><article>{body}</article><footer>x</footer>") == "\n".join(blocks)


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<a='", "<p>", "<b>", "<svg>", "</b>", "<!--", "<b><p></i>"])
def test_many_unclosed_tags_take_little_time(piece):
    start = time.process_time()
    page_text("<p>Text</p>" + piece * 40_000 + '"')
    assert time.process_time() - start < 5


def test_site_template_goes_by_repetition_and_copies_do_not_count(spark):
    box = "<div><p>Follow our site for more.</p></div>"
    rows = [(k, f"https://a.example/{k}", f"<body>{box}<div><p>Story number {k}.</p></div></body>", "x") for k in range(8)]
    rows += [(20 + k, "https://b.example/", "<body><div><p>Same page.</p></div></body>", "x") for k in range(8)]
    rows += [(40, None, None, None), (41, "no address", "<p>Text", "x")]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    got = {r.page_id: r for r in out.collect()}
    assert len(got) == len(rows)
    assert all(got[k].text == f"Story number {k}." for k in range(8))
    assert all(got[20 + k].text == "Same page." for k in range(8))
    assert (got[40].text, got[40].n_chars, got[41].text, got[41].n_chars) == ("", 0, "Text", 4)


def test_copied_pages_and_large_hosts_keep_no_template(spark):
    box = "<div><p>Follow our site for more.</p></div>"
    page = lambda k, extra="": f"<head><script>track({k})</script></head><body>{extra}<div><p>Story {k}.</p></div></body>"
    copied = [(k, "https://a.example/", page(min(k, 8), box)) for k in range(108)]
    large = [(1000 + k, "https://b.example/", page(k, box if k < 30 else "")) for k in range(600)]
    shared = "<article><div><p>One story.</p></div></article>"
    same = [(2000 + k, "https://c.example/", f"<body><p>Page {k}</p>{shared}</body>") for k in range(40)]
    out = extract_main_text(spark.createDataFrame(copied + large + same, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert all(got[k] == f"Story {min(k, 8)}." for k in range(108))
    assert all(got[1000 + k] == f"Story {k}." for k in range(600))
    assert all(got[2000 + k] == "One story." for k in range(40))
