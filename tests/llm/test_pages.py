"""Article extraction and web archives, on pages made up for each test."""

import io
import zipfile

import pyarrow as pa
import pytest

from vitrine.llm import archives, web_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Head {0}</h1></header><p>One &amp; <b>two</b>
 three<br>four<p>Five {0}</p><aside>Read more</aside><div class="ad">Buy</div><ul><li>x</li><li>y</li></ul></article>
<section id="comments"><p>First!</p></section><form><p>Mail</p></form><footer>&copy; us</footer>"""
TEXT = "Head {0}\n\nOne & two three four\n\nFive {0}\n\nx\n\ny"


def pages_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")


def test_article_text(spark):
    rows = [(k, f"http://a.example/{k}", PAGE.format(k), "t", "h") for k in range(6)]
    plain = "<div class=top><a href=/>Home</a></div><div id=content><p>{0}</p><p>More {0}</p></div><div class=footer>f</div>"
    rows += [(10 + k, "http://b.example/", plain.format("word " * (k + 20)), "t", "h") for k in range(3)]
    rows += [(20, None, None, "t", "h"), (21, "http://a.example/", "", "t", "h"), (22, "no url", "<p>cut &am", "t", "h")]
    found = {r.page_id: r[1] for r in web_pages.main_texts(pages_table(spark, rows)).selectExpr("row.page_id", "text").collect()}
    assert all(found[k] == TEXT.format(k) for k in range(6))
    assert found[10] == ("word " * 20).strip() + "\n\nMore " + ("word " * 20).strip()
    assert found[20] == found[21] == "" and found[22] == "cut &am"
    assert web_pages.main_texts(pages_table(spark, [])).collect() == []


def test_labels_around_an_article_do_not_set_it_apart(spark):
    page = """<div id="page" class="site no-header"><div class="menu">Home</div><main><h1>Site</h1><div class="content has-sidebar">
<article><p>The text of article {0}</p><div class="share">Share</div></article><div class="related"><article><p>Another</p></article></div>
</div></main><div id="comments"><article><p>First! {0} And a comment that is longer than the article</p></article></div></div>"""
    teaser = """<main><div class="related"><article><p>Another</p></article></div><p>Long text of page {0}</p></main>"""
    rows = [(k, "http://a.example/", page.format(k), "t", "h") for k in range(3)] + [(9, "http://b.example/", teaser.format(9), "t", "h")]
    found = {r.page_id: r[1] for r in web_pages.main_texts(pages_table(spark, rows)).selectExpr("row.page_id", "text").collect()}
    assert found == {**{k: f"Site\n\nThe text of article {k}" for k in range(3)}, 9: "Long text of page 9"}


@pytest.mark.parametrize("n_pages", [19, 20])
def test_headings_that_all_articles_share_stay(spark, n_pages):
    page = "<article><h2>Ingredients</h2><p>Flour and {0} eggs</p></article>"
    rows = [(k, "http://a.example/", page.format(k), "t", "h") for k in range(n_pages)]
    found = {r.page_id: r[1] for r in web_pages.main_texts(pages_table(spark, rows)).selectExpr("row.page_id", "text").collect()}
    assert found == {k: f"Ingredients\n\nFlour and {k} eggs" for k in range(n_pages)}


def test_streams_align_into_one_wrapper():
    show = lambda n: n[0] + ("(" + " ".join(map(show, n[2])) + ")" if n[2] else "") + n[1]
    a, b = (web_pages.wrapper(x) for x in ("<div><h1>a</h1><p>b</p></div>", "<div><h1>c</h1><ul><li>d<li>e</ul><p>f</p><p>g</p></div>"))
    assert show(web_pages._merge(a, b)) == "(div(h1(#) ul(li(#+))? p(#+)))"


def test_archived_pages_come_back(spark):
    rows = [(1, "http://a/ b", "<p>x</p>", "", ""), (2, None, "<p>x</p>", "", ""), (3, "u", "é" * 70000, "", ""),
            (4, "u", None, "", ""), (5, "u", "", "", ""), (6, "u", "<p>x</p>", "", "")]
    found = {r.page_id: r for r in archives.archived(pages_table(spark, rows)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), 6: ("response", None)}
    assert found[3].payload_bytes == 140000 and found[3].payload.decode() == rows[2][2]
    assert found[1].payload_digest == archives.base32_sha1(b"<p>x</p>") and found[5].payload_bytes == 0
    assert archives.archived(pages_table(spark, [])).collect() == []


@pytest.mark.parametrize("limit", [1 << 40, 10])
def test_stored_members_are_located(monkeypatch, limit):
    # With a limit of 10 bytes, every size and place is written in ZIP64 form.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for k in range(5):
            package.writestr(f"m{k}", b"%d" % k * 50)
        package.writestr("packed", b"z" * 999, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    file = pa.BufferReader(out.getvalue())
    where = archives.members(file)
    assert sorted(where) == [f"m{k}" for k in range(5)]
    assert all(file.read_at(m.size, m.start) == name[1:].encode() * 50 for name, m in where.items())
