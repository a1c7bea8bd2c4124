import time

import pytest

from layerflow.llm.wrappers import align, blocks, content_places, main_text, page_wrapper

# invented pages of one site
PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p {{}}</style><script>var t="</p><p>no</p>";</script></head>
<body><div class="cookie-notice">We use cookies</div><header><a href="/">Home</a></header><nav><ul><li>One</li><li>Two</li></ul></nav>
<!-- <p>hidden</p> --><article><h1>Title&nbsp;{n}</h1><p>First <b>bo</b>ld<br>line {n} &amp; more<p>Second
 {n}</p>{extra}<p>All rights reserved</p><section id="comments"><p>Reader {n}</p></section></article>
<aside><p>Side {n}</p></aside><form><p>Your name</p></form><footer>&copy; site</footer>"""


def page(n, extra=""):
    return PAGE.format(n=n, extra=extra)


def test_repeats_fold_and_parts_of_some_pages_become_optional():
    found = page_wrapper([(p, p) for p in "a b c b c b c d d e".split()])
    assert [(p.slots, p.repeated) for p in found] == [
        (("a",), False), (("b", "c"), True), (("d",), True), (("e",), False)]
    other = page_wrapper([(p, "other") for p in "a d x e".split()])
    merged = align(found, other)
    assert [(p.slots, p.optional) for p in merged] == [
        (("a",), False), (("b", "c"), True), (("d",), False), (("x",), True), (("e",), False)]


def test_main_text(spark):
    quote = "<blockquote><p>Quoted</p></blockquote>"
    rows = [(n, "http://site.example/%d" % n, page(n, quote if n == 2 else "")) for n in range(5)]
    rows += [(7, "http://site.example/7", None), (8, None, ""), (9, "http://plain.example/", "Just <i>te</i>xt &lt;3 <div>more"),
             (9, "http://plain.example/", "Just <i>te</i>xt &lt;3 <div>more"), (None, "http://site.example/x", "<p>cut <b")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in main_text(pages).collect()]
    texts = {k: t for k, t, _ in got}
    assert len(got) == len(rows) and all(n == len(t) for _, t, n in got)
    assert texts[1] == "Title 1\nFirst bold line 1 & more\nSecond 1\nAll rights reserved"
    assert texts[2].splitlines()[3] == "Quoted"
    assert texts[7] == texts[8] == "" and texts[9] == "Just text <3\nmore"
    assert main_text(pages.limit(0)).count() == 0


def test_names_of_the_whole_page_or_article_do_not_hide_it(spark):
    page = ('<html class="no-js login"><body class="has-sidebar"><main id="search"><article class="post comments-open"><p>Text {0}</p>'
            '<article class="comment"><p>Reader {0}</p></article></article></main><div class="sidebar"><p>Side {0}</p></div>')
    pages = spark.createDataFrame([(n, "http://a.example/", page.format(n)) for n in range(4)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == {n: f"Text {n}" for n in range(4)}


def host_places(pages):
    wrapper = []
    for found in pages:
        wrapper = align(wrapper, page_wrapper(found)) if wrapper else page_wrapper(found)
    return content_places(wrapper)


def test_copies_of_an_article_do_not_make_its_texts_a_template():
    copy = [("article/h1", "Title"), ("article/p", "One"), ("article/p", "Two")]
    assert host_places([[*copy, ("aside/p", f"Side {n}")] for n in range(5)]) == ["article/h1", "article/p"]
    others = [[("article/h1", f"t{n}"), ("article/p", f"p{n}")] for n in range(200)]
    quoted = [("article/h1", "t"), ("article/h2", "Part"), ("article/p", "p")]
    assert "article/h2" in host_places([*others, *[quoted] * 4])
    some = [[("article/h1", f"u{n}"), ("article/h2", "Part"), ("article/p", "p")] for n in range(4)]
    assert "article/h2" in host_places([*some, *others])


def test_a_changeless_place_belongs_to_the_template():
    wrapper = []
    for n in range(4):
        found = page_wrapper([("article/h1", f"t{n}"), ("article/p", f"p{n}"), ("article/div", "Subscribe now")])
        wrapper = align(wrapper, found) if wrapper else found
    assert content_places(wrapper) == ["article/h1", "article/p"]
    assert list(blocks(None)) == []


def test_every_page_counts_for_what_most_pages_share(spark):
    """130 of 250 invented pages have the same line; whichever 64 of them were looked at, it is one of the template."""
    for shared, kept in ((130, False), (120, True)):
        for start in range(0, 2000, 250):
            found = [[("article/h1", f"t{n}"), ("article/p", f"p{n}"), *[("article/div", "Subscribe now")] * (n < start + shared)]
                     for n in range(start, start + 250)]
            assert ("article/div" in host_places(found)) == kept, (shared, start)
    page = "<article><h1>Title {0}</h1><p>Text {0}</p>{1}</article>"
    texts = texts_of(spark, *[page.format(n, "<div>Subscribe now</div>" * (n < 130)) for n in range(250)])
    assert not any("Subscribe" in t for t in texts) and len(texts) == 250


def texts_of(spark, *pages):
    rows = spark.createDataFrame([(n, "http://b.example/", p) for n, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in sorted(main_text(rows).collect())]


def test_pages_of_one_host_with_and_without_an_article(spark):
    assert texts_of(spark, *[f"<body><article><p>In {n}</p></article><p>After {n}</p>" for n in range(3)],
                    "<body><div><p>Plain</p></div>") == ["In 0", "In 1", "In 2", "Plain"]


@pytest.mark.parametrize("name", ["market-share", "search-engine-history", "no-sidebar", "post-with-comments", "login-guide"])
def test_names_that_only_contain_a_side_word(name):
    assert host_places([list(blocks(f'<article><section class="{name}"><p>Text {n}</p></section></article>')) for n in range(4)])


@pytest.mark.parametrize("name", ["related-posts", "cookie_notice", "site-header", "share", "comments-area", "comment-12"])
def test_names_of_what_stands_beside_the_text(name):
    assert not host_places([list(blocks(f'<div class="{name}"><p>Text {n}</p></div>')) for n in range(4)])


def test_titles_and_shared_headings_stay(spark):
    page = ('<header class="site-header"><p>Site</p></header><article><header class="entry-header"><h1>Title {0}</h1></header>'
            '<h2>Summary</h2><p>Text {0}</p><div>Subscribe now</div></article>')
    assert texts_of(spark, *map(page.format, range(4))) == [f"Title {n}\nSummary\nText {n}" for n in range(4)]


def test_broken_pages_are_read_in_one_go():
    assert [text for _, text in blocks("<p>Text</p><script>var x = '<p>no</p>'; //")] == ["Text"]
    for part in ("<x", "<x a=\"", "<!", "<", "<svg>", "<a b='c' ", "<p \"'"):
        start = time.perf_counter()
        list(blocks(part * (1_000_000 // len(part))))
        assert time.perf_counter() - start < 10, part
