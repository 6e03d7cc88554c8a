"""Main text of pages made up for the test."""

import random
from collections import defaultdict

import numpy as np

from campuslake.llm import html_text
from campuslake.llm.html_text import blocks_of, extract_text, repeated_words


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def texts(spark, pages, **options):
    frame = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_text(frame, **options).orderBy("page_id").collect()]


def test_parts_beside_the_article_are_left_out(spark):
    page = """<!DOCTYPE html><html><head><title>No title</title><style>p{x}</style><script>var t="</p><article>no";</script></head>
      <body class="has-sidebar"><header><p>Site</p></header><nav><ul><li><a href=/a>Home<li><a href='/b'>News</ul></nav><!-- <p>no</p> -->
      <div class="cookie-notice"><div>We use</div> cookies</div><div role="banner">no</div>
      <article class="post comments-open"><header><h1>A &amp; B &lt;3</h1></header><p title="a > b">One<br>line&nbsp;of
      <b>bo</b>ld <i>text</i><p class="ad">Buy<p>Two</p><aside>side</aside><form><label>Name</label><textarea><p>x</textarea></form>
      <div class="no-sidebar"><blockquote>Three &eacute;&#33;</blockquote></div><section id="comments"><article>Nice!</article></section><footer>By me</footer></article>
      <div>Read also</div><footer>&copy; us</footer>"""
    main = "<main><h1>Head</h1><p>Body text <a href=x>link</a></p><nav>no</nav></main><p>outside</p>"
    got = texts(spark, [("http://a.example/1", page), ("http://b.example/1", main), ("http://b.example/2", None), (None, ""), ("x", "<article></article>"), ("y", "<p>plain words"), ("z", "<a b='")])
    assert got == ["A & B <3\n\nOne line of bold text\n\nTwo\n\nThree é!", "Head\n\nBody text link", "", "", "", "plain words", ""]


def test_shared_text_of_a_host_goes_where_no_element_tells(spark):
    rng = random.Random(1)
    menu, notice, quote = words(rng, 12), words(rng, 20), words(rng, 60)
    own = [[words(rng, 30), words(rng, 25)] for _ in range(40)]
    page = lambda a, b: f"<div>{menu}</div><div>{a}</div><div>{notice}</div><div>{b}</div>"
    pages = [("http://a.example/x", page(*o)) for o in own] + [("http://b.example/x", page(*own[0]))]
    pages += [("http://a.example/copy", page(*own[1]))] * 3  # copies keep their text
    pages += [("http://c.example/1", f"<article><p>{quote}<p>{words(rng, 9)}</article>") for _ in range(5)]
    got = texts(spark, pages)
    assert got[:40] == ["\n\n".join(o) for o in own]
    assert got[40] == "\n\n".join([menu, own[0][0], notice, own[0][1]])  # the only page of its host
    assert got[41:44] == ["\n\n".join(own[1])] * 3
    assert all(t.startswith(quote) for t in got[44:])  # a passage inside an article is no template
    assert texts(spark, pages, size=20_000)[:40] == got[:40]  # a host spread over several arrays


def test_texts_do_not_depend_on_how_a_host_is_dealt(spark):
    rng = random.Random(4)
    own = [words(rng, 30) for _ in range(30)]
    notices = [words(rng, 20) for _ in range(15)]  # each on two pages, which mostly lie in different arrays
    pages = [("http://a.example/", f"<div>{o}</div><div>{notices[i // 2]}</div>") for i, o in enumerate(own)]
    assert texts(spark, pages) == own
    assert texts(spark, pages, size=1000) == own


def test_teasers_go_and_the_article_stays(spark):
    rng = random.Random(2)
    teasers = [words(rng, 15) for _ in range(3)]
    own = [words(rng, 30) for _ in range(8)]
    pages = [("http://a.example/", f"<article>{o}</article>" + "".join(f"<article>{t}</article>" for t in teasers)) for o in own]
    assert texts(spark, pages) == own


def test_repeated_words_equal_a_plain_search():
    rng = random.Random(3)
    for share in (0.0, 0.5):
        pages = [[rng.choice("ab") for _ in range(rng.randint(0, 40))] for _ in range(12)]
        bodies = [rng.randint(0, 6) for _ in pages]
        found = defaultdict(set)
        for page, body in zip(pages, bodies):
            for i in range(len(page) - html_text.RUN + 1):
                found[tuple(page[i:i + html_text.RUN])].add(body)
        least = max(2, share * len(set(bodies)))
        for page, covered in zip(pages, repeated_words(pages, bodies, share)):
            expected = np.zeros(len(page), bool)
            for i in range(len(page) - html_text.RUN + 1):
                if len(found[tuple(page[i:i + html_text.RUN])]) >= least:
                    expected[i:i + html_text.RUN] = True
            assert (covered == expected).all()
    assert repeated_words([], [], 0.1) == []


def test_odd_pages(spark):
    assert blocks_of("<div>" * 50_000 + "deep")[0][2] == "deep"
    assert len(blocks_of("<p>x" * 100_000)) == 100_000
    assert blocks_of("<b \"'" * 50_000) == blocks_of("<!--") == blocks_of("<script>") == []
    schema = "page_id long, url string, html string, text int, c0 string"
    frame = spark.createDataFrame([(1, "u", "<p>a b", 5, "k")] * 3 + [(None, None, None, None, None)], schema)
    rows = extract_text(frame).collect()
    assert sorted((r.page_id or 0, r.c0 or "", r.text) for r in rows) == [(0, "", "")] + [(1, "k", "a b")] * 3
    assert extract_text(frame.limit(0)).count() == 0
