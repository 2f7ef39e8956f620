"""URL rules, page text and exact search on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from callscope.llm.exact_search import top_k
from callscope.llm.main_text import extract_main_text, main_text
from callscope.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def expected_verdict(url):
    host, _, path = "", "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_equal_brute_force(spark):
    urls = [None, "", "no scheme", "http://", "http://net", "http://a.NET/x", "http://xnet/", "http://www.example.net/en/a?b#c",
            "http://example.net/e", "https://example.com/de/", "https://example.com/de", "https://a.b.org/fr/x/y", "x://y.org?/fr/",
            "http://example.net/en/a://b", "http://a.net/" + "long/" * 20_000] * 2
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: expected_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_page_text_is_the_article(spark):
    article = ["A headline &amp; more", "The first   paragraph, with <b>bold</b> words\n and a comma.", "The second one is longer; it ends here."]
    page = (
        "<html><head><title>t</title><script>var a = '<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        f"<article><h1>{article[0]}</h1><p>{article[1]}</p><p>{article[2]}</p></article>"
        "<div class='comments'><p>Nice text, thank you for it, really.</p></div><footer>Imprint</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<>&#x;<p")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == (
        "A headline & more\n\nThe first paragraph, with bold words and a comma.\n\nThe second one is longer; it ends here."
    )
    assert found[2] == found[3] == "" and found[4] is not None
    assert extract_main_text(pages.limit(0)).count() == 0


def test_page_text_keeps_an_article_in_two_parts():
    long = [f"Paragraph {i} of the first part, which is long; it has marks, too, and many words to read." for i in range(20)]
    end = ["How it ended", "The closing part stands in an element of its own, beside the first one, and is short."]
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in long)}</div><div><h2>{end[0]}</h2><p>{end[1]}</p></div></body>"
    assert main_text(page) == "\n\n".join(long + end)


def test_page_text_keeps_parts_named_after_their_titles():
    text = [f"Paragraph {i} tells, at some length, what others have found; it has marks and many words." for i in range(6)]
    page = (
        f"<body><article><h1>Title</h1><p>{text[0]}</p><p>{text[1]}</p><h2 id='search-algorithms'>Search algorithms</h2><p>{text[2]}</p>"
        f"<section id='related-work'><h2><span id='related'>Related work</span></h2><p>{text[3]}</p><p>{text[4]}</p></section><p>{text[5]}</p>"
        "<div class='share'><ul><li><a href='/a'>Mail</a></li><li><a href='/b'>Print</a></li></ul></div></article></body>"
    )
    assert main_text(page).split("\n\n") == ["Title", *text[:2], "Search algorithms", text[2], "Related work", *text[3:]]


ARTICLE = [
    "How rivers move",
    "A river carries sand, gravel and mud; where it slows down, it drops them again.",
    "See the survey of 1911, which was the first, for more.",
    "Over the years, the outer bank is worn away, and the inner one grows.",
]
#: Made up for the test: a comment longer than the article.
COMMENT = "I have lived by this river for years, and I can tell you, it does move; nobody believed me, though. " * 6


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "outer",
    ["<div class='has-sidebar'>{}</div>", "<div class='page with-top-bar'>{}</div>", "<div id='content' class='sidebar'>{}</div>",
     "<form action='/all'><input name='state'>{}<label>Your name</label><select><option>one</option></select></form>"],
)
def test_page_text_is_exactly_the_article_in_common_layouts(tag, outer):
    title, first, second, third = ARTICLE
    body = (
        f"<{tag}><h1>{title}</h1><p>{first}</p><div class='ad-banner'><p>Buy boots, the best ones, now; they are cheap this week.</p></div>"
        f"<p>See the <a class='related' href='/s'>survey</a> of 1911,<script>var a;</script> which was the <svg><title>x</title></svg>first, "
        f"for more.</p><div class='notice'><p>We use cookies, as others do; by reading on, you agree to that.</p></div><p>{third}</p>"
        f"<section class='comments'><h2>Comments</h2><p>{COMMENT}</p></section></{tag}>"
    )
    page = f"<html><body><nav><a href='/'>Home</a></nav>{outer.format(body)}<footer>Imprint</footer></body></html>"
    assert main_text(page).split("\n\n") == ARTICLE


def test_page_text_is_the_article_even_if_an_advert_is_longer():
    page = f"<body><div class='ad'>{COMMENT}</div><article><h1>Short news</h1><p><b>Short news<br></article></body>"
    assert main_text(page) == "Short news\n\nShort news"


def test_exact_search_equals_brute_force(spark, monkeypatch):
    from callscope.llm import exact_search

    monkeypatch.setattr(exact_search, "CANDIDATES_PER_BLOCK", 37)
    monkeypatch.setattr(exact_search, "QUERIES_AT_ONCE", 3)
    rng = random.Random(1)
    vectors = {i: [rng.choice([-2, 0, 0, 1, 3]) for _ in range(6)] for i in range(200)}
    rows = [*vectors.items(), (500, None), (520, [1, None]), (None, [1] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()}
    expected = {}
    for q in range(0, 200, 20):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(scored[:7], 1)}
    assert found == expected
    repeated = table.union(spark.createDataFrame([(7, vectors[7])] * 50, table.schema))
    best = top_k(repeated, F.col("vec_id") == 7, k=3).collect()
    assert len(best) == 3 and all(r.vec_id != 7 for r in best)
    everything = [r.vec_id for r in top_k(repeated, F.col("vec_id") == 20, k=300).collect()]
    assert everything.count(7) == 51 and len(everything) == 249
    assert top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
