"""Main text and URL decisions on small pages made up for the tests."""

from __future__ import annotations

from basketlens.llm.main_text import extract_main_text
from basketlens.llm.queries import URL_RULES
from basketlens.llm.url_rules import judge_urls, page_links

PAGE_SCHEMA = "page_id long, url string, html string, host string, text string"
LONG = "A paragraph of the article that goes on for a while, &amp; then ends."


def _page(*paragraphs: str) -> str:
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        f"<div class='post-12 main'><h1>Title\n here</h1>{body}<div class='share-box'>Share</div></div>"
        "<div class=comments><p>A reader's comment that is much longer than the short article it stands under.</div>"
        "<div class='box'><p>Some other text of the site that is longer than a short article.</div><footer>&copy; us</footer>"
    )


def test_the_path_of_the_host_is_read_on_all_its_pages(spark):
    rows = [(i, "http://a.org/x", _page(LONG, LONG)) for i in range(3)]
    rows += [(3, "http://a.org/short", _page("Brief.")), (4, "http://a.org/null", None), (5, None, ""), (6, "u", "<p>a<br>b <")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], PAGE_SCHEMA)
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    line = LONG.replace("&amp;", "&")
    assert found == {
        0: f"Title here\n{line}\n{line}", 1: found[0], 2: found[0], 3: "Title here\nBrief.", 4: "", 5: "", 6: "a b <",
    }
    assert extract_main_text(pages.limit(0)).count() == 0


def test_rules_and_aliases(spark):
    link = '<head><link href="{}" rel=canonical></head><body>'
    rows = [
        (1, "http://Sub.EXAMPLE.com/en/a?b", None), (2, "http://www.example.com/en/", ""), (3, "http://x.net/fr", ""),
        (4, "http://x.net/fr/1", ""), (5, "http://alias.org/", link.format("http://x.net/fr/1")),
        (6, "http://second.org/", link.format("http://alias.org/")), (7, None, link), (8, "no scheme", link),
        (9, "http://clean.org/p#x", link.format("/q")),
    ]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], PAGE_SCHEMA)
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    assert {tuple(r) for r in judge_urls(pages, rules).collect()} == {
        (1, "sub.example.com", "/en/a", "example.com/en/", "block"),
        (2, "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (3, "x.net", "/fr", None, "allow"),
        (4, "x.net", "/fr/1", "net/fr/", "block"),
        (5, "alias.org", "/", None, "block"),
        (6, "second.org", "/", None, "block"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "clean.org", "/p", None, "allow"),
    }
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_link_targets_are_resolved_on_their_page(spark):
    page = "http://a.example/x/y/page.html?id=1/2#top"
    expected = {
        "next.html": "http://a.example/x/y/next.html",
        "../a": "http://a.example/x/a",
        "../../../a/./b?to=../c": "http://a.example/a/b?to=../c",
        "..": "http://a.example/x/",
        "?id=2": "http://a.example/x/y/page.html?id=2",
        "#end": "http://a.example/x/y/page.html?id=1/2#end",
        "/z": "http://a.example/z",
        "//b.example/z": "http://b.example/z",
        "go?to=http://b.example/": "http://a.example/x/y/go?to=http://b.example/",
        "https://b.example/z": "https://b.example/z",
    }
    rows = [(page, f'<link rel=canonical href="{target}"><body>') for target in [*expected, "mailto:a@b.example"]]
    rows.append(("http://c.example", '<meta http-equiv=refresh content="0; url=next.html"><body>'))
    found = page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted([*expected.values(), "http://c.example/next.html"])


def test_classes_that_say_what_an_element_has_keep_it(spark):
    article, side = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>", "<div class='{}'><p>Something else that readers may skip here.</p></div>"
    bodies = [
        "<body class='no-sidebar comments-open'><div>{}</div>",
        "<body id=menu><article class='post comments-open ad-free'>{}</article>",
        "<body><main class='with-navigation sidebar'>{}</main>",
        "<body><div class='content no-sidebar'>{}</div>",
        "<body><div class='ad-free hentry'>{}</div>",
    ]
    sides = "".join(side.format(name) for name in ("sidebar", "widget-area left-sidebar", "comment-list", "ad"))
    sides += "<article class=comment><p>A reader's comment under the article.</p></article>"
    pages = [(i, f"http://{i}.example/", body.format(article) + sides, "", "") for i, body in enumerate(bodies)]
    line = LONG.replace("&amp;", "&")
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)).collect()}
    assert found == {i: f"Title\n{line}\n{line}" for i in range(len(bodies))}
