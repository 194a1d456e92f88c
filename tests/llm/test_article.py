"""Main text of pages; all pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from claimlens.llm import article
from claimlens.llm.dom import elements, parse
from claimlens.llm.page_layouts import OTHER_LETTERS, Page

TEXT = "The mill stands by the river, and people still bring their corn to it in autumn."


@pytest.fixture(scope="module")
def rules(spark):
    return article.learn_margins(spark)


def test_blocks_and_references(rules):
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- note -->
        <div class="ad">Buy now.</div><article><h1>A &amp; B</h1><p><b>{TEXT}<br><p>One
          two&nbsp;&#233;<i>n</i>d</p></article><footer>&copy; site</footer></body></html>"""
    assert article.main_texts([page], rules) == [f"A & B\n{TEXT}\nOne two \u00e9nd"]


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><body>", "<html><head><title>T</title><meta charset=utf-8>", "<head><style>p{}</style>\n</head>",
    "<title>T</title>", "<html><head><noscript><img src=x></noscript><link href=y><body class=page>"])
def test_head_and_body_tags_may_be_left_out(rules, start):
    assert article.main_texts([f"{start}<article><h1>Mill</h1><p>{TEXT}</article>"], rules) == [f"Mill\n{TEXT}"]


def test_text_ends_an_open_head():
    root = parse(f"<html><head><title>T</title>\n{TEXT}")
    assert article.text_of(root, [True] * len(elements(root))) == TEXT


@pytest.mark.parametrize("extra", [
    '<aside class="sidebar"><h3>More</h3><p>Read this other story.</p></aside>',
    '<div class="cookie-notice"><p>We use cookies, as all sites do.</p></div>',
    "<form><label>Your name</label><input><button>Send</button></form>",
    f'<section class="comments"><div><b>Ann</b><p>{TEXT}</p></div><div><b>Bob</b><p>I agree, it is so.</p></div></section>',
    '<header><a href="/">Site</a></header>'])
def test_other_parts_are_left_out(rules, extra):
    page = "<body>{}<article><h1>Mill</h1><p>" + TEXT + "</p></article>{}</body>"
    assert article.main_texts([page.format(extra, ""), page.format("", extra)], rules) == [f"Mill\n{TEXT}"] * 2


@pytest.mark.parametrize("frame", [
    '<form id="page" method="post">{}</form>', '<div class="wrap has-sidebar">{}</div>', '<div class="with-header no-footer">{}</div>'])
def test_frames_around_the_whole_page(rules, frame):
    inside = f"""<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
        <article><h1>Mill</h1><p>{TEXT}</p><p>{TEXT}</p></article><footer>Imprint</footer>"""
    assert article.main_texts([f"<body>{frame.format(inside)}</body>"], rules) == [f"Mill\n{TEXT}\n{TEXT}"]


def test_deep_nesting_takes_linear_time():
    start = time.perf_counter()
    nodes = elements(parse("<div>" * 100_000 + TEXT))
    assert len(nodes) == 100_001 and time.perf_counter() - start < 10


def test_unseen_layouts(rules):
    right = total = 0
    for seed in range(10_000, 10_200):
        page = Page(seed)
        html = page.html()
        want = article.text_of(root := parse(html), _with_own_text(elements(root)))
        right += article.main_texts([html], rules) == [want]
        total += 1
    assert right / total > 0.85


def _with_own_text(nodes):
    kept = [False] * len(nodes)
    for node in reversed(nodes):
        own = "".join(c for c in node.children if isinstance(c, str))
        kept[node.order] |= bool(own.strip()) and not any(x in own for x in OTHER_LETTERS)
        if node.parent and kept[node.order]:
            kept[node.parent.order] = True
    return kept


def test_kept_elements_have_kept_parents(rules):
    for seed in range(20_000, 20_040):
        nodes = elements(parse(Page(seed).html()))
        kept = article.kept_nodes(nodes, article.node_margins(article.node_features(nodes), rules))
        assert all(kept[n.parent.order] for n in nodes if n.parent and kept[n.order])


def test_odd_pages(spark, rules):
    rows = [(1, None), (2, ""), (3, "<p>" + TEXT), (4, "<div>" * 3000 + TEXT), (5, "</p></div><<>&#0;"), (6, f"<article><p>{TEXT * 3000}</p>")]
    pages = spark.createDataFrame([(i, h, "x") for i, h in rows], "page_id long, html string, text string")
    got = {r.page_id: r for r in article.extract_articles(pages, rules, ["page_id"]).collect()}
    assert got[1].text == got[2].text == "" and got[1].n_chars == 0
    assert got[3].text == TEXT and got[6].n_chars == len(TEXT) * 3000
    assert article.extract_articles(pages.limit(0), rules, ["page_id"]).count() == 0
