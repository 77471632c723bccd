import itertools
import random
import time

import pytest

from adfunnel.llm.page_text import extract_pages, extract_text, minimum_cut

LONG = "This paragraph tells the story at some length, with many plain words and no links at all in it."


def cost(side, gains, edges):
    kept = sum(-g if s and g < 0 else g if not s and g > 0 else 0 for s, g in zip(side, gains))
    return kept + sum(w for i, j, w in edges if side[i] != side[j])


def test_cut_is_the_cheapest_of_all_labellings():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 9)
        gains = [rng.randrange(-6, 7) / 2 for _ in range(n)]
        edges = [(i, j, rng.randrange(1, 6) / 2) for i, j in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        best = min(cost(side, gains, edges) for side in itertools.product([True, False], repeat=n))
        assert abs(cost(minimum_cut(gains, edges), gains, edges) - best) < 1e-6


# Made-up pages, some of them broken on purpose.
@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""), ("<script>var t='</p>';</script>", ""),
    (f"<title>T</title><body><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><article><h1>Head &amp; line</h1><p><b>{LONG}<br><p>Of.</article><footer>&copy; {LONG}</footer>",
     f"Head & line\n{LONG}\nOf."),
    (f"<header>{LONG}</header><main><p>{LONG}</p><aside>{LONG}</aside><form>{LONG}</form><p>a\n  b&nbsp;c</p></main>", f"{LONG}\na b c"),
    (f"<div class='top-menu'><p>{LONG}</div><div id=content><p>{LONG}</p><p>Short one.</p><p>{LONG}</p></div><div class=comments><p>{LONG}</div>", f"{LONG}\nShort one.\n{LONG}"),
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><section class='comment-list'><p>{LONG}</p></section></article>", f"Title\n{LONG}"),
    (f"<article><p>{LONG} &am", f"{LONG} &am"), (f"<head><body><article><p>{LONG}", LONG), (f"<h1>A heading</h1><p>{LONG}</p><p>See <a href=/>the archive</a></p>", f"A heading\n{LONG}"),
    (f"<head><title>T</title><p>{LONG}", LONG), (f"<head><title>T</title><meta name=a>{LONG}", LONG),
    (f"<article><p>{LONG} <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math></p></article>", f"{LONG} x=1"),
    (f"<!-- ad --><div class=ad>{LONG}</div><article>{LONG}", LONG),
])
def test_pages(html, text):
    assert extract_text(html) == text


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "elementor-widget elementor-widget-text-editor"])
def test_layout_names_cost_nothing(name):
    assert extract_text(f"<div class='{name}'><p>{LONG}</p></div>") == LONG
    assert extract_text(f"<article><div class=post-header><h1>Title</h1></div><div class='{name}'><p>{LONG}</p></div></article>") == f"Title\n{LONG}"


def test_long_text_and_articles_outweigh_a_hint():
    text = " ".join([LONG] * 5)
    assert extract_text(f"<div class=widget><p>{text}</p></div>") == text
    assert extract_text(f"<div class=sidebar><article><p>{LONG} {LONG}</p><p>{LONG}</p></article></div>") == f"{LONG} {LONG}\n{LONG}"
    assert extract_text(f"<main><article><p>{LONG}</p><div class=comments><p>{LONG}</p></div></article></main>") == LONG
    assert extract_text(f"<div class=sidebar><p><a href=/>{text}</a></p></div>") == ""


def test_many_undecided_blocks_end_soon():
    rng = random.Random(4)
    start = time.time()
    extract_text("".join(f"<p>{'word ' * rng.randrange(1, 13)}<a>{'link ' * rng.randrange(4)}</a></p>" for _ in range(40_000)))
    gains = [rng.uniform(-1, 1) for _ in range(40_000)]
    minimum_cut(gains, [(i, i + step, 0.7) for step in (1, 2) for i in range(40_000 - step)])
    assert time.time() - start < 30


def test_very_long_page():
    html = "<article>" + f"<p>{LONG}</p><p>x</p>" * 20_000 + "</article>"
    assert extract_text(html).count("\n") == 39_999
    assert extract_text("<div>" * 3000 + LONG) == LONG


def test_table_of_pages(spark):
    rows = [(1, "u", f"<p>{LONG}", "t"), (1, "u", f"<p>{LONG}", "t"), (None, None, None, "t")]
    out = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((str(r.row.page_id), r.text, r.row.text) for r in out) == [("1", LONG, "t"), ("1", LONG, "t"), ("None", "", "t")]
    assert extract_pages(spark.createDataFrame([], "page_id long, html string")).count() == 0
