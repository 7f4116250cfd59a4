"""Main text of pages: exact marginals, layouts the model was not trained on, and stored pages. All pages are made up for the tests."""

import html
import itertools
import re

import pytest

from barsmith.llm.html_text import Extractor, main_text, page_texts, parse, train
from barsmith.llm.labelled_pages import labelled_pages

PARAGRAPH = "Over the last ten years the valley has seen more rain than ever, and farmers there have begun to change what they grow. "


@pytest.fixture(scope="module")
def extractor():
    return Extractor(train(labelled_pages()))


def test_messages_give_the_exact_marginals(extractor):
    elements, _ = parse('<body><div class=menu><p>One two</p></div><div id=main><p>Three four five six</p><ul><li>a</ul></div>')
    m, odds = extractor.model, [extractor._odds(e) for e in elements]
    total, weight = 0.0, [0.0] * len(elements)
    for states in itertools.product((True, False), repeat=len(elements)):
        w = m.root if states[0] else 1 - m.root
        for i, s in enumerate(states):
            if i:
                up = m.under_main if states[elements[i].parent] else m.under_other
                w *= up if s else 1 - up
            w *= odds[i] if s else 1
        total += w
        weight = [a + w * s for a, s in zip(weight, states)]
    assert extractor.marginals(elements) == pytest.approx([w / total for w in weight])


@pytest.mark.parametrize("page,expected", [
    (f"<div id=top class=site-nav><a href=/>Start</a> <a href=/b>Blog</a></div><div class='post-body'><h2>Rain</h2><p>{PARAGRAPH}<p>It&nbsp;rained &amp; rained<b>.</b></div>"
     f"<div class='comments-area'><p>{PARAGRAPH}</p></div><footer>Imprint</footer>", f"Rain {PARAGRAPH}It rained & rained."),
    (f"<html><body><header><h1>Valley Times</h1></header><main><article><h1>Rain</h1><p>{PARAGRAPH * 2}</p><aside><p>Read this too</p></aside></article></main></body>",
     f"Rain {PARAGRAPH * 2}"),
    (f"<!doctype html><html><head><meta charset=utf-8><title>Valley</title><style>p {{ color: red }}</style><link rel=icon href=/i><body><article><h1>Rain</h1><p>{PARAGRAPH * 2}</article>",
     f"Rain {PARAGRAPH * 2}"),
    ("", ""), ("<script>if (a < b) { x = '<p>no</p>' }</script>", ""), ("<nav>Home</nav>", ""),
])
def test_pages_of_other_layouts(extractor, page, expected):
    assert extractor.text(page) == expected.strip()


MENU, FOOTER = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>", "<footer>&copy; 2020 Example</footer>"


@pytest.mark.parametrize("page,expected", [
    ("text<br><br>text", "text text"), ("It rained all day.", "It rained all day."), (f"<body>{PARAGRAPH * 3}</body>", PARAGRAPH * 3),
    (f"<h1>Rain</h1><p>{PARAGRAPH}</p>", f"Rain {PARAGRAPH}"), ("<article><p>It rained.</p></article>", "It rained."), (f"{MENU}<p>{PARAGRAPH}</p>{FOOTER}", PARAGRAPH),
    (f"{MENU}<h1>Rain</h1><p>{PARAGRAPH}</p><p>It rained.</p>{FOOTER}", f"Rain {PARAGRAPH}It rained."),
    (f"{MENU}<div><p>It rained.</p></div>{FOOTER}", "It rained."), (f"{MENU}It rained all day.{FOOTER}", "It rained all day."), (MENU + FOOTER, ""),
    (f"<p>Rain</p><svg width=1 /><p>{PARAGRAPH}</p><svg><text>no</text></svg>", f"Rain {PARAGRAPH}"), ("<table><tr><td>a</td><td>b</td></tr></table>", "a b"),
])
def test_plain_and_short_pages(extractor, page, expected):
    assert extractor.text(page) == expected.strip()


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "<p " * 100_000, "z"), (3, "<<<>>> &#xZZ; </p></div>", None),
                                   (4, "<div>" * 3000 + "deep", "d"), (5, f"<article><p>{PARAGRAPH * 5000}</p></article>", "l")], "page_id long, html string, text string")
    out = main_text(pages)
    texts = [r.main_text for r in out.collect()]
    assert out.columns == [*pages.columns, "main_text"] and texts[:2] == ["", ""] and len(texts[-1]) == len(PARAGRAPH) * 5000 - 1
    assert main_text(pages.limit(0)).count() == 0


def test_stored_pages_give_their_articles(spark, data_root):
    """These pages mark their article, which the model must find from all its evidence, whole and alone."""
    rows = page_texts(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"), "page_id").collect()
    for r in rows:
        article = re.search(r"<article>(.*?)(?:</article>|<footer|\Z)", r.html, re.S)
        expected = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", article[1]))).split())
        assert (r.text, r.n_chars) == (expected, len(expected))
