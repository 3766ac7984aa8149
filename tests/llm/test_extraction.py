"""Tests for text extraction. Pages are synthetic, handwritten to differ from the starter pages."""

import itertools

import numpy as np
import pytest

from tallywatch.llm.extraction import (
    extract_main_text,
    label_by_markup,
    starter_pages,
    train_content_model,
)
from tallywatch.llm.extraction.dom import parse
from tallywatch.llm.extraction.tree_model import Forest
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the eastern pier and locks."
SECOND_PARAGRAPH = "Engineers said that the new gates should last for at least forty years, given some care."
READER_COMMENT = (
    "I have lived here for decades, and nobody ever asked us what we think about this. "
    * 3
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'

LAYOUTS = {
    "tags": f"""<!DOCTYPE html><head><title>Site</title><script>a = "</p>"</script></head>
        <header><h1>The Daily Site</h1><nav>{MENU_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}<aside><p>{READER_COMMENT}</p></aside></article>
        <section id="comments">{f"<article><p>{READER_COMMENT}</p></article>" * 200}</section></main>
        <footer><p>&copy; The Daily Site. No part of it may be reproduced.</p></footer>""",
    "classes": f"""<div class="cookie-bar">We use cookies to improve your experience here.</div>
        <div id="topNav">{MENU_HTML}</div><div class="wrap has-sidebar"><div class="post-body">
        {ARTICLE_HTML}<div class="ad-slot">Buy two anchors and get the third one free, today only</div>
        <form><p>Get our newsletter every morning</p><button>Go</button></form></div>
        <div class="sidebar"><h3>About us</h3><p>{READER_COMMENT}</p></div></div>""",
    "unnamed": f"""<div class="x1">{MENU_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3>{MENU_HTML}</div></div><div class="x5">© 2024 The Site</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>© 2024 The Site</table>",
    "whole page in a form": f"<form><nav>{MENU_HTML}</nav><div id='content'>{ARTICLE_HTML}</div></form>",
    "misleading names": f"""<div class="modal"><div class="body"><p>{READER_COMMENT}</p></div></div>
        <div class="content-sidebar-wrap"><div class="content">{ARTICLE_HTML}</div>
        <aside><article><h2>Other story</h2><p>{READER_COMMENT}</p></article></aside></div>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(starter_pages(spark))


def extract_texts(model, *html_pages):
    result_df = extract_main_text(make_df("html string", zip(html_pages)), model)
    return [text for text, in rows(result_df, "text")]


def test_message_passing_matches_brute_force_enumeration():
    forest = Forest([parse("<div><p>a</p>b</div><p>c</p>"), parse("d")])
    nodes = np.arange(len(forest.parents))
    potentials = np.random.default_rng(21).normal(size=(len(nodes), 2, 2))
    weights = np.zeros_like(potentials)
    for states in itertools.product([0, 1], repeat=len(nodes)):
        indices = nodes, np.array([*states, 0])[forest.parents], list(states)
        weights[indices] += np.exp(potentials[indices].sum())
    pairwise_marginals, log_partition = forest.infer(potentials)
    assert log_partition == pytest.approx(np.log(weights[0].sum()))
    assert pairwise_marginals == pytest.approx(weights / weights[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert extract_texts(model, LAYOUTS[layout]) == [ARTICLE_TEXT]


def test_line_precision_and_recall_on_held_out_pages(spark, model):
    pages = rows(
        extract_main_text(starter_pages(spark, 300, seed=1), model), "main_text", "text"
    )
    expected, actual = (set("\n".join(texts).split("\n")) for texts in zip(*pages))
    assert len(expected & actual) >= 0.97 * max(len(expected), len(actual))


def test_parse_decodes_and_normalizes_text_blocks():
    html = """\ufeff<p> A&nbsp;&amp;\n\t<b>b</b>old&#x21; &lt;p&gt; <!-- gone --><p><i>open<br>next
        </span></div><![odd]><div hidden><p>gone</div><span style="display: none">gone</span>
        <svg><title>gone</title></svg><noscript><p>gone</p></noscript><ul><li>one<li>two &am"""
    expected_lines = ["A & bold! <p>", "open", "next", "one", "two &am"]
    assert [node.text for node in parse(html) if node.text] == expected_lines


def test_handles_edge_case_pages(model):
    paragraphs = [f"Line {n}." for n in range(20_000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>Nothing but this</footer>": "",
        f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>": "\n".join(
            paragraphs
        ),
        f"{'<div>' * 3_000}<article>{ARTICLE_HTML}": ARTICLE_TEXT,
    }
    assert extract_texts(model, *expected, *expected) == [*expected.values()] * 2
    assert extract_texts(model) == []
    df = with_conflicting_columns(make_df("html string, text int", [(ARTICLE_HTML, 1)]))
    assert_conflicting_columns_preserved(extract_main_text(df, model))


def test_markup_labels_only_pages_with_one_article():
    semantic_html = (
        f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<p class='ad'>Buy</p></article>"
    )
    pages_df = make_df(
        "html string",
        [(semantic_html,), (semantic_html * 2,), (ARTICLE_HTML,), (None,)],
    )
    assert dict(rows(label_by_markup(pages_df, 10))) == {
        semantic_html: ARTICLE_TEXT,
        semantic_html * 2: None,
    }
    assert extract_texts(
        train_content_model(label_by_markup(pages_df.limit(0), 10)), ARTICLE_HTML
    ) == [""]
