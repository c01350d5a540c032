"""Tests for main text extraction. The pages and reader comments in this file are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from equipoise.llm.dom import Dom
from equipoise.llm.main_text import extract_main_text, fit_content_model
from equipoise.llm.page_examples import generate_example_pages
from equipoise.llm.page_features import PageForest
from equipoise.llm.tree_model import TreeModel, Trees, fit_tree_model
from equipoise.sources.datasets import read_dataset
from tests.llm.made_up import table, add_conflicting_columns
from tests.support import assert_same_rows, data_dir

FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first ferry left on time."
SECOND_PARAGRAPH = "Fishing boats will follow in spring, once the outer wall has been inspected and the lights work again."
READER_COMMENT = "I have lived by this harbour for thirty years and have never seen it in a better state than today."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>f &amp;lt; &#233;&#x1F600;",
            ["a bc d e", "f &lt; é😀"],
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no -->a<title>no</title>',
            ["a"],
        ),
        ("<div>a<p>b</div>c</p>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            '<p title="a>b">1 < 2 <span hidden>no</span><p style="display: none">no<P>c',
            ["1 < 2", "c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><select><option>no</select><svg/>d",
            ["a", "b", "c", "d"],
        ),
        ("<b><p>a</b>b</p><h1>c</h2>d<script>no", ["ab", "c", "d"]),
        ("a&#" + "9" * 5000 + ";<a href='", ["a�"]),
        (
            "<div> <ins class=adbox>a</ins><b class=drop>b</b>c <x-date>d</x-date></div>",
            ["a", "bc d"],
        ),
        (
            "<pre><span class=comment>a</span> b</pre><x-card><p>c</x-card>d",
            ["a b", "c", "d"],
        ),
    ],
    ids=range(9),
)
def test_parses_malformed_html_into_blocks(markup, blocks):
    assert [text for text in Dom(markup).texts if text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    edge_types = np.array([0, 0, 1, 1, 1, 0, 1])
    features = rng.normal(size=(7, 4))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    node_scores = features @ model.weights
    children = np.flatnonzero(parents >= 0)
    expected = np.zeros((7, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edge_scores = model.edges[
            edge_types[children], states[parents[children]], states[children]
        ]
        expected[np.arange(7), states] += np.exp(
            node_scores[np.arange(7), states].sum() + edge_scores.sum()
        )
    marginals, _ = model.marginals(
        Trees(parents, np.array([0, 1, 2, 2, 1, 0, 1]), edge_types), features
    )
    assert np.allclose(marginals, expected / expected.sum(axis=1, keepdims=True))


def test_fit_converges_to_penalised_likelihood_optimum():
    rng = np.random.default_rng(0)
    nodes = np.arange(300)
    trees = Trees(np.where(nodes % 3, nodes - 1, -1), nodes % 3, nodes % 2)
    features = rng.normal(size=(300, 4))
    labels = features[:, :3].argmax(axis=1)
    model = fit_tree_model(trees, features, labels, (2, 3), 0.5, 120)
    gradient = (
        features.T @ (model.marginals(trees, features)[0] - np.eye(3)[labels])
        + 0.5 * model.weights
    )
    assert np.abs(gradient).max() < 0.005 * np.abs(features.T @ np.eye(3)[labels]).max()


def extract_texts(spark, model, html_pages: list[str]) -> list[str]:
    pages_df = table(
        spark,
        [(page_id, "", markup) for page_id, markup in enumerate(html_pages)],
        "page_id",
        "url",
        "html",
    )
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


def test_extraction_matches_labels_on_held_out_pages(spark, content_model):
    held_out_pages = generate_example_pages(spark, 300, seed=1).collect()
    actual = set(
        "\n".join(
            extract_texts(spark, content_model, [row.html for row in held_out_pages])
        ).split("\n")
    )
    expected = {line for row in held_out_pages for line in row.text.split("\n")}
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_extracts_article_from_hand_written_layouts(spark, content_model):
    layouts = [
        f"<header><h1>Coast Post</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id=comments><h2>2 comments</h2><article><p>{READER_COMMENT}</article></section></main>"
        f"<aside><p>{READER_COMMENT}</aside><footer><p>&copy; Coast Post</footer>",
        f"<div class=cookieBanner><p>This site stores data on your device.</div><div id=nav>{MENU_HTML}</div>"
        f"<div class='page has-sidebar'><div class=post>{ARTICLE_HTML}<div class=ad-slot>Buy a boat today.</div></div>"
        f"<div class=comment-list><div><p>{READER_COMMENT}<p>{READER_COMMENT}<p>{READER_COMMENT}</div></div></div>",
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div><div>All rights reserved.</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
        f"<article>{ARTICLE_HTML}<form><p>Get our letter every week.<input><button>Go</button></form></article>"
        f"<section><div><p>{READER_COMMENT}</div><div><p>{READER_COMMENT}</div><div><p>{READER_COMMENT}</div></section>",
        f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML}<footer>Coast Post</footer>",
        ARTICLE_HTML,
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>Voices</h3><p><b>Ann</b> {READER_COMMENT}</div></div>",
        f"<table><tr><td>Coast Post<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>{READER_COMMENT}<tr><td>Printed by the sea</table>",
        f"<article><ins class=adsbygoogle>Buy a boat.</ins>{ARTICLE_HTML}<span class=ad>Buy a net.</span></article>",
        f"<site-nav>{MENU_HTML}</site-nav><app-story>{ARTICLE_HTML}</app-story><user-comments><p>{READER_COMMENT}</user-comments>",
        f"<div class=sidebar-right><article class='post comments-open'>{ARTICLE_HTML}</article>"
        f"<div class=sidebar><p>{READER_COMMENT}</div></div><footer><p>{READER_COMMENT}</footer>",
        f"<div id=topnav>{MENU_HTML}</div><div id=maincontent>{ARTICLE_HTML}<div id=commentlist><p>{READER_COMMENT}</div></div>",
        f"<nav>{MENU_HTML}</nav><article><div>{ARTICLE_HTML.replace('</p>', '</p></div><div>')}</div></article>",
    ]
    assert extract_texts(spark, content_model, layouts) == [
        f"Harbour reopens\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
    ] * len(layouts)


def test_page_features_are_independent_of_batching(spark):
    html_pages = [
        "",
        "<h1>Alone",
        *(row.html for row in generate_example_pages(spark, 40, seed=2).collect()),
        "<h2></h2>",
    ]
    assert np.allclose(
        PageForest(html_pages).features(),
        np.vstack([PageForest([page]).features() for page in html_pages]),
    )


def test_extracts_exact_article_text_from_dataset_pages(spark, content_model):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages_df = read_dataset(spark, data_dir("sf0.1"), "pages")
    result_df = extract_main_text(pages_df, content_model).select("page_id", "text")
    assert_same_rows(
        result_df,
        [(row.page_id, extract_article(row.html)) for row in pages_df.collect()],
    )


def test_handles_edge_case_pages(spark, content_model):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{MENU_HTML}</nav><footer>&copy; Coast Post</footer>", ""),
        (
            3,
            "u",
            "<div>" * 3000 + f"<article><p>{FIRST_PARAGRAPH} 😀",
            f"{FIRST_PARAGRAPH} 😀",
        ),
        (
            4,
            "u",
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
        (5, "u", FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    pages_df = add_conflicting_columns(
        table(spark, [case[:3] for case in cases], "page_id", "url", "html")
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df, content_model), expected)
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(generate_example_pages(spark, 0))
