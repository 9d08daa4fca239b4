"""Test main-text extraction on pages not seen during training. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseloom.llm.boosting import BoostedTrees
from pulseloom.llm.dom import Forest
from pulseloom.llm.dom_features import node_features
from pulseloom.llm.main_text import (
    generate_labelled_pages,
    decode,
    extract_main_text,
    fit_extractor,
)
from pulseloom.llm.page_layouts import SyntheticPageGenerator
from pulseloom.llm.texts import read_corpus_table
from tests.llm.support import random_text, with_clashing_columns
from tests.support import collect_sorted_rows, table

BLOCKS = [random_text(1, 6), random_text(2, 60), random_text(3, 3), random_text(4, 35)]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*BLOCKS)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(5)
)
COMMENTS_HTML = "".join(
    f'<div class="comment"><b>{random_text(n, 1)}</b><p>{random_text(n, 90)}</p></div>'
    for n in range(10, 14)
)
LAYOUTS = [
    f"<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>Replies</h2>{COMMENTS_HTML}</section></main><aside><p>{random_text(5, 70)}</p></aside>',
    f'<div id="topMenu"><ul>{LINKS_HTML}</ul></div><div class="cookie-bar">{random_text(6, 30)}</div><div class="wrap">'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="sidebar"><p>{random_text(7, 50)}</p></div></div>'
    f'<div class="site-footer">{random_text(8, 20)}</div>',
    f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div></div>"
    f"<div>&copy; {random_text(9, 5)}</div>",
    f'<div class="has-sidebar"><article>{ARTICLE_HTML}<div class="ad-slot">{random_text(9, 25)}</div>'
    f'<form><p>{random_text(8, 12)}</p><input></form><div id="comments">{COMMENTS_HTML}</div></article></div>',
    f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table><footer>{random_text(9, 40)}</footer>",
    f'<form><input><nav><ul>{LINKS_HTML}</ul></nav><div id="content">{ARTICLE_HTML}</div><footer>{random_text(9, 9)}</footer></form>',
    f'<nav><ul>{LINKS_HTML}</ul></nav><div class="story">{"<br>".join(BLOCKS)}</div><footer>{random_text(9, 9)}</footer>',
    "\n".join(BLOCKS),
]


@pytest.fixture(scope="module")
def crawl(spark, medium_fleet):
    return read_corpus_table(spark, medium_fleet, "pages")


@pytest.fixture(scope="module")
def model(crawl):
    return fit_extractor(generate_labelled_pages(crawl))


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


def visible_text(html: str) -> str:
    return " ".join(filter(None, Forest.of_pages([html]).texts))


def test_extracts_article_text_from_crawled_pages(crawl, model):
    articles = [
        (page_id, re.search("(?s)<article>(.*)</article>", html)[1])
        for page_id, _, html in collect_sorted_rows(crawl)
    ]
    expected = [
        (page_id, " ".join(unescape(re.sub("<[^>]*>", " ", html)).split()))
        for page_id, html in articles
    ]
    assert (
        collect_sorted_rows(extract_main_text(crawl, model), "page_id", "text")
        == expected
    )


def test_removes_boilerplate_across_layouts(spark, model):
    extracted_df = extract_main_text(
        pages(spark, [(n, None, html) for n, html in enumerate(LAYOUTS)]), model
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (n, " ".join(BLOCKS)) for n in range(len(LAYOUTS))
    ]


def test_held_out_layouts_are_extracted_accurately(model):
    forest = Forest.of_pages(
        SyntheticPageGenerator(random_text(seed, 200).split(), seed).page()
        for seed in range(300)
    )
    char_counts = np.array([len(text) for text in forest.texts])
    predicted = np.array(
        decode(forest.parents.tolist(), model.log_odds(node_features(forest)).tolist())
    )
    expected = forest.is_labelled[forest.parents] > 0
    assert char_counts[predicted & expected].sum() > 0.97 * max(
        char_counts[predicted].sum(), char_counts[expected].sum()
    )


def test_handles_edge_case_rows(spark, model):
    long_html = f"<article>{f'<p>{BLOCKS[1]}</p>' * 5000}</article>"
    rows = [
        (1, "a", None),
        (2, None, ""),
        (3, "c", "<script>x</script>"),
        (None, "d", long_html),
    ]
    rows += [(4, "e", ARTICLE_HTML)] * 2
    assert collect_sorted_rows(extract_main_text(pages(spark, rows), model)) == [
        (None, "d", " ".join([BLOCKS[1]] * 5000)),
        *[(1, "a", ""), (2, None, ""), (3, "c", "")],
        *[(4, "e", " ".join(BLOCKS))] * 2,
    ]
    empty_df = pages(spark, [])
    assert (
        extract_main_text(
            empty_df, fit_extractor(generate_labelled_pages(empty_df))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; <b>b</b>c&#233;\n\t d<br>e<p>f", "a &lt; bcé d e f"),
        (
            '<script>var t="</p>";</script><!-- x --><style>p{}</style><title>t</title>y',
            "y",
        ),
        (
            '<div hidden><div>x</div>x</div>y<span style="display: none">x</span><p hidden>x<p>z',
            "y z",
        ),
        ("<div><button>x</div>y<svg/>z<![odd[ x ]]>", "yz"),
        ('1 < 2 &amp<a href="cut', "1 < 2 &"),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, "deep \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(6),
)
def test_parsed_text_matches_browser_rendering(html, text):
    assert visible_text(html) == text


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_consistent_labels(nodes):
    parents = [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    log_odds = [value for _, value in nodes]

    def is_consistent(labels) -> bool:
        node_ids = range(len(nodes))
        child_labels = [
            [labels[child] for child in node_ids[1:] if parents[child] == node]
            for node in node_ids
        ]
        return all(
            label == any(children)
            for label, children in zip(labels, child_labels)
            if children
        )

    decoded = decode(parents, log_odds)
    assert is_consistent(decoded)
    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert np.dot(decoded, log_odds) == max(
        np.dot(labels, log_odds) for labels in candidates
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000])
    assert np.mean((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.95
