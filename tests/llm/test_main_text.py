"""Tests for main text extraction: HTML parsing, decoding versus brute force, and accuracy on held-out pages."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quayside.llm import queries
from quayside.llm.boosting import BoostedTrees
from quayside.llm.dom import Forest
from quayside.llm.layouts import compose_page
from quayside.llm.main_text import (
    generate_synthetic_pages,
    decode_hierarchy,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from tests.llm.samples import to_multiset, generate_text

TITLE = generate_text(1, 6)
FIRST = generate_text(2, 70)
SECOND = generate_text(3, 45)
OTHER = generate_text(4, 30)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"

# Hand-written test layouts.
LAYOUTS = {
    "html5": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "classes": f"""<body class="single has-sidebar"><div id="cookieBar">{OTHER}<button>Accept</button></div>
        <div class="site-menu"><ul>{LINKS}</ul></div><div class="row"><div class="post-body">{ARTICLE_HTML}
        <div class="share-bar"><a href="/s">Share this</a></div></div><div class="col sidebar">{OTHER}</div></div>
        <ol class="comment-list"><li><p>{FIRST} {OTHER}<li><p>{SECOND} {OTHER}</ol><div id="footer">{OTHER}</div>""",
    "nameless": f"""<div class="x1"><div class="x2"><ul>{LINKS}</ul></div><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3><ul>{LINKS}</ul></div><div class="x5">&copy; 2024 Example Press</div></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>&copy; 1999 <a href='/'>Home</a></table>",
    "interrupted": f"""<nav><ul>{LINKS}</ul></nav><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>Yes.</p><aside>{OTHER}</aside><p>{SECOND}</p>
        <form><p>Get our newsletter</p><label>Address</label><input></form><footer>Filed under news</footer>
        <div class="comments"><p>{OTHER}</p><p>{FIRST}</p></div></article>""",
    "page in a form": f"""<form><nav><ul>{LINKS}</ul></nav><div id="content">{ARTICLE_HTML}</div>
        <footer>{OTHER}</footer></form>""",
    "blog": f"""<nav><ul>{LINKS}</ul></nav><article class="post has-comments tag-social">
        <h1><a href="/post">{TITLE}</a></h1><section><div><p>{FIRST}</p></div></section><div class="ad">{OTHER}</div>
        <p><a href="/yes">Yes.</a></p><p>{SECOND}</p></article><div class="comments"><p>{OTHER}</p></div>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark) -> BoostedTrees:
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>un<b>bro</b>ken\n &amp;lt; &eacute;&#x41;&nbsp; x<br>y<p>next",
            ["unbroken &lt; éA x y", "next"],
        ),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- c -->one<hr>two",
            ["one", "two"],
        ),
        (
            "<div>a<div hidden><p>b</div>c<span style='display: none'>d</span></div></div></i>e",
            ["ac", "e"],
        ),
        ("<![if x]>a<![nonsense[ b ]]> 1 < 2 <p", ["a 1 < 2"]),
        ("<body style='display:none'><b>a<p>mis</b>nested", ["a", "misnested"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "hidden", "broken", "misnested", "deep"],
)
def test_parses_text_blocks(markup, blocks):
    assert [text for text in Forest([markup]).texts if text] == blocks


@pytest.mark.parametrize(
    "opening",
    ["<a href='", "<!--", "<script ", "<span></div>", "</", "<x y=", "<svg/>"],
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert (
        "".join(Forest([f"&#{'9' * 5000};{opening * 200_000}"]).texts)
        == "\N{REPLACEMENT CHARACTER}"
    )


def test_page_features_are_independent_of_batching_and_labels():
    pages = [compose_page(seed) for seed in range(6)] + ["", "text"]
    per_page_features = np.vstack(
        [Forest([page.replace(" data-main", "")]).features() for page in pages]
    )
    assert np.array_equal(Forest(pages).features(), per_page_features)


def test_decoding_finds_optimal_consistent_labels():
    rng = random.Random(0)
    for _ in range(60):
        parents, log_odds = [rng.randint(0, node) for node in range(8)], [
            rng.gauss(0, 2) for _ in range(8)
        ]
        all_masks = product((False, True), repeat=8)
        valid_masks = (
            mask
            for mask in all_masks
            if all(mask[parent] >= label for parent, label in zip(parents, mask))
        )
        assert tuple(decode_hierarchy(parents, log_odds)) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5)).astype(np.float32)
    labels = (features[:, 0] * features[:, 1] > 0.1) | (features[:, 2] > 1)
    classifier = BoostedTrees.fit(features[:4000], labels[:4000])
    assert np.mean((classifier.log_odds(features[4000:]) > 0) == labels[4000:]) > 0.95


def test_accuracy_on_held_out_layouts(model):
    forest = Forest(map(compose_page, range(100_000, 100_400)))
    predicted = np.array(
        decode_hierarchy(
            forest.parent.tolist(), model.log_odds(forest.features()).tolist()
        )
    )
    n_chars = np.array(list(map(len, forest.texts)))
    labels = forest.labels()
    assert n_chars[predicted & labels].sum() > 0.98 * max(
        n_chars[predicted].sum(), n_chars[labels].sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        f"{TITLE} {FIRST} Yes. {SECOND}"
    ]


def test_extraction_handles_edge_cases(spark, model):
    paragraphs = [generate_text(seed, 40) for seed in range(3000)]
    expected = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article>": " ".join(
            paragraphs
        ),
    }
    pages_df = spark.createDataFrame(list(zip(expected)) * 2, "html string").withColumn(
        "TEXT", lit(1)
    )
    assert to_multiset(extract_main_text(pages_df, model)) == to_multiset(
        list(expected.items()) * 2
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page.page_id, page.url, text, len(text)

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    assert to_multiset(queries.page_main_text(spark, sample_dir)) == to_multiset(
        map(build_expected_row, pages)
    )
