import re
from html import unescape
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.block_features import Blocks
from orderloom.llm.block_lstm import BlockLSTM
from orderloom.llm.html_blocks import parse_page
from orderloom.llm.html_extraction import (
    LabellerTrainingConfig,
    extract_main_text,
    train_block_labeller,
)
from orderloom.llm.page_layouts import generate_labelled_page
from orderloom.llm.queries import read_table
from orderloom.sources.facts import create_local_df
from tests.helpers import values
from tests.llm.corpus import random_text

# These pages and their reader comments are synthetic test data.
ARTICLE_PARAGRAPHS = [
    random_text(6, 1),
    random_text(70, 2) + ".",
    "Yes.",
    random_text(45, 3) + ".",
]
SEMANTIC_PAGE = f"""
    <header><a href="/">The Harbour Post</a><nav><a href="/a">World</a> <a href="/b">Sport</a></nav>
    </header><div class="cookie-bar">This site stores cookies. <button>OK</button></div>
    <main><article><h1>{ARTICLE_PARAGRAPHS[0]}</h1><p>{ARTICLE_PARAGRAPHS[1]}<div class="adSlot">{random_text(14, 4)}</div>
    <p>{ARTICLE_PARAGRAPHS[2]}</p><p>{ARTICLE_PARAGRAPHS[3]}</p></article>
    <section id="comments"><h2>2 comments</h2><article><p>{random_text(60, 5)}.</p></article></section>
    </main><aside><p>{random_text(40, 6)}.</p></aside><form><label>Email</label></form>
    <footer>&copy; The Harbour Post</footer>"""
PLAIN_PAGE = f"""
    <div class="x1"><ul><li><a href="/a">World</a><li><a href="/b">Sport</a></ul></div>
    <div class="x2"><div class="x3"><h1>{ARTICLE_PARAGRAPHS[0]}</h1><p>{ARTICLE_PARAGRAPHS[1]}</p><p>{ARTICLE_PARAGRAPHS[2]}</p>
    <p>{ARTICLE_PARAGRAPHS[3]}</p></div><div class="x4"><h3>Elsewhere</h3><ul><li><a href="/c">{random_text(7, 7)}</a>
    </ul></div></div><div class="x5">Printed in the harbour</div>"""


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(read_table(spark, sample_dir, "pages"))


def make_pages_df(spark, *html_pages):
    return create_local_df(
        spark, [(None, html) for html in html_pages], "page_id bigint, html string"
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<p>e", ["a bc d", "e"]),
        (
            "<title>t</title><script>x='</p>'</SCRIPT><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<p title='>'>&lt;p&gt; &amp;lt; &#233;&nbsp;1 < 2", ["<p> &lt; é 1 < 2"]),
        ("a<br>b<br/> <br>c", ["a b", "c"]),
        ("</div></p>a<div class='cut", ["a"]),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    examples = [
        generate_labelled_page(random_text(99, 0).split(), Random(seed))
        for seed in range(3)
    ]
    blocks = Blocks.of([parse_page(""), *(page for page, _ in examples)])
    labels = np.concatenate([page_labels for _, page_labels in examples])
    network = BlockLSTM(4, rng)
    network.weights = {
        name: weight.astype(float) for name, weight in network.weights.items()
    }

    def loss():
        return -np.log(1 - abs(labels - network.probabilities(blocks))).mean()

    for name, gradient in network.gradients(blocks, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = loss()
        network.weights[name] += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_accuracy_on_unseen_layouts(labeller):
    rng = Random(99)
    words = random_text(3000, 0).split()
    pages, labels = zip(*(generate_labelled_page(words, rng) for _ in range(300)))
    is_main = labeller.probabilities(Blocks.of(pages)) >= 0.5
    assert np.mean(is_main == np.concatenate(labels)) > 0.97


def test_extracts_articles_from_sample_pages(spark, large_sample_dir, labeller):
    def extract_article(html):
        parts = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    rows = extract_main_text(
        read_table(spark, large_sample_dir, "pages"), labeller
    ).collect()
    assert np.mean([row.text == extract_article(row.html) for row in rows]) > 0.995
    assert all(row.n_chars == len(row.text) for row in rows)


def test_extracts_articles_from_handwritten_layouts(spark, labeller):
    result = extract_main_text(
        make_pages_df(spark, SEMANTIC_PAGE, PLAIN_PAGE), labeller
    )
    assert values(result, "text") == [("\n\n".join(ARTICLE_PARAGRAPHS),)] * 2


def test_handles_edge_case_pages(spark, labeller):
    long_page = "<article>" + f"<p>{ARTICLE_PARAGRAPHS[1]}</p>" * 3000
    nested_page = "<div>" * 20_000 + f"<article><p>{ARTICLE_PARAGRAPHS[1]}"
    pages = make_pages_df(
        spark,
        None,
        "",
        "<nav><a>Home</a></nav>",
        "<!--" * 50_000,
        long_page,
        nested_page,
        nested_page,
    )
    result = extract_main_text(pages.withColumn("text", F.lit(1)), labeller)
    expected = [
        "",
        "",
        "",
        "",
        "\n\n".join([ARTICLE_PARAGRAPHS[1]] * 3000),
        ARTICLE_PARAGRAPHS[1],
        ARTICLE_PARAGRAPHS[1],
    ]
    assert values(result, "text") == [(text,) for text in expected]
    assert values(
        extract_main_text(make_pages_df(spark, None), labeller), "n_chars"
    ) == [(0,)]


def test_empty_table(spark):
    labeller = train_block_labeller(
        make_pages_df(spark), LabellerTrainingConfig(layouts=5, steps=2)
    )
    assert values(extract_main_text(make_pages_df(spark), labeller)) == []
