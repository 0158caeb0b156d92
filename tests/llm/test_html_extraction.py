import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import collect_by_doc_id, read_sample_column
from tests.support import table
from wattmill.llm.dom import DomForest
from wattmill.llm.html_extraction import (
    NodeModel,
    decode_node_labels,
    extract_main_text,
    build_training_examples,
)
from wattmill.llm.page_layouts import compose_page

# The article, comments and notices below are synthetic test data.
ARTICLE_BLOCKS = [
    "Heat pumps in old houses",
    "A heat pump moves warmth instead of making it, and so gives several times the energy that it draws.",
    "That holds in winter too.",
    "Owners of old houses often fear that their radiators are too small. Most turn out to be large enough "
    "once the roof is insulated, because they were sized for single glazing and open chimneys.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
COMMENT_HTML = (
    "<p>"
    + "I tried this last year and have to say that it went much better than I had feared. "
    * 4
    + "</p>"
)
FORM = "<form><p>Get our letter every week.</p><label>Address</label><input><button>Send</button></form>"
LAYOUTS = [
    f"<header><h1>The Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>Comments</h2><article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section>'
    f"</main><aside>{COMMENT_HTML}</aside>{FORM}<footer><p>&copy; The Site</p></footer>",
    f'<div class="cookie-bar"><p>We use cookies to run this site.</p></div><div id="topNav">{NAV_LINKS_HTML}</div>'
    f'<div class="page has-sidebar"><div class="post-content">{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_HTML}</div></div>'
    f'<div class="comment-list"><div class="comment">{COMMENT_HTML}</div></div><div class="footer">All rights</div>',
    f'<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td colspan="2">&copy; The Site</td></tr></table>',
    f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div><div class="x4"><h3>More</h3>'
    f'{NAV_LINKS_HTML}</div></div><div class="x5">&copy; The Site. All rights reserved.</div>',
    f'<form id="page"><div class="menu">{NAV_LINKS_HTML}</div><div id="content">{ARTICLE_HTML}</div></form>',
    f'<article>{ARTICLE_HTML}<div class="ad"><p>Buy a new boiler today.</p></div><div class="share">{NAV_LINKS_HTML}</div>{FORM}'
    f'<div class="comments">{COMMENT_HTML}</div></article>',
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return NodeModel.fit(build_training_examples(table(spark, "html string", [])))


def extract_texts(spark, model, pages):
    return collect_by_doc_id(
        extract_main_text(
            table(spark, "doc_id int, html string", list(enumerate(pages))), model
        ),
        "text",
    )


def blocks_of(page):
    return list(filter(None, DomForest([page]).text))


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == ["\n".join(ARTICLE_BLOCKS)] * len(
        LAYOUTS
    )


def test_extracts_article_from_unseen_sample_pages(spark, model, sample_dir):
    pages = read_sample_column(sample_dir, "pages", "html")
    articles = (
        re.split("<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1])
        for page in pages
    )
    expected = [
        "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        for blocks in articles
    ]
    assert extract_texts(spark, model, pages) == expected


def test_precision_and_recall_on_held_out_synthetic_pages(spark, model):
    pages, ground_truth = zip(*map(compose_page, range(10_000, 10_300)))
    predicted, expected = (
        {*"\n".join(texts).split("\n")}
        for texts in (extract_texts(spark, model, pages), ground_truth)
    )
    correct, predicted, expected = (
        sum(map(len, blocks)) for blocks in (predicted & expected, predicted, expected)
    )
    assert correct / predicted > 0.97 and correct / expected > 0.97


def test_auto_labels_only_pages_with_unambiguous_article(spark):
    ambiguous_pages = [
        LAYOUTS[0],
        f"<article>{ARTICLE_HTML}<div>{COMMENT_HTML}</div></article>",
        ARTICLE_HTML,
        None,
    ]
    pages_df = table(
        spark,
        "html string",
        zip([f"{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>", *ambiguous_pages]),
    )
    assert [
        row.main_text
        for row in build_training_examples(pages_df, composed_pages=0).collect()
    ] == ["\n".join(ARTICLE_BLOCKS)]


def test_handles_edge_case_rows(spark, model):
    long_page = "<article><h1>Long</h1>" + f"<p>{ARTICLE_BLOCKS[1]}" * 20_000
    pages = [
        None,
        "",
        "<html><body></body>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        ARTICLE_BLOCKS[3],
        long_page,
    ]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        ARTICLE_BLOCKS[3],
        "\n".join(["Long", *[ARTICLE_BLOCKS[1]] * 20_000]),
    ]
    duplicated_df = table(
        spark, "doc_id int, html string, text int", [(None, ARTICLE_HTML, 1)] * 2
    )
    assert [row.text for row in extract_main_text(duplicated_df, model).collect()] == [
        "\n".join(ARTICLE_BLOCKS)
    ] * 2
    assert extract_main_text(duplicated_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x41;&eacute;<p>e<BR/>f",
            ["a bc d &lt; Aé", "e", "f"],
        ),
        (
            '<script>"</p><p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            '<p>a<span hidden>x</span><svg><path/><text>x</text></svg>b<p style="display: none">x<p>c',
            ["ab", "c"],
        ),
        (
            "</div><ul><li>a<li>b<ul><li>c</ul>d</ul>e<a href='",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<!-- never closed <p>x", ["a"]),
        pytest.param(
            "<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"], id="deep"
        ),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="huge reference"),
    ],
)
def test_parses_malformed_and_hidden_markup(page, blocks):
    assert blocks_of(page) == blocks


@pytest.mark.parametrize("seed", range(30))
def test_decoding_finds_optimal_consistent_labeling(seed):
    forest = DomForest(["<div><p>a</p>b<div></div><ul><li>c<li>d</ul></div>"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest))
    labelings = np.array(list(product([False, True], repeat=len(forest))))
    has_child = labelings[:, 1:] @ (forest.parent[1:, None] == np.arange(len(forest)))
    consistent = labelings[
        (
            ~labelings | labelings[:, forest.parent] & (has_child | (forest.chars > 0))
        ).all(axis=1)
    ]
    assert (
        decode_node_labels(forest, log_odds)
        == consistent[(consistent @ log_odds).argmax()]
    ).all()
