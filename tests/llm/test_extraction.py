"""Tests for main text extraction. All pages and reader comments are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from linkrank.llm import extraction, queries
from linkrank.llm.crf import compute_marginals
from linkrank.llm.html_blocks import parse_leaf_blocks
from linkrank.llm.page_layouts import generate_synthetic_pages
from tests.compare import collect_rows
from tests.llm.corpora import make_edge_case_rows, read_stored_rows, table

ARTICLE = [
    "River ferry returns after long repairs",
    "The old ferry crossed the river again on Monday, eleven months after a storm tore it from its cable. "
    "Dozens of people waited on both banks, and the first trip was free for all of them.",
    "Nobody was hurt.",
    "The council paid for a new hull and a quieter engine. It expects the boat to serve for thirty more years, "
    "provided that the channel is dredged every spring and the landing stages are kept in good order.",
    "Fares stay as they were, and the timetable will be posted at both landings by the end of the week.",
]
ARTICLE_HTML = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE[1:]
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/sport>Sport</a></ul>"
COMMENT_HTML = "<p>I took that ferry every day as a child and I am glad to hear that it is back on the water.</p>"
COOKIE_NOTICE_HTML = "We use cookies to improve this site. <button>Accept</button>"
LAYOUTS = [
    f"<header><h1><a href=/>Town Paper</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"<aside>{COMMENT_HTML}</aside><footer>Filed under boats</footer></article></main><footer>© Town Paper</footer>",
    f"<div id=cookieBar>{COOKIE_NOTICE_HTML}</div><div class='wrap has-sidebar'><div class=entry-content>{ARTICLE_HTML}"
    f"<div class=ad-slot>Buy rope today, at half the usual price.</div></div><div class=sidebar>{COMMENT_HTML}{NAV_LINKS_HTML}</div>"
    f"<div id=comments><h2>Comments</h2>{f'<div class=comment-body>{COMMENT_HTML}</div>' * 12}</div></div>",
    f"<div class=a1>{NAV_LINKS_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><h3>More</h3>{NAV_LINKS_HTML}</div>"
    f"<div class=d4><div><b>Reader</b>{COMMENT_HTML}</div></div><div class=e5>© Town Paper</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><form>Get our letter <input><button>Send</button></form></table>",
    f"<article>{ARTICLE_HTML}<section class=comments><article>{COMMENT_HTML}</article></section></article><div>{COOKIE_NOTICE_HTML}</div>",
    f"<form id=page><nav>{NAV_LINKS_HTML}</nav><div class='page sidebar-left'>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    f"<main>{ARTICLE_HTML}<section><h2>Comments</h2>{COMMENT_HTML * 3}</section></main>",
    f"<article>{ARTICLE_HTML}</article><section><article><h3><a href=/>Another story</a></h3>{COMMENT_HTML}</article></section>",
    f"<article><section>{ARTICLE_HTML.replace('</p>', '</p></section><div class=ad>Buy rope.</div><section>')}</article>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train_extractor(extraction.build_synthetic_examples(spark))


def extract_blocks(spark, model, sources):
    pages_df = table(
        spark,
        "pages",
        [(page_id, None, source) for page_id, source in enumerate(sources)],
    )
    return [
        blocks
        for *_, blocks in sorted(
            collect_rows(extraction.extract_main_text(pages_df, model))
        )
    ]


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<P>&lt;e&gt; &#233;&amp;amp; 1 < 2",
            ["ab c d", "<e> é&amp; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->a<script>open',
            ["a"],
        ),
        (
            "<div title='1>2'>a<p>b</p>c</div></div></b><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p hidden>a</p><div style='display: none'><p>b</div><svg><text>c</text></svg><svg/>d",
            ["d"],
        ),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, ["deep"]),
        ("a&#" + "1" * 5_000 + ";" + '<a href="' * 10_000, ["a�"]),
    ],
    ids=["inline", "raw", "nesting", "hidden", "deep", "broken"],
)
def test_parses_leaf_blocks(source, texts):
    assert [block.text for block in parse_leaf_blocks(source)] == texts


def test_extracts_only_article_from_handwritten_layouts(spark, model):
    assert extract_blocks(spark, model, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_error_rate_is_low_on_held_out_pages(spark, model):
    pages = list(generate_synthetic_pages(200, seed=1))
    correct_chars = error_chars = 0
    for (source, content_indices), actual in zip(
        pages,
        extract_blocks(spark, model, [source for source, _ in pages]),
        strict=True,
    ):
        expected = {
            block.text
            for i, block in enumerate(parse_leaf_blocks(source))
            if i in content_indices
        }
        correct_chars = correct_chars + sum(map(len, expected & set(actual)))
        error_chars = error_chars + sum(map(len, expected ^ set(actual)))
    assert error_chars < 0.04 * correct_chars


def test_preserves_edge_case_rows(spark, model):
    pages_df = table(
        spark,
        "pages",
        [(page_id, None, source) for page_id, source in make_edge_case_rows()],
    )
    rows = collect_rows(extraction.extract_main_text(pages_df, model))
    assert [row[0] for row in rows] == [page_id for page_id, _ in make_edge_case_rows()]
    assert [row[2] for row in rows[:3]] == [[], [], []]


def test_extracts_corpus_articles_exactly(spark, corpus):
    expected = []
    for page_id, url, source in read_stored_rows(
        corpus, "pages", "page_id", "url", "html"
    ):
        article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(queries.main_texts(spark, corpus))) == sorted(expected)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 7, 8])
    scores = rng.normal(size=(8, 2))
    weights = rng.normal(size=(8, 2, 2))
    node_marginals = np.zeros((8, 2))
    edge_marginals = np.zeros((8, 2, 2))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product((0, 1), repeat=end - start)))
        potentials = np.exp(
            [
                scores[positions, path].sum()
                + weights[positions[1:], path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, potentials / potentials.sum()):
            node_marginals[positions, path] += probability
            edge_marginals[positions[1:], path[:-1], path[1:]] += probability
    for actual, expected in zip(
        compute_marginals(scores, weights, offsets), (node_marginals, edge_marginals)
    ):
        assert actual == pytest.approx(expected)
