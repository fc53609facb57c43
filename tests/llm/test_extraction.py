"""Tests for HTML block parsing, the chain model and main text extraction on unseen pages."""

import re
from html import unescape
from itertools import compress, pairwise, product

import numpy as np
import pytest

from lotwise.llm.extraction.blocks import parse_page
from lotwise.llm.extraction.chain import ChainModel
from lotwise.llm.extraction.extractor import Extractor, extract_labels
from lotwise.llm.extraction.layouts import PageGenerator
from tests.llm.corpus import generate_prose, read_sample_rows, add_conflicting_columns
from tests.support import assert_rows, make_df

FIRST, SECOND, REMARK = (
    " ".join(generate_prose(seed, 60).split()) + "." for seed in range(3)
)
NAVIGATION_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'


@pytest.fixture(scope="module")
def extractor(spark):
    return Extractor.standard(spark)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#x1F642;&nbsp;f",
            ["ab c d", "e &lt; 🙂 f"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><p title="a>b">c<!-- <p>d -->e',
            ["ce"],
        ),
        ("1 < 2<div>b</span></div></div>c<style>p{}", ["1 < 2", "b", "c"]),
        ("<table><tr><td>a<td>b</table>c<a href='", ["a", "b", "c"]),
        ("", []),
    ],
)
def test_parses_malformed_html_into_ordered_blocks(html, expected):
    assert [block.text for block in parse_page(html).blocks] == expected


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    model = ChainModel(dict(zip("abcdefg", weights.tolist())), transitions.tolist())
    best_labels = max(
        product([0, 1], repeat=7),
        key=lambda labels: weights @ labels
        + sum(transitions[pair] for pair in pairwise(labels)),
    )
    assert model.decode([[feature] for feature in "abcdefg"]) == list(best_labels)


def test_training_learns_label_transitions():
    chains = [[["yes"], ["?"], ["?"]], [["no"], ["?"], ["?"]], []] * 20
    labels = [[True] * 3, [False] * 3, []] * 20
    model = ChainModel.fit(chains, labels)
    assert [model.decode(chain) for chain in chains] == labels


def test_extraction_is_accurate_on_held_out_layouts(extractor):
    exact_matches = []
    for html in (PageGenerator(seed).page() for seed in range(10_000, 10_300)):
        page = parse_page(html)
        expected = " ".join(
            block.text for block in compress(page.blocks, extract_labels(page))
        )
        exact_matches.append(extractor.extract(html) == expected)
    assert np.mean(exact_matches) > 0.9


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1><nav>{NAVIGATION_HTML}</nav></header><main><article><h1>Title</h1><p>{FIRST}"
        f'<div class="ad-slot">{REMARK}</div><p>{SECOND}</article><section id="comments">'
        f"<p>{REMARK}</section></main><aside><p>{REMARK}</aside><footer>&copy; Site</footer>",
        f'<div id="cookieBanner">{REMARK}</div><div class="page with-sidebar">'
        f'<div class="post-body"><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>'
        f'<div class="user_comments"><p>{REMARK}<p>{REMARK}<p>{REMARK}</div>'
        "<form><label>Name</label><button>Send</button></form></div>",
        f"<body>{NAVIGATION_HTML}<h1>Title</h1><p>{FIRST}<br>{SECOND}<div>&copy; Site</div>",
        f"<form>{NAVIGATION_HTML}<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><footer>{REMARK}</form>",
        f"<div>{NAVIGATION_HTML}</div><div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div></div>"
        f"<div><div><b>ann</b><p>{REMARK}</div></div><div>All rights reserved.</div>",
        f"<table><tr><td>{NAVIGATION_HTML}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}<tr><td>&copy; Site</table>",
    ],
    ids=["semantic", "named", "flat", "form", "bare", "table"],
)
def test_removes_boilerplate_from_handwritten_layouts(extractor, html):
    assert extractor.extract(html) == f"Title {FIRST} {SECOND}"


def test_extracts_exact_article_text_from_sample_pages(extractor):
    for page in read_sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert extractor.extract(page["html"]) == expected


def test_handles_edge_case_rows(spark, extractor):
    long_html = "<article>" + f"<p>{FIRST}" * 5000
    nested_html = "<div>" * 20_000 + f"<article><p>{FIRST}" + "</i></section>" * 20_000
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, long_html),
        (3, nested_html),
        (4, "<a " * 100_000),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows)
    )
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, " ".join([FIRST] * 5000)),
        (3, FIRST),
        (4, ""),
    ]
    assert_rows(pages_df.select("page_id", extractor.main_text("html")), expected)
    assert pages_df.limit(0).select(extractor.main_text("html")).collect() == []
