"""Test main-text extraction on synthetic HTML pages with various layouts."""

import random
import time

import pytest

from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import bag, create_df
from varve.llm import extraction

PRIOR_WEIGHTS = extraction.weights_from_counts({})
FIRST, SECOND, OTHER = (" ".join(generate_prose(seed, 40).split()) for seed in range(3))
MENU = "".join(
    f'<li><a href="/{word}">{word}</a></li>'
    for word in "home news about contact".split()
)
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main>{BODY}</main><footer>{OTHER}</footer>",
    "no hints": f"<div><ul>{MENU}</ul></div><div>Buy now and save</div><div>{BODY}</div><div>All rights kept</div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<td><ul>{MENU}</ul></table>",
    "long comments": f"<article>{BODY}</article><div id=comments><article><p>{OTHER * 9}</p></article></div>",
    "inner advert": f"<article>{BODY.replace('</p><p>', f'</p><div class="ad-slot">{OTHER}</div><p>', 1)}</article>",
    "advert before the last line": f"<article>{BODY.replace('<p>End', f'<aside>{OTHER}</aside><p>End')}</article>",
    "unmarked notice": f"<div class=x7>{OTHER}</div><article>{BODY}</article>",
    "form around all": f'<body class="nav-open"><form><div class="has-sidebar">{BODY}</div></form></body>',
    "own header": f"<article><header><h1>A title</h1></header>{BODY[16:]}<form><p>{OTHER}</p></form></article>",
    "unclosed": f"<nav><ul><li>One<li>Two</nav><h1>A title</h1><p><b>{FIRST}<br><p>{SECOND}<p>End.<footer>{OTHER}",
    "advert in an open paragraph": BODY.replace(
        "</p><p>", f"<b><br><aside><p>{OTHER}</p></aside><p>", 1
    ),
    "open anchor": f"<a name=top><nav><a href=/>Home</a> {OTHER}</nav><article>{BODY}</article>",
    "titled comments": f"<main>{BODY}<section class=comments><h1>Comments</h1><p>{OTHER * 9}</section></main>",
    "unseen text": f'<title>{OTHER}</title><SCRIPT>"</p>{OTHER}"</SCRIPT>{BODY}<!-- <p>{OTHER} --><p hidden>{OTHER}',
}


def pages(spark, *html):
    return create_df(spark, "html string", *[(page,) for page in html])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extraction.main_text(LAYOUTS[layout], PRIOR_WEIGHTS)
        == f"A title {FIRST} {SECOND} End."
    )


def test_handles_html_entities_whitespace_and_inline_tags():
    padded_entity = f"&#{'0' * 9000}33;"
    html = f"<p><a title='a>b'>R&amp;D</a> &lt;b&gt;\n 1 < 2,&#x20;un<i>usual</i>{padded_entity}<br>see <a>this</a>.</p>"
    assert (
        extraction.main_text(html, PRIOR_WEIGHTS) == "R&D <b> 1 < 2, unusual! see this."
    )


def test_best_region_matches_brute_force_maximum_subarray():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-4, 3) for _ in range(rng.randint(0, 14))]
        start, end = extraction.find_best_region(scores)
        assert sum(scores[start:end]) == max(
            sum(scores[a:b]) for a in range(15) for b in range(15)
        )
    assert extraction.find_best_region([2, -5, 2]) == (0, 1)


def test_learns_weights_from_labelled_pages(spark):
    lines = [f"line {i} is short" for i in range(30)]
    divs = "".join(f"<div>{line}</div>" for line in lines)
    page = f"<ul>{MENU}</ul>{divs}<ul>{MENU}</ul>"
    content = " ".join(lines)
    assert extraction.main_text(page, PRIOR_WEIGHTS) != content

    markup_weights = extraction.learn_weights(
        pages(spark, *[f"<article>{divs}</article>"] * 20, page, None)
    )
    labelled_pages = create_df(
        spark, "html string, known string", *[(page, content)] * 20, (page, None)
    )
    for weights in (
        markup_weights,
        extraction.learn_weights(labelled_pages, content_col="known"),
    ):
        assert extraction.main_text(page, weights) == content
        assert all(
            weight > 0 if kind.endswith("text") else weight < 0
            for kind, weight in weights.items()
        )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
        "no markup at all": "no markup at all",
        "<p>cut off<a href='": "cut off",
        "<article>one</article><article>two</article>": "one",
        "<p>word</p>" * 60_000: " ".join(["word"] * 60_000),
    }
    df = with_conflicting_columns(
        pages(spark, *expected, None), "text", "content", "kind"
    )
    extracted = extraction.extract_main_text(df, extraction.learn_weights(df))
    assert bag(extracted, "html", "text") == bag([*expected.items(), (None, "")])
    assert (
        extraction.learn_weights(df.limit(0)) == PRIOR_WEIGHTS
        and extraction.extract_main_text(df.limit(0), PRIOR_WEIGHTS).isEmpty()
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</div>", "<!--", "<script>", '<a b="', "<nav><b>", "<"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extraction.main_text(piece * 50_000, PRIOR_WEIGHTS)
    assert time.process_time() - start_time < 10
