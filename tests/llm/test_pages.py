import html
import re
from itertools import product
from math import exp, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import queries
from roadpulse.llm.pages import crf
from roadpulse.llm.pages.dom import parse_page
from roadpulse.llm.pages.extraction import (
    extract_text,
    fit_extractor,
    build_labelled_sample,
    extract_main_text,
)
from roadpulse.llm.pages.features import FeatureSequence
from roadpulse.llm.pages.layouts import SyntheticPageGenerator
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import to_multiset, generate_text

SCHEMA = "page_id long, url string, html string"
CHAIN = FeatureSequence(
    [["a"], ["a", "b"], [], ["c"], ["b", "c"]], [False, True, False, True, True]
)

# The pages below are synthetic test data.
ARTICLE_LINES = [
    "A headline",
    generate_text(70, 1) + ".",
    "Short.",
    "Part two",
    generate_text(90, 2) + ".",
    "one",
    "two",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul>".format(
        *ARTICLE_LINES
    )
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
BOILERPLATE_HTML = f"<p>{generate_text(45, 3)}.</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}<aside>{BOILERPLATE_HTML}</aside></article>"
    f'<section id="comments"><h2>3 comments</h2>{f"<article>{BOILERPLATE_HTML}</article>" * 9}</section>'
    f"</main><footer>{BOILERPLATE_HTML}</footer>",
    f'<body class="has-sidebar"><div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="with-sidebar">'
    f'<div class="entry">{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE_HTML}</div></div>'
    f'<div class="sidebar">{BOILERPLATE_HTML}</div></div><form>{BOILERPLATE_HTML}<button>Go</button></form>',
    f'<div class="k1">{NAV_LINKS_HTML}</div><div class="k2"><div class="k3">{ARTICLE_HTML}</div><div class="k4">'
    f'<h3>More</h3>{BOILERPLATE_HTML}{NAV_LINKS_HTML}</div></div><div class="k5"><div><b>ann</b>{BOILERPLATE_HTML}</div>'
    f'<div><b>bob</b>{BOILERPLATE_HTML}</div></div><div class="k6">&copy; 2020 Somebody</div>',
    f"<form><table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2020 Somebody</table></form>",
    f"<title>Tab</title>{ARTICLE_HTML}",
    f"<div><h1>Site</h1>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<section><h2>Comments</h2>{f'<article>{BOILERPLATE_HTML}</article>' * 9}</section>",
]


@pytest.fixture(scope="module")
def model(spark, small_fleet):
    return fit_extractor(
        build_labelled_sample(queries.read_table(spark, small_fleet, "pages"))
    )


def score(parameters, labels):
    weights = dict(zip("abc", parameters))
    transitions = parameters[3:].reshape(2, 2, 2)
    steps = zip(CHAIN.joined[1:], labels, labels[1:])
    active_features = (
        name for names, label in zip(CHAIN.features, labels) if label for name in names
    )
    return sum(map(weights.get, active_features)) + sum(
        transitions[tuple(map(int, step))] for step in steps
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_labels(seed):
    parameters = np.random.default_rng(seed).standard_normal(11)
    weights = dict(zip("abc", parameters.tolist()))
    crf_model = crf.LinearChainCRF(weights, parameters[3:].reshape(2, 2, 2).tolist())
    best_labels = max(
        product((False, True), repeat=5), key=lambda labels: score(parameters, labels)
    )
    assert crf_model.decode(CHAIN) == list(best_labels)


def test_log_likelihood_gradient_matches_finite_differences():
    labels = [True, True, False, True, False]

    def log_likelihood(params):
        normalizer = sum(
            exp(score(params, candidate)) for candidate in product((0, 1), repeat=5)
        )
        return score(params, labels) - log(normalizer)

    params = np.random.default_rng(1).standard_normal(11)
    expected = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in np.eye(11) * 1e-6
    ]
    assert crf._TrainingSet([(CHAIN, labels)]).gradient(params) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;&#x41;</p>z &amp",
            ["a bc d &lt; éA", "z &"],
        ),
        ("<p><b>a<br><p>b</b> c<br>d<br> <br>e", ["a", "b c d", "e"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no</p> -->yes', ["yes"]),
        (
            '<p>a<span hidden>x</span>b<div style="display: none"><p>y</div>c',
            ["ab", "c"],
        ),
        (
            '<p title="a>b">1 < 2</i></div><![odd[x]]><p>end<a href="cut',
            ["1 < 2", "end"],
        ),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["spaces", "breaks", "code", "hidden", "malformed", "huge reference", "deep"],
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


@pytest.mark.parametrize(
    "page", LAYOUTS, ids="tags names opaque table bare titled".split()
)
def test_extracts_only_article_from_handwritten_layouts(model, page):
    assert extract_main_text(page, model).split("\n") == ARTICLE_LINES


def test_extracts_most_unseen_synthetic_pages_exactly(model):
    generator = SyntheticPageGenerator(generate_text(5000, 1).split(), seed=99)
    pages = [generator.compose() for _ in range(300)]
    assert sum(
        extract_main_text(page, model) == text for page, text in pages
    ) >= 0.9 * len(pages)


def test_extracts_held_out_crawled_pages_exactly(spark, medium_fleet, model):
    def get_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, blocks))

    pages = queries.read_table(spark, medium_fleet, "pages")
    expected = [
        (page.page_id, page.url, get_article_text(page.html))
        for page in pages.collect()
    ]
    assert to_multiset(extract_text(pages, model)) == to_multiset(expected)


def test_model_fitted_on_empty_input_handles_edge_case_pages(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    model = fit_extractor(build_labelled_sample(empty_df))
    assert extract_text(empty_df, model).collect() == []
    paragraphs = [generate_text(12, seed) + "." for seed in range(20_000)]
    cases = [(1, None, ""), (2, "", ""), (None, f"<nav>{NAV_LINKS_HTML}</nav>", "")]
    cases += [(3, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs))]
    cases += [(4, LAYOUTS[0], "\n".join(ARTICLE_LINES))] * 2
    pages = create_small_df(spark, [(i, None, page) for i, page, _ in cases], SCHEMA)
    actual = extract_text(
        pages.withColumn("text", F.lit(1)), model, ("page_id", "text", "url")
    )
    assert to_multiset(actual) == to_multiset((i, None, text) for i, _, text in cases)
