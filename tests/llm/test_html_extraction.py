from itertools import product

import numpy as np
import pytest

from tendertrace.llm.dom import FEATURE_SIZES, Page
from tendertrace.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tendertrace.llm.page_layouts import generate_labelled_pages, labelled_page
from tendertrace.llm.tree_model import (
    CLUTTER,
    Forest,
    TreeModel,
    build_node_table,
    label_nodes,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import sorted_rows, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_PAGE = "<nav><a href=x>Home</a></nav><div><p>First words</p>Last words</div>"

# The pages below, including their notices and comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night and by morning the lower town stood in a foot of brown water."
SECOND_PARAGRAPH = "Nobody was hurt, but the bakery and the school will stay closed until the cellars have dried out."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>It rained.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"High water\n{FIRST_PARAGRAPH}\nIt rained.\n{SECOND_PARAGRAPH}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>Local news</a><li><a href='/about'>About us</a></ul>"
COMMENT = "<p>I have lived here for forty years and I have never seen anything like it, I must say.</p>"
LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"<header><h1>Town Post</h1>{MENU}</header><main><article>{ARTICLE}</article>"
    f"<aside><h2>About</h2>{COMMENT}</aside></main><footer><p>Printed on recycled electrons.</p></footer>",
    "named": f"<div id=cookieBanner>We use cookies to improve your visit. <button>OK</button></div>"
    f"<div class='wrap has-sidebar'><div class=post-content>{ARTICLE}</div><div class=sidebar>{COMMENT}</div></div>",
    "unnamed": f"<div class=c1>{MENU}</div><div class=c2><div class=c3>{ARTICLE}</div></div><div>Town Post 2024</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Town Post 2024</table>",
    "many comments": f"<article>{ARTICLE}</article><section id=comments>"
    + f"<article>{COMMENT}</article>" * 900,
    "clutter inside": f"<article>{ARTICLE}<div class=advert>Buy two umbrellas and get a third one free.</div>"
    f"<form><p>Sign up for our letter.</p><input></form><div class=comments>{COMMENT * 5}</div></article>",
    "longer text beside": f"<div>{COMMENT}</div><article>{ARTICLE}</article><div class=box>{COMMENT * 9}</div>",
    "unnamed comments": f"<div class=c1>{ARTICLE}</div><div class=c2>"
    + f"<div class=c3>{COMMENT * 3}</div>" * 9,
    "form around": f"<form><div class=menu>{MENU}</div><div id=content>{ARTICLE}</div></form>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_labelled_pages(spark))


@pytest.fixture
def random_model():
    return TreeModel(
        *np.random.default_rng(1).normal(0, 0.4, (2, sum(FEATURE_SIZES), 3, 3))
    )


def brute_force_labelling_probabilities(
    model: TreeModel, forest: Forest
) -> dict[tuple, float]:
    potentials = model.potentials(forest)
    nodes = np.arange(1, len(forest.parents))
    weights = {
        tuple(states): potentials[
            nodes, states[forest.parents[nodes]], states[nodes]
        ].prod()
        * (states[0] != CLUTTER)
        for states in map(np.array, product(range(3), repeat=len(forest.parents)))
    }
    total = sum(weights.values())
    return {states: weight / total for states, weight in weights.items()}


def test_message_passing_marginals_match_brute_force(random_model):
    nodes = build_node_table(Page(SMALL_PAGE))
    labellings = brute_force_labelling_probabilities(random_model, Forest([nodes]))
    expected = sum(
        probability * np.eye(3)[list(states)]
        for states, probability in labellings.items()
    )
    actual, _ = random_model.marginals(Forest([build_node_table(Page(ARTICLE)), nodes]))
    np.testing.assert_allclose(actual[-len(nodes) :], expected, atol=1e-12)


def test_gradients_match_finite_differences(random_model):
    page = Page(SMALL_PAGE)
    forest = Forest([build_node_table(page)])
    labels = label_nodes(page, "First words\nLast words")
    weights = np.stack([random_model.transition_weights, random_model.evidence_weights])
    step = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
    before, after = (
        np.log(
            brute_force_labelling_probabilities(TreeModel(*params), forest)[
                tuple(labels)
            ]
        )
        for params in (weights, weights + step)
    )
    assert after - before == pytest.approx(
        (random_model.gradients(forest, labels) * step).sum(), rel=1e-4
    )


def test_exact_match_rate_on_held_out_layouts(model):
    html, expected = zip(*map(labelled_page, range(10_000, 10_300)))
    assert (
        np.mean(np.equal(predict_main_texts(list(map(Page, html)), model), expected))
        > 0.95
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, name):
    assert predict_main_texts([Page(LAYOUTS[name])], model) == [MAIN_TEXT]


def test_strips_markup_and_decodes_html_entities(model):
    html = (
        "<title>Tab</title><style>p {}</style><script>var end = '</p>';</script><![odd]><!-- <p>draft</p> -->"
        "<ARTICLE><h1> Fish &amp;\n chips </h1><p>Caf&eacute; <b>un</b>closed&#33;<p>a &lt;b&gt;&nbsp;c<br>next</div>"
        "<svg><text>label</text></svg><p style='display: none'>secret</p><p>See <a href=x>this</a> for the whole story"
    )
    expected_blocks = [
        "Fish & chips",
        "Café unclosed!",
        "a <b> c",
        "next",
        "See this for the whole story",
    ]
    assert predict_main_texts([Page(html)], model) == ["\n".join(expected_blocks)]


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{MENU}</nav>", ""),
        (3, None, "<article><p>😀 é</p></article>", "😀 é"),
        (3, None, "<article><p>😀 é</p></article>", "😀 é"),
        (
            4,
            "u",
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
        (
            5,
            "u",
            f"{'<div>' * 3000}<article>{ARTICLE}</article><footer>End</footer>",
            MAIN_TEXT,
        ),
        (
            6,
            "u",
            f"<article><p>{FIRST_PARAGRAPH}&#{'9' * 5000};",
            f"{FIRST_PARAGRAPH}�",
        ),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(table(spark, cases, PAGES_SCHEMA)), model
    )
    assert collect_sorted_rows(extracted_df) == sorted_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), model).collect() == []


def test_replaces_invalid_utf8(spark, model):
    # The byte is deliberately invalid UTF-8.
    pages = spark.sql(
        "SELECT 1 AS page_id, 'u' AS url, '<article><p>Caf' || string(X'E9') || ' au lait' AS html"
    )
    assert extract_main_text(pages, model).first().text == "Caf� au lait"


def test_fits_extractor_on_custom_labels(spark):
    html = f"<article>{ARTICLE}</article><aside><p>Weather: wet</p></aside>"
    rows = [(html, "Weather: wet")] * 5 + [(None, "x"), ("<nav>x</nav>", None)]
    labelled_df = table(spark, rows, "html string, text string")
    assert predict_main_texts([Page(html)], fit_extractor(labelled_df)) == [
        "Weather: wet"
    ]
    with pytest.raises(ValueError):
        fit_extractor(labelled_df.limit(0))
