"""Test main-text extraction. All pages, including their comments and notices, are synthetic."""

import math
import random
from itertools import compress, product

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from zoneflow.llm.extraction import fit_extractor, self_labelled, with_main_text
from zoneflow.llm.extraction.blocks import extract_leaf_blocks
from zoneflow.llm.extraction.crf import BlockLabeller, LogLikelihood
from zoneflow.llm.extraction.features import FeatureChain, build_feature_chain
from zoneflow.llm.extraction.layouts import composed_page
from zoneflow.scratch import create_local_dataframe

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs to its northern wall. "
    * 2
)
SECOND_PARAGRAPH = (
    "Ferries will run on the winter timetable until the last crane has been taken down. "
    * 2
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>It was time.</p><h2>Ferries</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Harbour reopens {FIRST_PARAGRAPH}It was time. Ferries {SECOND_PARAGRAPH}".strip()
)
NAV_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years and never seen such a waste of public money.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Post</h1><nav>{NAV_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under local news.</footer></article><section id=comments><h2>2 replies</h2>
        <article>{COMMENT_HTML}</article></section></main><aside>{COMMENT_HTML}</aside>
        <footer>© Post</footer>""",
    "named": f"""<div class=cookie-bar><p>We use cookies to improve this site.</p></div>
        <div id=topMenu>{NAV_HTML}</div><div class="page has-sidebar"><div class=post-body>{ARTICLE_HTML}
        <div class=ad-slot>Buy two boats and get one free.</div></div>
        <div class=comment-list><div class=content>{COMMENT_HTML * 9}</div></div></div>
        <form><p>Get our letter every week.</p><input><button>Join</button></form>""",
    "bare": f"<div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}</div><div>© 2020 Post</div>",
    "nothing but the story": ARTICLE_HTML,
    "frame around main": f"""<nav>{NAV_HTML}</nav><div class=content-sidebar-wrap><main><article>
        {ARTICLE_HTML}</article></main><aside>{COMMENT_HTML}</aside></div>""",
    "frame around the headline": f"""<div class="layout sidebar-right"><div class=post>{ARTICLE_HTML}</div>
        <div class=sidebar>{COMMENT_HTML}</div></div>""",
    "all in a form": f"""<form id=page><div id=menu>{NAV_HTML}</div><div id=content>{ARTICLE_HTML}</div>
        <div id=footer>© Post</div></form>""",
    "teaser with a headline": f"""<div class=sidebar><article><h1>Read on</h1>{COMMENT_HTML}</article>
        </div><article>{ARTICLE_HTML}</article>""",
    "name of a state": f"<nav>{NAV_HTML}</nav><article class='post comments-open'>{ARTICLE_HTML}</article>",
    "run-together names": f"""<div id=mainnav>{NAV_HTML}</div><div class=commentary>{ARTICLE_HTML}</div>
        <ol class=commentlist><li>{COMMENT_HTML}<li>{COMMENT_HTML}</ol><div id=sitefooter>{COMMENT_HTML}</div>""",
    "custom elements": f"""<app-header>Daily Post</app-header><cookie-banner>We use cookies.
        </cookie-banner><div>{ARTICLE_HTML}</div><app-comments>{COMMENT_HTML * 3}</app-comments>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_extractor(
        self_labelled(create_local_dataframe(spark, [], "html string"))
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a<b>b</b> c<br>d<p>e\n\t f<p>g</p>h", ["ab c d", "e f", "g", "h"]),
        ("&lt;p&gt; &amp;amp; &#233;&eacute &unknown;", ["<p> &amp; éé &unknown;"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p hidden>h<p style='display: none'>s</p><svg><text>v</text></svg><p title='>'>a",
            ["a"],
        ),
        (
            "<b><p>a</b>b</p></div></i><![if x]>c<![endif]><select><option>o</select>",
            ["ab", "c"],
        ),
        ("<table><tr><td>a<td><p>b<tr><td>c</table>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "a <local-time>b</local-time> c<site-footer>d</site-footer>e",
            ["a b c", "d", "e"],
        ),
    ],
    ids=[
        "blocks",
        "references",
        "code",
        "hidden",
        "broken",
        "implied ends",
        "deep",
        "custom",
    ],
)
def test_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


def random_chain(rng, length):
    return FeatureChain(
        [rng.sample("abcde", 2) for _ in range(length)], rng.choices(range(3), k=length)
    )


def score(model, chain, labels):
    main_block_features = compress(chain.features, labels)
    emission_score = sum(
        model.weights[name] for names in main_block_features for name in names
    )
    transitions = zip(chain.joints[1:], labels, labels[1:])
    return emission_score + sum(
        model.transitions[edge_type][prev][curr]
        for edge_type, prev, curr in transitions
    )


@pytest.mark.parametrize("length", range(8))
def test_viterbi_finds_highest_scoring_label_sequence(length):
    rng = random.Random(length)
    np_rng = np.random.default_rng(length)
    weights = dict(zip("abcde", np_rng.normal(size=5).tolist()))
    model = BlockLabeller(weights, np_rng.normal(size=(3, 2, 2)).tolist())
    chain = random_chain(rng, length)
    label_sequences = product([False, True], repeat=length)
    best_labels = max(label_sequences, key=lambda labels: score(model, chain, labels))
    assert model.label(chain) == list(best_labels)


def test_log_likelihood_gradient_matches_finite_differences():
    rng = random.Random(15)
    chains = [random_chain(rng, length) for length in (1, 4, 6)]
    labels = [[rng.random() < 0.5 for _ in chain.joints] for chain in chains]
    likelihood = LogLikelihood(chains, labels)

    def compute_log_likelihood(parameters):
        weights, transitions = likelihood.split(parameters)
        model = BlockLabeller(
            dict(zip(likelihood.names, weights)), transitions.tolist()
        )
        total = 0
        for chain, true_labels in zip(chains, labels):
            label_sequences = product([False, True], repeat=len(true_labels))
            total += score(model, chain, true_labels)
            total -= math.log(
                sum(
                    math.exp(score(model, chain, sequence))
                    for sequence in label_sequences
                )
            )
        return total

    theta = np.random.default_rng(15).normal(size=likelihood.parameter_count)
    steps = 1e-5 * np.eye(len(theta))
    numerical_gradient = [
        (compute_log_likelihood(theta + step) - compute_log_likelihood(theta - step))
        / 2e-5
        for step in steps
    ]
    assert likelihood.gradient(theta) == pytest.approx(numerical_gradient, abs=1e-6)


def test_block_accuracy_on_held_out_synthetic_pages(labeller):
    is_correct = []
    for html, main_text in map(composed_page, range(10_000, 10_200)):
        blocks, main_lines = extract_leaf_blocks(html), main_text.split("\n")
        labels = labeller.label(build_feature_chain(blocks))
        is_correct += [
            label == (block.text in main_lines) for block, label in zip(blocks, labels)
        ]
    assert np.mean(is_correct) > 0.97


def test_extracts_main_text_from_handwritten_layouts_and_edge_cases(spark, labeller):
    long_page = (
        f"<nav>{NAV_HTML}</nav><article>{'<p>Long é😀 story.' * 50_000}</article>"
    )
    expected = {name: ARTICLE_TEXT for name in LAYOUTS} | dict.fromkeys(
        ["null", "empty", "menu"], ""
    )
    expected["long"] = " ".join(["Long é😀 story."] * 50_000)
    edge_cases = {
        "null": None,
        "empty": "",
        "menu": f"<nav>{NAV_HTML}</nav>",
        "long": long_page,
    }
    pages_df = create_local_dataframe(
        spark, (LAYOUTS | edge_cases).items(), "name string, html string"
    )
    extracted_df = with_main_text(
        pages_df.selectExpr("*", "1 AS text", "'x' AS n_chars"), labeller
    )
    assert collect_sorted_rows(extracted_df, "name", "text", "n_chars") == [
        (name, text, len(text)) for name, text in sorted(expected.items())
    ]


def test_training_labels_determine_extracted_text(spark):
    training_rows = [
        (f"<aside>note {n}</aside><article>story {n}.</article>", f"note  {n}")
        for n in range(9)
    ]
    training_rows += [training_rows[0], (None, "x"), ("x", None)]
    training_df = create_local_dataframe(
        spark, training_rows, "html string, main_text string"
    )
    page_df = create_local_dataframe(
        spark, [("<aside>note</aside><article>story.</article>",)], "html string"
    )
    assert collect_sorted_rows(
        with_main_text(page_df, fit_extractor(training_df)), "text"
    ) == [("note",)]
    assert collect_sorted_rows(
        with_main_text(page_df, fit_extractor(training_df.limit(0))), "text"
    ) == [("",)]
