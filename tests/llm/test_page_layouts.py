"""The main text of pages in layouts of many kinds; all pages are made up for the test."""

import itertools

import numpy as np
import pytest

from tabreg.llm import html_text
from tabreg.llm.labelled_pages import LAYOUTS, PAGES, composed_pages

PROSE = "The river rose by two metres overnight, and the lower town was closed to traffic. Nobody was hurt, said the mayor."


def right_runs(pages, model):
    """Part of all runs of text that are told right, and of pages whose article comes back with text."""
    right, found = [], []
    for source in pages:
        page = html_text.Page(source)
        right += [main == page.label[block] for (block, run), main in zip(page.runs, html_text.main_runs([page], model)[0]) if run.strip()]
        found.append(bool(html_text.extract([source], model)[0]))
    return np.mean(right), np.mean(found)


@pytest.mark.parametrize("layout", ["unknown", "plain", "names"])
def test_layouts_kept_out_of_training(layout):
    model = html_text.trained(PAGES + composed_pages(tuple(x for x in LAYOUTS if x != layout)))
    right, found = right_runs(composed_pages((layout,), 40, seed=9), model)
    assert right > 0.97 and found > 0.97


def test_pages_without_telling_names():
    pages = [
        f"<body><div>{PROSE * 5}</div></body>",
        f"<body>{PROSE * 5}</body>",
        f"<html><body><table><tr><td><a href=/>Home</a><br><a href=/n>News</a></td><td><p>{PROSE}</p><p>{PROSE}</p></td></tr></table></body></html>",
        f"<p>{PROSE}</p>",
        PROSE,
    ]
    assert html_text.extract(pages, html_text.trained()) == [PROSE * 5, PROSE * 5, f"{PROSE} {PROSE}", PROSE, PROSE]


def test_reader_comments_and_controls_are_left_out():
    page = f"""<body><article><h1>Rise</h1><p>{PROSE}</p><button>Listen to it</button><select><option>Large print<option>Small print</select></article>
    <section class="responses"><p>I was there, and it was bad.</p></section><div id="disqus_thread"><p>Thanks for writing this down.</p></div></body>"""
    assert html_text.extract([page], html_text.trained()) == [f"Rise {PROSE}"]


def test_marginals_equal_those_of_all_states():
    page = html_text.Page("<body><div><p>One.</p><p>Two.</p></div><ul><li>Three<li>Four</ul></body>")
    forest = html_text.Forest.of([page])
    rng = np.random.default_rng(0)
    weights, pair = rng.normal(size=html_text.FEATURES), rng.normal(size=(2, 2))
    n = len(page.parent)
    own = np.array([weights[codes].sum() for codes in page.features()])
    total, main = 0.0, np.zeros(n)
    for states in itertools.product((0, 1), repeat=n):
        score = np.exp(own @ states + sum(pair[states[page.parent[i]], states[i]] for i in range(1, n)))
        total += score
        main += score * np.array(states)
    np.testing.assert_allclose(np.exp(forest.marginals(weights, pair)[0][:, 1]), main / total, rtol=1e-9)
