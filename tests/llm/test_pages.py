"""Main text of pages in common layouts, and the best labels against all label sequences."""

from __future__ import annotations

import random
from itertools import product

import pytest

from fareway.llm.html_examples import labelled_pages
from fareway.llm.main_text import BlockLabeller, Block, example_blocks, train_labeller

LONG = "The council met on Monday and agreed, after a long debate, to build the new bridge. Work starts in spring and takes two years."
SHORT = "That is all for now."


@pytest.fixture(scope="module")
def labeller() -> BlockLabeller:
    return train_labeller(example_blocks(labelled_pages()))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p>{LONG}</p><svg class='icon' viewBox='0 0 1 1'/><p>{SHORT}</p></article>", [LONG, SHORT]),
        (f"<title>News</title><article><header><h1>A bridge at last</h1></header><p>{LONG}</p><p>{LONG}</p></article>", ["A bridge at last", LONG, LONG]),
        (f"<article><h1>A bridge</h1><p>{LONG}</p><div class='comments'><p>Well done, I liked it.</p></div><p>{SHORT}</p></article>", ["A bridge", LONG, SHORT]),
        (f"<article><h1>A bridge</h1><p>{LONG}</p><section class='comments'><p>About time, I would say, thank you.</p></section><p>{LONG}</p></article>", ["A bridge", LONG, LONG]),
        (f"<title>A bridge</title><div id='header'><h1>The Daily Site</h1></div><article><h1>A bridge</h1><p>{LONG}</p></article>", ["A bridge", LONG]),
    ],
    ids=["drawing", "header of the article", "comments inside", "comments in a section", "name of the site"],
)
def test_whole_articles_and_nothing_else(labeller, page, text):
    assert labeller.main_text(f"<html><body>{page}<footer>&copy; 2020 The Daily Site</footer></body></html>").split("\n\n") == text


def test_labels_are_the_best_of_all_sequences():
    r = random.Random(1)
    score = lambda: r.uniform(-3, 3)
    for _ in range(100):
        model = BlockLabeller({t: score() for t in "abcd"}, score(), ((score(), score()), (score(), score())))
        blocks = [Block("x", set(r.sample("abcde", r.randrange(4)))) for _ in range(r.randrange(1, 9))]
        own = [model.bias + sum(model.weights.get(t, 0) for t in b.traits) for b in blocks]
        total = lambda y: sum(o for o, main in zip(own, y) if main) + sum(model.steps[a][b] for a, b in zip(y, y[1:]))
        assert total(model.labels(blocks)) == pytest.approx(max(map(total, product((False, True), repeat=len(blocks)))))
