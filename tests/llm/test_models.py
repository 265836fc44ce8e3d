"""Toxicity, quality and main text: held-out accuracy and odd input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareway.llm import tasks
from fareway.llm.html_blocks import leaf_blocks
from fareway.llm.html_examples import labelled_pages
from fareway.llm.main_text import example_blocks, extract_main_text, train_labeller
from fareway.llm.quality_model import fit_additive, score_quality, text_figures, train_quality
from fareway.llm.text_arrays import Words, text_blocks
from fareway.llm.toxicity import fit_positive_unlabelled, score_toxicity, train_toxicity

ODD = [(1, None), (2, ""), (3, " "), (4, "word " * 200_000), (4, "word " * 200_000), (5, "\x00é😀")]


def _accuracy(spark, folder: str, scored, label: str) -> tuple[float, float]:
    """Shares of good results among held-out rows with label 1 and with label 0."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return tuple(np.mean([r.predicted == r[label] for r in rows if r[label] == y]) for y in (1, 0))


def test_held_out_toxicity(spark, data_root):
    caught, left_alone = _accuracy(spark, f"{data_root}/sf0.1", tasks.document_toxicity(spark, f"{data_root}/sf0.1"), "toxic")
    assert caught > 0.8 and left_alone > 0.98


def test_held_out_quality(spark, data_root):
    good, bad = _accuracy(spark, f"{data_root}/sf0.1", tasks.document_quality(spark, f"{data_root}/sf0.1"), "quality")
    assert good > 0.97 and bad > 0.9


def test_positive_unlabelled_fit_recovers_a_hidden_class():
    rng = np.random.default_rng(1)
    hidden = rng.random(4000) < 0.2
    x = np.column_stack([np.where(hidden, rng.random(4000) < 0.9, rng.random(4000) < 0.02), rng.random((4000, 5)) < 0.5]).astype(float)
    weights, intercept = fit_positive_unlabelled(x[hidden][:300], x, 0.2)
    assert np.mean((x @ weights + intercept > 0) == hidden) > 0.95


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:3000], y[:3000])
    assert np.mean((model.scores(x[3000:]) > 0.5) == y[3000:]) > 0.9


@pytest.mark.parametrize(("train", "score", "label"), [(train_toxicity, score_toxicity, "toxic"), (train_quality, score_quality, "quality")])
def test_scores_of_odd_rows(spark, train, score, label):
    rows = [(f"good plain words {i}", 0) for i in range(30)] + [(f"awful $$$ words {i}", 1) for i in range(30)] + [(None, 1), ("", None)]
    labelled = spark.createDataFrame(rows, f"text string, {label} int")
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("toxic", F.lit(1))
    for known in (labelled, labelled.limit(0), labelled.where(f"{label} = 0")):
        found = score(docs, train(known)).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert score(docs.limit(0), train(labelled)).count() == 0


def test_words_are_the_same_in_any_block():
    r = random.Random(3)
    texts = ["".join(r.choice("aB é\n.") for _ in range(r.randrange(30))) for _ in range(300)] + [None]
    found = []
    for limit in (1, 50, 1 << 20):
        rows = []
        for _, data, offsets in text_blocks(pa.array(texts), limit):
            words = Words(data, offsets)
            hashes = words.hashes()
            rows += [hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        found.append(rows)
    assert found[0] == found[1] == found[2]
    assert [len(x) for x in found[0]] == [len((t or "").split()) for t in texts]
    assert text_figures(pa.array([None, ""], pa.string())).sum() == 0


def test_main_text_of_pages_not_trained_on():
    pages = example_blocks(labelled_pages())
    model = train_labeller(pages[:450])
    pairs = [(a, main) for p in pages[450:] for a, (_, main) in zip(model.labels([b for b, _ in p]), p, strict=True)]
    assert np.mean([a == b for a, b in pairs]) > 0.97


def test_main_text_of_malformed_and_empty_pages(spark):
    page = (
        "<title>T</title><nav><a href=/x>Home</a></nav><article class='post'><h1>A &amp; B</h1><p><b>First&nbsp;part\n goes on.<br>And on."
        "<p title='a > b'>Second <i>part</i> is here.<script>var x = '</p>';</script></article><!-- <p>no</p> --><footer>&copy; x</footer>"
    )
    rows = [(1, page, 5), (2, None, 5), (3, "", 5), (4, "<", 5), (5, "<p", 5), (6, "<a href=\"x>" + "<div>" * 5000, 5)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text int")).collect()}
    assert found[1] == "A & B\n\nFirst part goes on. And on.\n\nSecond part is here."
    assert found[2] == found[3] == "" and len(found) == 6
    assert leaf_blocks(None) == []


def test_containers_count_at_any_depth():
    page = "<div>" * 5000 + '<footer class="legal"><div><p>Terms</p></div></footer><p>Story</p>' + "</div>" * 5000 + "<p>End</p>"
    terms, story, end = leaf_blocks(page)
    assert {"in footer", "named legal", "in div"} <= terms.traits
    assert "in div" in story.traits and not {"in footer", "named legal"} & story.traits
    assert "in div" not in end.traits
    assert "named legal" not in leaf_blocks(page, known={"named menu"})[0].traits
