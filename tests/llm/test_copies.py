"""Near copies, repeated passages, benchmark passages and vector links, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import embedding_links
from fareway.llm.components import connected_components
from fareway.llm.contamination import find_benchmark_passages
from fareway.llm.embedding_links import block_size, link_vectors
from fareway.llm.near_duplicates import near_duplicates
from fareway.llm.substring_dedup import drop_repeated_passages
from fareway.llm.workspace import Workspace
from tests.llm import plain

ODD = [None, "", " \n\t ", "one", "ONE", "One two", "one  two", "a b c d e", "A b c\nd e", "é É é É é É", "x " * 30_000, "."]


def _texts(seed: int) -> dict[int, str | None]:
    """Made-up texts: odd ones, a large group of near copies, chains of edits and texts that share a passage."""
    r = random.Random(seed)
    texts = list(ODD)
    base = plain.made_up_text(r, 120).split(" ")
    for _ in range(120):
        copy = list(base)
        for _ in range(r.randrange(5)):
            copy[r.randrange(len(copy))] = f"new{r.randrange(10**6)}"
        texts.append(" ".join(copy))
    for _ in range(8):
        text = plain.made_up_text(r, r.choice((6, 30, 300))).split(" ")
        for _ in range(8):
            text = list(text)
            text[r.randrange(len(text))] = f"edit{r.randrange(10**6)}"
            texts.append(" ".join(text))
    passage = plain.made_up_text(r, 40)
    texts += [f"{plain.made_up_text(r, r.choice((8, 15, 60)))}{passage}{plain.made_up_text(r, 10)}" for _ in range(60)]
    ids = r.sample(range(10**6), len(texts))
    return dict(zip(ids, texts, strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_match_all_pairs(spark, seed):
    texts = _texts(seed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("sketch", F.lit("clash")).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == plain.near_copies(texts)


def test_near_copies_of_empty_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (7, "a b c"), (8, None)], "doc_id long, text string")
    rows = sorted(near_duplicates(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.component_id, r.kept) for r in rows] == [(5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True), (None, None, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    r = random.Random(3)
    ids = r.sample(range(10**6), 900)
    links = [*zip(ids[:200], ids[1:200], strict=False), *((ids[200], x) for x in ids[201:600]), (ids[600], ids[600])]
    links += [(r.choice(ids[601:]), r.choice(ids[601:])) for _ in range(150)]
    expected = plain.components(ids, links)
    edges = spark.createDataFrame(links, "a long, b long")
    found = {x.id: x.component for x in connected_components(edges, Workspace(spark, "test")).collect()}
    assert {n: found.get(n, n) for n in ids} == expected


def test_benchmark_passages_match_a_plain_search(spark):
    r = random.Random(4)
    items = [(i, plain.made_up_text(r, r.choice((1, 4, 10, 25)), 60)) for i in range(25)]
    items += [(90, None), (91, "..."), (92, "Über-Fall"), (None, plain.made_up_text(r, 12)), (3, items[3][1]), (93, items[4][1])]
    texts = [*ODD, "über fall", "a ÜBER fall", *(t for _, t in items)]
    for _ in range(80):
        texts.append(plain.made_up_text(r, r.randrange(60), 60) + r.choice(items)[1].__str__().upper() + " " + plain.made_up_text(r, 5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1)).repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {x.doc_id: (x.n_words, x.n_hit, list(x.item_ids)) for x in find_benchmark_passages(docs, bench).collect()}
    assert found == {i: plain.benchmark_hits(t, items) for i, t in enumerate(texts)}


def test_benchmark_search_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b c"), (1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert sorted((x.n_words, x.n_hit) for x in find_benchmark_passages(docs, bench).collect()) == [(2, 0), (2, 0), (3, 3)]
    assert {x.n_hit for x in find_benchmark_passages(docs, bench.limit(0)).collect()} == {0}
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0


def test_repeated_passages_are_cut_from_all_but_the_first(spark):
    r = random.Random(5)
    sentence = lambda: " ".join(f"w{r.randrange(10**6)}" for _ in range(12)).capitalize() + ". "
    passage = "".join(sentence() for _ in range(5))
    own = ["It is. " + sentence() for _ in range(6)]
    texts = {
        1: own[0] + passage + own[1], 2: "É " + own[2] + passage.upper() + sentence() + own[3], 3: own[4] + "\n" + passage.strip(), 4: passage, 5: own[5],
        6: None, 7: "", 8: "Loop one two three. " * 30,
    }
    docs = spark.createDataFrame([(k, v, 7) for k, v in texts.items()], "doc_id long, text string, removed int")
    found = {x.doc_id: x for x in drop_repeated_passages(docs).collect()}
    assert {k: v.text for k, v in found.items()} == {
        1: texts[1], 2: texts[2].replace(passage.upper(), ""), 3: own[4] + "\n", 4: "", 5: texts[5], 6: None, 7: "", 8: "Loop one two three. ",
    }
    for k, row in found.items():
        kept, at = "", 0
        for start, end in row.removed:
            kept, at = kept + texts[k][at:start], end
        assert row.text is None or kept + texts[k][at:] == row.text
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_cuts_of_different_texts_with_one_id(spark):
    r = random.Random(7)
    passage = " ".join(f"é{r.randrange(10**6)}" for _ in range(30)) + "."
    texts = ["Erste Zeile\n" + passage, "x\n" + passage + "\nEnde", passage]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2])], "doc_id long, text string")
    found = sorted((x.doc_id, x.text) for x in drop_repeated_passages(docs).collect())
    whole_first = [(1, texts[0]), (1, "x\nEnde"), (1, "x\nEnde"), (2, "")]
    whole_second = [(1, "Erste Zeile\n"), (1, texts[1]), (1, texts[1]), (2, "")]
    assert found in (sorted(whole_first), sorted(whole_second))


def test_repeated_passages_match_a_plain_version(spark):
    r = random.Random(8)
    pool = [" ".join(f"W{r.randrange(300)}" for _ in range(r.choice((2, 6, 15)))) + r.choice((".", "!", "?")) for _ in range(60)]
    texts = {i: "".join(r.choice(pool) + r.choice((" ", " ", "\n")) for _ in range(r.randrange(12))) for i in r.sample(range(1000), 150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    assert {x.doc_id: x.text for x in drop_repeated_passages(docs).collect()} == plain.without_repeats(texts)


def test_pages_of_one_template_below_the_threshold(spark):
    # Each page shares 73 % with every other one, which makes no copies; three pages are real copies.
    r = random.Random(9)
    template = [f"t{i}" for i in range(400)]
    texts = {i: " ".join([*template, *(f"own{i}-{j}" for j in range(70 + i % 3))]) for i in range(400)}
    texts |= {1000 + i: texts[i] + f" more{r.randrange(10**6)}" for i in range(3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates(docs).collect()}
    assert found == plain.near_copies(texts)


def test_blocks_grow_with_the_vectors_up_to_a_tasks_memory():
    sent = lambda n: n * math.ceil(n / block_size(n, 64, 8))
    assert sent(250_000) <= 1.1 * 5 * sent(50_000)
    assert [block_size(n, 64, 8) for n in (0, 1000, 10**9)] == [512, 512, 65536]
    assert block_size(10**9, 10**6, 8) == 512


@pytest.mark.parametrize("size", [None, 60])
def test_vector_links_match_all_pairs(spark, monkeypatch, size):
    if size:
        monkeypatch.setattr(embedding_links, "block_size", lambda *_: size)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 12))
    vectors = [c + rng.normal(size=12) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.25, 0.3)]
    dense = rng.normal(size=12)
    vectors += [dense * rng.uniform(1e-3, 1e3) + 0 for _ in range(20)] + [dense + rng.normal(size=12) * 0.2 for _ in range(700)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None], [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0]]
    ids = rng.permutation(5000)[: len(vectors) + len(odd)].tolist()
    rows = list(zip(ids, [*(v.tolist() for v in vectors), *odd], strict=True))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("links", F.lit(0)).repartition(4)
    found = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in link_vectors(table).collect()}
    x = np.stack(vectors)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)] + [(ids[-2], ids[-1])]
    component = plain.components(ids, links)
    counts = dict(zip(ids, [*near.sum(1).tolist(), 0, 0, 0, 0, 0, 0, 1, 1], strict=True))
    assert found == {i: (counts[i], component[i], component[i] == i) for i in ids}
    assert link_vectors(table.limit(0)).count() == 0
