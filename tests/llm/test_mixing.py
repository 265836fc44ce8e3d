"""Training mixes: targets met, copies bounded, the same result on every run."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fareway.llm import tasks
from fareway.llm.mixing import mix_documents, share_out, word_count


def test_shares_beyond_what_a_source_has_go_to_the_others():
    assert share_out([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert share_out([10, 1000, 0], [5, 2, 1]) == [30, 980, 0]
    assert share_out([0, 0], [1, 1]) == [0, 0] and share_out([], []) == []


def test_words_are_split_at_white_space_only(spark):
    texts = [None, "", " \n", "a b", "\ta\x0b\x0cb\r\n", "a\x00b\x85c é 😀", "x " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", word_count("text").alias("n")).collect()
    assert {r.i: r.n for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_each_source_comes_near_its_target(spark, data_root, folder):
    rows = tasks.source_mix(spark, f"{data_root}/{folder}").collect()
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(d.doc_id) for d in docs)
    source, sizes, taken, targets = {d.doc_id: d.source for d in docs}, Counter(), Counter(), {}
    for d in docs:
        sizes[d.source] += len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    # A folder's sources have as few as ten documents, of 100 words and more.
    assert all(abs(taken[s] - t) <= 20 + 0.02 * t for s, t in targets.items())


def test_two_kinds_of_targets_and_splits(spark):
    r = random.Random(1)
    rows = [(i, r.choice((0, 5, 30, 200, None)), r.choice(("a", "a", "a", "b", None)), r.choice(("x", "y"))) for i in range(4000)]
    rows += [(i, 7, "a", "x") for i in range(4000, 9000)] + [(1, 30, "b", "x"), (None, 30, "b", "x")]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, size long, source string, lang string, copies string")
    total = sum(x[1] or 0 for x in rows)
    targets = {"source": [("a", 0.5 * total), ("b", 0.3 * total), (None, 0.2 * total)], "lang": [("x", 0.6 * total), ("y", 0.4 * total)]}
    found = mix_documents(docs, targets).collect()
    assert len(found) == len(rows) and {x.copies for x in found} <= {0, 1, 2, 3}
    for column, wanted in targets.items():
        for value, target in wanted:
            assert sum((x["size"] or 0) * x.copies for x in found if x[column] == value) == pytest.approx(target, rel=0.001)
    key = lambda x: (str(x.doc_id), x["size"] or 0, str(x.source), x.copies)
    again = mix_documents(docs.repartition(11), targets).collect()
    assert sorted(map(key, again)) == sorted(map(key, found))


def test_groups_left_out_without_target_and_no_rows(spark):
    docs = spark.createDataFrame([(i, 10, "abc"[i % 3]) for i in range(300)], "doc_id long, size int, source string")
    found = mix_documents(docs, {"source": [("a", 0), ("b", 3000)]}).collect()
    assert {(x.source, x.copies) for x in found} == {("a", 0), ("b", 3), ("c", 1)}
    assert mix_documents(docs.limit(0), {"source": []}).collect() == []
