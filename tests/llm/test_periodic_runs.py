"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import pytest

from fareway.llm.lyndon import find_runs, lyndon_groups
from fareway.llm.periodic_runs import collapse_runs


def _plain_runs(x: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(x) // times + 1):
        start = 0
        while start + p < len(x):
            end = start
            while end + p < len(x) and x[end] == x[end + p]:
                end += 1
            if end > start and end + p - start >= max(least, times * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _sequence(r: random.Random) -> list[int]:
    """Random symbols, often with a stretch of rounds in them."""
    kinds = r.choice((1, 2, 3, 8))
    x = [r.randrange(kinds) for _ in range(r.randrange(60))]
    at = r.randrange(len(x) + 1)
    return x[:at] + (x[at : at + r.randrange(1, 9)] * 9)[: r.randrange(50)] + x[at:]


def test_longest_lyndon_words():
    r = random.Random(1)
    for _ in range(300):
        x = _sequence(r)
        size, group = lyndon_groups(x)
        words = []
        for i in range(len(x)):
            end = i + 1
            while end < len(x) and x[end:] > x[i:]:
                end += 1
            words.append(tuple(x[i:end]))
        assert size == [len(w) for w in words]
        assert len(set(zip(words, group, strict=True))) == len(set(words)) == len(set(group))


def test_runs_match_all_periods():
    r = random.Random(2)
    for _ in range(1000):
        x, times = _sequence(r), r.choice((3, 4))
        least = r.choice((3, 6, 12))
        assert find_runs(x, least, times) == _plain_runs(x, least, times)


def test_texts_keep_one_round(spark):
    r = random.Random(3)
    texts = [None, "", " \n ", "word " * 100_000, "A a " * 12, "a b\tc\n" * 8, "\x85 \x00 " * 12, "é " * 23, "é " * 24]
    for _ in range(300):
        x = [f"w{v}" for _ in range(r.randrange(1, 4)) for v in _sequence(r)]
        texts.append(r.choice((" ", "\n", "  ")).join(x))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(5)
    found = {x.doc_id: x for x in collapse_runs(docs).collect()}
    assert found[0].text is None and found[0].runs == [] and len(found) == len(texts)
    for i, text in enumerate(texts[1:], 1):
        words = text.encode().split()
        runs = _plain_runs(words, 24, 3) if len(words) < 10_000 else [(0, 100_000, 1)]
        assert [tuple(x) for x in found[i].runs] == runs
        dropped = {j for s, n, p in runs for j in range(s + p, s + n)}
        assert found[i].text == b" ".join(w for j, w in enumerate(words) if j not in dropped).decode()
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="three"):
        collapse_runs(docs, min_times=2)
