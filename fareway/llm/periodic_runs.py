"""Stretches of a text that repeat the same words over and over, found and cut down to one round.

Crawled pages and machine-written text get stuck in loops, of one word or of
whole paragraphs. Such a run is found exactly, whatever its period.

A run is long enough that its words stand in windows that occur twice in the
text. Sums of word hashes rule out all words without such a window at once, and
only the stretches that are left are searched; they hold every run in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.lyndon import find_runs
from fareway.llm.text_arrays import AS_IS, Words, mix, text_blocks

MIN_WORDS = 24
MIN_TIMES = 3


def _in_repeated_windows(words: Words, width: int) -> np.ndarray:
    """Whether each word stands in a window of ``width`` words whose like occurs elsewhere in its text."""
    row = np.repeat(np.arange(len(words.count)), words.count)
    inside = np.zeros(len(row) + 1, np.int64)
    if len(row) >= width:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes())])
        start = np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :])
        # Equal windows have equal sums; the few others that do are only searched in vain.
        seen = (sums[start + width] - sums[start]) ^ mix(row[start].astype(np.uint64))
        start = start[pd.Series(seen).duplicated(keep=False).to_numpy()]
        inside[start] += 1
        np.subtract.at(inside, start + width, 1)
    return np.cumsum(inside)[:-1] > 0


def _runs(words: list[bytes], searched: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], searched.astype(np.int8), [0]])))
    found = []
    for a, b in edges.reshape(-1, 2).tolist():
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(w, len(numbers)) for w in words[a:b]]
        found += [(a + start, length, period) for start, length, period in find_runs(symbols, least, times)]
    return found


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """``docs`` with each run in ``text`` cut down to its first round, plus ``runs``.

    A run is a stretch of words in which every word equals the one a period
    before it, for the smallest such period, and which can't be made longer. It
    counts with at least ``min_words`` words and ``min_times`` (3 or more)
    periods. ``runs`` lists ``(start, length, period)`` in words of the original
    text, by start and period. Words are split at white space, case counts, and
    kept words are joined by one blank. A null text stays null and, like an
    empty one, has no runs. All other columns stay; one called ``runs`` is
    replaced.
    """
    if min_times < 3:
        raise ValueError("a run has at least three rounds")
    # The fewest words of a run, over all periods, that have their like a period later.
    width = min(max(min_words, min_times * p) - p for p in range(1, min_words + 1))

    def one(text: bytes, searched: np.ndarray) -> tuple[str, list[dict[str, int]]]:
        words = text.split()
        runs = _runs(words, searched, min_words, min_times) if searched.any() else []
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        return b" ".join(words).decode(), [{"start": s, "length": n, "period": p} for s, n, p in runs]

    @F.pandas_udf("text string, runs array<struct<start: long, length: long, period: long>>")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        found = []
        for _, data, offsets in text_blocks(pa.Array.from_pandas(texts, type=pa.string())):
            words = Words(data, offsets, fold=AS_IS)
            searched = _in_repeated_windows(words, width)
            spans = zip(offsets[:-1], offsets[1:], words.bounds[:-1], words.bounds[1:], strict=True)
            found += [one(data[a:b].tobytes(), searched[i:j]) for a, b, i, j in spans]
        return pd.DataFrame(found, columns=["text", "runs"])

    names = [c for c in docs.columns if c != "runs"]
    joined = docs.select(*names, collapse(F.col("text").cast("string")).alias("__found"))
    text = F.when(F.col("text").isNotNull(), F.col("__found.text")).alias("text")
    return joined.select(*(text if c == "text" else F.col(c) for c in names), F.col("__found.runs").alias("runs"))
