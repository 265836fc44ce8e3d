"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few figures, such as the share of capital letters or
of distinct words. The model adds one lookup table per figure and a few tables
over pairs of figures. Shallow trees grow the tables: in turn, for each figure,
a tree with two cuts is fitted to what the others leave unexplained, and added
in small steps. Every table can be read and checked by eye. Scoring finds each
figure's bin and adds up the entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.text_arrays import SPACE, Words, text_blocks

FEATURES = [
    "log_bytes", "log_words", "word_bytes", "upper", "digit", "mark", "other_ascii", "non_ascii", "lines_per_word", "distinct_words", "repeated_word",
]


def _class(*codes: int) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(codes)] = 1
    return table


#: Byte classes whose share of a text's bytes is a figure: capitals, digits, marks of prose, other ASCII characters, and the rest.
_PROSE = [ord(c) for c in ".,;:?'\"()-"]
_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B)]
_CLASSES = [
    _class(*range(0x41, 0x5B)),
    _class(*range(0x30, 0x3A)),
    _class(*_PROSE),
    _class(*({*range(0x21, 0x7F)} - {*_PROSE, *_LETTERS, *range(0x30, 0x3A)})),
    _class(*range(0x80, 0x100)),
]


def text_figures(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per whole text; all are 0 for a null or empty one."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, data, offsets in text_blocks(texts):
        words, n_bytes = Words(data, offsets, SPACE), np.diff(offsets)
        rows, per_byte, per_word = slice(first, first + len(n_bytes)), 1 / np.maximum(n_bytes, 1), 1 / np.maximum(words.count, 1)

        def total(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds])

        hashes = words.hashes()
        same = np.append(hashes[1:] == hashes[:-1], False)
        same[words.bounds[1:][words.count > 0] - 1] = False
        distinct = [len(np.unique(hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        # Longer texts repeat more words; a text of n words is held against n ** 0.8.
        out[rows] = np.column_stack([
            np.log1p(n_bytes), np.log1p(words.count), total(words.end - words.start, words.bounds) * per_word,
            *(total(c[data], offsets) * per_byte for c in _CLASSES), total(data == 0x0A, offsets) * per_word,
            np.array(distinct) / np.maximum(words.count, 1) ** 0.8, total(same, words.bounds) * per_word,
        ])
    return out


def _tree(slope: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """The best step for each bin by a tree of at most two cuts."""
    def cut(a: int, b: int) -> tuple[float, int]:
        s, w = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s[:-1] ** 2 / (w[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - s[-1] ** 2 / (w[-1] + 1)
        gain[(w[:-1] < least) | (w[-1] - w[:-1] < least)] = -1
        return (float(gain.max()), a + int(gain.argmax()) + 1) if b - a > 1 else (-1.0, a)

    edges = [0, len(slope)]
    for _ in range(2):
        gain, at = max(cut(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True))
        if gain <= 0:
            break
        edges = sorted([*edges, at])
    step = np.zeros(len(slope))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _quadrants(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """The best step for each cell of a pair's grid by one cut on either axis, and its gain."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(t: np.ndarray) -> np.ndarray:
        low = t[:-1, :-1]
        return np.stack([low, t[:-1, -1:] - low, t[-1:, :-1] - low, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + low])

    s4, w4 = parts(s), parts(w)
    gain = (s4**2 / (w4 + 1)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.zeros_like(slope)
    value = np.where(w4[:, i, j] >= least, s4[:, i, j] / (w4[:, i, j] + 1), 0)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = value
    return float(gain[i, j] - s[-1, -1] ** 2 / (w[-1, -1] + 1)), step


@dataclass
class AdditiveModel:
    """Bin edges and one table per feature, tables for pairs of features, and an intercept."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)]

    def scores(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.intercept + sum((t[i] for t, i in zip(self.tables, b, strict=True)), np.zeros(len(x)))
        total += sum((t[b[i], b[j]] for (i, j), t in self.pairs.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))


def fit_additive(x: np.ndarray, y: np.ndarray, n_bins: int = 24, rounds: int = 150, n_pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """A model of the probability of ``y`` = 1 by cyclic boosting: first each feature's table, then the best pairs'."""
    edges = [np.unique(np.quantile(c, np.arange(1, n_bins) / n_bins)) for c in x.T]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if y.min() == y.max():
        return model
    b, total, least = model.bins(x), np.full(len(y), model.intercept), 0.5

    def left(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = left(total)
            step = rate * _tree(np.bincount(b[i], slope, len(table)), np.bincount(b[i], weight, len(table)), least)
            table += step
            total += step[b[i]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(edges[i]) + 1, len(edges[j]) + 1
        cell = b[i] * shape[1] + b[j]
        return _quadrants(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in left(total)), least)

    usable = [(i, j) for i, j in combinations(range(len(edges)), 2) if len(edges[i]) and len(edges[j])]
    chosen = sorted(usable, key=lambda p: -grid(*p)[0])[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(edges[i]) + 1, len(edges[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            total += step[b[i], b[j]]
    return model


def train_quality(labelled: DataFrame) -> AdditiveModel:
    """A model from ``labelled (text, quality)``, where 1 marks good texts.

    Rows with a null label are left out. The fit itself runs on the driver, so
    the number of rows must be bounded, as ``labelled_texts`` does. With one kind of label only, or none, every text gets
    that label's share as its score.
    """
    rows = labelled.where("quality is not null").select(F.col("text").cast("string"), F.col("quality").cast("int").alias("quality"))

    def describe(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(text_figures(batch.column(0))), pa.list_(pa.float64()))], names=["quality", "figures"]
            )

    found = rows.mapInArrow(describe, "quality int, figures array<double>").toPandas()
    if not len(found):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES))
    return fit_additive(np.stack(found.figures), found.quality.to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, for each whole text; a column of that name is replaced."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(text_figures(pa.Array.from_pandas(texts, type=pa.string()))))

    return docs.withColumn("score", score(F.col("text").cast("string")))
