"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Reviewers confirm toxic texts; the rest of a corpus isn't known to be clean.
The classifier therefore never sees a clean example. It minimises the
non-negative positive-unlabelled risk: with a share ``prior`` of toxic texts,
the loss of calling unlabelled texts clean, less the part of it that the toxic
ones among them cause, can't be below zero; where an update would take it
there, the step goes the other way. That keeps the model from learning its
unlabelled texts by heart.

A text is described by which stems it uses: whole words and their first four
and six bytes, so that inflected forms of an insult count alike. Each stem
counts once, so a single insult in a very long text weighs as much as in a
short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.text_arrays import Words, text_blocks
from fareway.llm.workspace import Workspace

MAX_STEMS = 1024
STEM_BYTES = (4, 6)
_NO_WORD = np.ones(256, dtype=bool)
_NO_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _stems(words: Words) -> Iterator[np.ndarray]:
    """For each kind of stem, one hash for each word of the block."""
    yield words.hashes().view(np.int64)
    for n in STEM_BYTES:
        yield words.hashes(end=np.minimum(words.start + n, words.end)).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over stems: sorted stem hashes, their weights and the intercept."""

    stems: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The estimated probability that each text is toxic; null and empty texts get that of a text without any known stem."""
        # A bit for the top bits of each known stem settles most words without a search.
        known = np.zeros(1 << 20, dtype=bool)
        known[self.stems.view(np.uint64) >> np.uint64(44)] = True
        sums = np.full(len(texts), self.intercept)
        for first, data, offsets in text_blocks(texts):
            words = Words(data, offsets, _NO_WORD)
            row = np.repeat(np.arange(len(offsets) - 1), words.count)
            found = []
            for stems in _stems(words):
                maybe = np.flatnonzero(known[stems.view(np.uint64) >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.stems, stems[maybe]), max(0, len(self.stems) - 1))
                hit = self.stems[at] == stems[maybe] if len(self.stems) else np.zeros(0, bool)
                found.append(row[maybe][hit] * len(self.stems) + at[hit])
            pairs = np.unique(np.concatenate(found))
            if len(pairs):
                np.add.at(sums, first + pairs // len(self.stems), self.weights[pairs % len(self.stems)])
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with the least non-negative risk.

    Rows are texts, columns are features. ``prior`` is the share of positives
    among the unlabelled rows. Uses Adam on the whole data with the logistic loss.
    """
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def pull(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) for x in (positive, unlabelled))
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        clean = pull(unlabelled, u) - prior * pull(positive, p)
        slope = prior * pull(positive, p - 1) + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(labelled: DataFrame, prior: float | None = None, max_stems: int = MAX_STEMS) -> ToxicityModel:
    """A model from ``labelled (text, toxic)``.

    Rows with ``toxic = 1`` are the confirmed examples. All rows together, their
    labels unread, are the unlabelled text. ``prior`` is the share of toxic
    texts in it, by default the share of rows with label 1. Rows with a null
    label only count as unlabelled text. The fit itself runs on the driver, so
    the number of rows must be bounded, as ``labelled_texts`` does. Without any toxic row, every text scores the same, near 0.
    """
    work = Workspace(labelled.sparkSession, "toxicity")
    rows = labelled.select("text", F.coalesce(F.col("toxic").cast("int") == 1, F.lit(False)).cast("int").alias("toxic"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                words = Words(data, offsets, _NO_WORD)
                kinds = list(_stems(words))
                own = [np.unique(np.concatenate([k[a:b] for k in kinds])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                lists = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, own)]), np.concatenate(own)).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(own)), lists], names=["toxic", "stems"])

    seen = work.save(rows.mapInArrow(describe, "toxic int, stems array<long>"), "stems")
    n_rows, n_toxic = seen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        work.drop(seen)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(0.5 / (n_rows + 1))))
    prior = min(max(prior if prior is not None else n_toxic / n_rows, 1e-4), 0.9)

    # Stems of several confirmed texts of which, by the prior, at least half of all uses are toxic.
    uses = seen.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("p"), F.count("*").alias("u"))
    share_p, share_u = F.col("p") / n_toxic, F.col("u") / n_rows
    telling = uses.where("p >= 3").where(prior * share_p >= 0.5 * share_u).orderBy(F.desc(share_p - share_u), "stem").limit(max_stems)
    stems = np.sort(np.array([r.stem for r in telling.select("stem").collect()], dtype=np.int64))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(stems, x.values.to_numpy())).tolist() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int32()))], names=["toxic", "at"])

    table = seen.mapInArrow(locate, "toxic int, at array<int>").groupBy("toxic", "at").count().collect()
    work.drop(seen)
    x = np.zeros((len(table), len(stems)), dtype=np.float32)
    for i, r in enumerate(table):
        x[i, r["at"]] = 1
    times, toxic = np.array([r["count"] for r in table]), np.array([r["toxic"] for r in table], dtype=bool)
    weights, intercept = fit_positive_unlabelled(np.repeat(x[toxic], times[toxic], 0), np.repeat(x, times, 0), prior)
    return ToxicityModel(stems, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, for each whole text; a column of that name is replaced."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(pa.Array.from_pandas(texts, type=pa.string())))

    return docs.withColumn("score", score(F.col("text").cast("string")))
