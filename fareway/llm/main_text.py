"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks, each part of the article or not. The model
scores what a block shows, such as the tags and names around it, its length and
its links, and how likely an article goes on or stops from one block to the
next. It is trained on labelled pages, and the Viterbi algorithm finds the best
labels of a whole page at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.html_blocks import Block, leaf_blocks
from fareway.llm.html_examples import MAIN, labelled_pages


@dataclass(frozen=True)
class BlockLabeller:
    """Per trait, how much it speaks for the article; and scores of label pairs of neighbouring blocks."""

    weights: dict[str, float]
    bias: float
    steps: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """Whether each block belongs to the article, by the best sequence of labels."""
        (stay_out, enter), (leave, stay_in) = self.steps
        weight, out, inside, came = self.weights.get, 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = self.bias + sum(weight(t, 0.0) for t in block.traits)
            if i:
                from_in = (out + stay_out < inside + leave, out + enter < inside + stay_in)
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
                came.append(from_in)
            inside += own
        label = inside > out
        found = [label]
        for from_in in reversed(came):
            label = from_in[label]
            found.append(label)
        return found[::-1][: len(blocks)]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page, self.weights)
        return "\n\n".join(b.text for b, main in zip(blocks, self.labels(blocks), strict=True) if main) if blocks else ""


def train_labeller(pages: Iterable[list[tuple[Block, bool]]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> BlockLabeller:
    """The model of greatest likelihood, by Adam over all pages at once; ``decay`` keeps weights small."""
    pages = [p for p in pages if p]
    traits = sorted({t for p in pages for b, _ in p for t in b.traits})
    at = {t: i for i, t in enumerate(traits)}
    n, longest = len(pages), max(map(len, pages))
    x = np.zeros((n, longest, len(traits) + 1), np.float32)
    y, there = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, page in enumerate(pages):
        for j, (block, main) in enumerate(page):
            x[i, j, [at[t] for t in block.traits]] = x[i, j, -1] = 1
            y[i, j], there[i, j] = main, True
    w, steps = np.zeros(x.shape[2]), np.zeros((2, 2))
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    moments = [np.zeros(w.size + 4), np.zeros(w.size + 4)]
    for step in range(1, rounds + 1):
        own = np.stack([np.zeros((n, longest)), x @ w.astype(np.float32)], 2)
        ahead, back = own.copy(), np.zeros_like(own)
        for j in range(1, longest):
            ahead[:, j] += np.logaddexp(ahead[:, j - 1, :1] + steps[0], ahead[:, j - 1, 1:] + steps[1])
        for j in range(longest - 2, -1, -1):
            after = (own + back)[:, j + 1]
            back[:, j] = np.where(there[:, j + 1, None], np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0)
        total = np.logaddexp(*(ahead + back)[:, 0].T)
        main = np.exp(np.minimum((ahead + back)[:, :, 1] - total[:, None], 0)) * there
        joint = ahead[:, :-1, :, None] + steps + (own + back)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(joint, 0)) * pairs[:, :, None, None]).sum((0, 1))
        slope = np.concatenate([np.einsum("ij,ijk->k", (main - y * there).astype(np.float32), x) / n + decay * w, ((expected - seen) / n + decay * steps).ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope**2]
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        w, steps = w - move[:-4], steps - move[-4:].reshape(2, 2)
    return BlockLabeller(dict(zip(traits, w[:-1].tolist(), strict=True)), float(w[-1]), tuple(map(tuple, steps.tolist())))


def example_blocks(pages: Iterable[str]) -> list[list[tuple[Block, bool]]]:
    """The blocks of marked pages, each with whether it is marked."""
    plain = lambda page: leaf_blocks(page.replace(MAIN, ""))
    return [[(b, marked.text.startswith(MAIN)) for b, marked in zip(plain(p), leaf_blocks(p), strict=True)] for p in pages]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole ``html``; a column of that name is replaced.

    Blocks are joined in page order by an empty line. A null or empty page, or
    one without an article, has an empty text. Without a ``labeller``, one is
    trained on the built-in labelled pages first.
    """
    labeller = labeller or train_labeller(example_blocks(labelled_pages()))

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(labeller.main_text)

    return pages.withColumn("text", text(F.col("html").cast("string")))
