"""Packing of documents into training sequences with little padding.

Documents follow each other in their order, each with an end marker, and the
stream is cut into windows. A cut is best at the end of a document, costs a
little at the end of a sentence and more inside one. Dynamic programming finds
the cuts with the least padding and penalties together: the best way to reach a
place is the best one among the places up to a window before it, and a monotone
queue keeps that minimum, so each place is handled once.

Every input partition is packed on its own, without moving any row. Only its
last window is short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fareway.llm.tokenizer import Vocabulary, vocabulary

WINDOW = 1024
END_ID = 0
#: Costs of a cut, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4, 16
#: Inside a sentence, a cut may follow every so many tokens.
INNER_STEP = 32
#: Tokens whose cuts are chosen together.
BLOCK_TOKENS = 1 << 19

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """The places to cut at, in order, such that padding and penalties are least.

    ``places`` are ascending token counts, none more than a window apart; the
    last one is always a cut.
    """
    places = [0, *places]
    costs, back = [0] * len(places), [0] * len(places)
    queue, head = [0], 0
    # costs[j] is the least cost of reaching place j plus the place itself, which makes a window's padding a constant.
    for j in range(1, len(places)):
        oldest = places[j] - window
        while places[queue[head]] < oldest:
            head += 1
        best = queue[head]
        cost = costs[best] + window + penalties[j - 1]
        costs[j], back[j] = cost, best
        while len(queue) > head and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


@dataclass
class _Part:
    """Ids of a document from its token ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def _pack(parts: list[_Part], words: Vocabulary, window: int, done: int, last: bool) -> tuple[dict[str, list], int, list[_Part]]:
    """The pieces of all full windows, the number of windows so far, and what is left for the next block."""
    ids = np.concatenate([p.ids for p in parts])
    ends = np.cumsum([len(p.ids) for p in parts])
    begins = ends - [len(p.ids) for p in parts]
    penalty = np.full(len(ids), -1)
    penalty[INNER_STEP - 1 :: INNER_STEP] = INNER_CUT
    penalty[:-1][words.closes[ids[:-1]] & words.spaced[ids[1:]]] = SENTENCE_CUT
    penalty[ends - 1] = 0
    places = np.flatnonzero(penalty >= 0)
    cuts = np.array(best_cuts((places + 1).tolist(), penalty[places].tolist(), window))
    rest: list[_Part] = []
    if not last:
        at = int(cuts[-2]) if len(cuts) > 1 else 0
        for p, a, b in zip(parts, begins, ends, strict=True):
            if b > at:
                skip = max(0, at - int(a))
                rest.append(_Part(p.doc_id, p.start + skip, p.ids[skip:], p.doc_tokens))
        cuts = cuts[:-1]
        if not len(cuts):
            return {}, done, rest
    stops = np.union1d(cuts, ends[ends <= cuts[-1]])
    starts = np.concatenate([[0], stops[:-1]])
    part, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
    raw = ids.astype("<u4").tobytes()
    return {
        "doc_id": [parts[i].doc_id for i in part],
        "start": [parts[i].start + int(a - begins[i]) for i, a in zip(part, starts, strict=True)],
        "length": stops - starts,
        "doc_tokens": [parts[i].doc_tokens for i in part],
        "sequence_id": done + sequence,
        "offset": starts - np.concatenate([[0], cuts])[sequence],
        "ids": [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
    }, done + len(cuts), rest


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs (doc_id, text)`` with their places in sequences of at most ``window`` tokens.

    Returns ``doc_id``, ``start`` (its document's tokens before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the sequence's
    tokens before the piece) and ``ids`` (little-endian unsigned 32-bit ids).
    Every id of every document, its end marker included, is in exactly one
    piece. A null or empty text is its end marker alone. Repeated rows are
    packed as often as they occur; a null ``doc_id`` is kept. Other columns are
    ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, schema = vocabulary(vocabulary_path), pa.schema([
            *((n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())
        ])
        done = TaskContext.get().partitionId() << 32
        parts: list[_Part] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(words.ids(text.as_py()), np.uint32(end_id))
                parts.append(_Part(doc_id.as_py(), 0, ids, len(ids)))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    pieces, done, parts = _pack(parts, words, window, done, last=False)
                    size = sum(len(p.ids) for p in parts)
                    if pieces:
                        yield pa.RecordBatch.from_pydict(pieces, schema)
        if parts:
            yield pa.RecordBatch.from_pydict(_pack(parts, words, window, done, last=True)[0], schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(pack, SCHEMA)
