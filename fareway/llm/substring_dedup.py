"""Removal of passages that stand in several documents, by hashes of sentences.

A text is cut into units: its lines, and within a line its sentences. Units are
compared by a digest of their words, without case, punctuation and spacing. Of
all units with one digest, the one in the document with the smallest id, and
there the first, is the original; the rest are repeats. Runs of adjoining
repeats with at least ``min_words`` words are cut out of their texts, whole. Shorter
runs, such as greetings, licence lines and sentences like "It is.", are normal
language and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.text_arrays import SPACE, Words, mix, text_blocks
from fareway.llm.workspace import Workspace

MIN_WORDS = 20

#: ASCII characters that are no part of a word; other characters, letters or not, are.
_NO_WORD = np.ones(256, dtype=bool)
_NO_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord("."), ord("!"), ord("?")]] = True


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per unit with words: its document and text, its place in bytes, its number of words and its digest."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            words = Words(data, offsets, _NO_WORD)
            if not len(words.start):
                continue
            # A unit ends after a line break, after white space that follows a sentence's end, and with its text.
            cut = data == 0x0A
            cut[1:] |= SPACE[data[1:]] & _SENTENCE_END[data[:-1]]
            ends = np.union1d(np.flatnonzero(cut) + 1, offsets[1:])
            starts = np.concatenate([[0], ends[:-1]])
            heads = np.searchsorted(words.start, starts)
            n_words = np.diff(np.append(heads, len(words.start)))
            filled = n_words > 0
            starts, ends, heads, n_words = starts[filled], ends[filled], heads[filled], n_words[filled]
            place = np.arange(len(words.start)) - np.repeat(heads, n_words)
            digest = mix(np.add.reduceat(mix(words.hashes() + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), heads))
            row = np.searchsorted(offsets, starts, "right") - 1
            rows = pa.array(first + row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("version").take(rows),
                    pa.array((starts - offsets[row]).astype(np.int64)),
                    pa.array((ends - offsets[row]).astype(np.int64)),
                    pa.array(n_words.astype(np.int32)),
                    pa.array(digest.view(np.int64)),
                ],
                names=["doc_id", "version", "start", "end", "n_words", "digest"],
            )


def _cut(text: str | None, spans: np.ndarray | None, min_words: int) -> tuple[str | None, list[dict[str, int]]]:
    """The text without its long runs of repeats, and those runs in characters of the original."""
    if text is None or spans is None or not len(spans):
        return text, []
    data, runs = text.encode(), []
    for start, end, n in sorted((s["start"], s["end"], s["n_words"]) for s in spans):
        # Bytes without words between two repeats, such as a blank line, don't part them.
        if runs and not (~_NO_WORD[np.frombuffer(data[runs[-1][1] : start], np.uint8)]).any():
            runs[-1][1], runs[-1][2] = end, runs[-1][2] + n
        else:
            runs.append([start, end, n])
    runs = [(a, b) for a, b, n in runs if n >= min_words]
    kept, at, removed, chars = [], 0, [], 0
    for a, b in runs:
        piece = data[at:a].decode()
        begin = chars + len(piece)
        chars = begin + len(data[a:b].decode())
        kept.append(piece)
        removed.append({"start": begin, "end": chars})
        at = b
    return "".join([*kept, data[at:].decode()]), removed


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with repeated passages cut out of ``text``, plus ``removed``.

    ``removed`` lists what was cut as ``(start, end)`` in characters of the
    original text, in order; with it, texts can be traced back to their source.
    All columns of ``docs`` stay; one that is called ``removed`` is replaced.
    A null text stays null, an empty one empty, and a text of repeats only
    becomes empty; no row is dropped. A passage repeated within one document is
    kept once. Of repeated rows, each is treated alike; different texts with the
    same ``doc_id`` are compared like those of different documents. A null ``doc_id`` has no rank, so its text is left whole and takes no
    part in the comparison.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    # Tells texts with the same id apart.
    version, place = F.xxhash64(F.col("text").cast("string")), F.struct("doc_id", "version", "start")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, version long, start long, end long, n_words int, digest long"
    texts = docs.where("doc_id is not null").select("doc_id", version.alias("version"), F.col("text").cast("string").alias("text"))
    units = work.save(texts.mapInArrow(_units, schema), "units")
    # Saved, so that the join below meets a plain table on both sides and Spark can split a very common line's rows.
    original = work.save(
        units.groupBy("digest").agg(F.min(place).alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
        "originals",
    )
    repeats = units.join(original, "digest").where(place != F.col("original"))
    spans = work.save(
        repeats.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end", "n_words")).alias("spans"), F.sum("n_words").alias("n"))
        .where(F.col("n") >= min_words).select(F.col("doc_id").alias("__of"), F.col("version").alias("__version"), F.col("spans").alias("__spans")),
        "spans",
    )
    work.drop(units, original)

    @F.pandas_udf("text string, removed array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, s, min_words) for t, s in zip(texts, spans, strict=True)], columns=["text", "removed"])

    names = [c for c in docs.columns if c != "removed"]
    joined = docs.select(*names).join(spans, (F.col("doc_id") == F.col("__of")) & (version == F.col("__version")), "left")
    touched = F.col("__spans").isNotNull()
    # Texts without repeats don't travel to Python.
    joined = joined.withColumn("__cut", cut(F.when(touched, F.col("text")), "__spans"))
    text = F.when(touched, F.col("__cut.text")).otherwise(F.col("text")).alias("text")
    return joined.select(*(text if c == "text" else F.col(c) for c in names), F.col("__cut.removed").alias("removed"))
