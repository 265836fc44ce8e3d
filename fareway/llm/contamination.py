"""Benchmark passages in training documents, by a prefix-filtered join.

An item of a benchmark is a set of windows of ten consecutive words. A document
that holds a window holds all its word pairs too, so it is enough to look for
one of them, and the rarest finds the fewest false leads. The join therefore
runs over each window's rarest pair only. Where the pair stands fixes where the
window must start; windows that would begin before the text or end after it are
dropped, and the rest are compared word by word.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.workspace import Workspace

WINDOW = 10
#: Most rows of the benchmark's side that one pass over the documents sends to every executor.
MAX_SENT_ROWS = 200_000

#: Everything in ASCII that is neither a digit nor a letter parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for a null one."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _pairs(words: Column) -> Column:
    """A hash for each word with the next one; the last word stands alone."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``(window, words, item_ids)``: the distinct windows of all items."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    each = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, size))).alias("words"))
    return each.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).withColumn("window", F.xxhash64("words"))


def _found(places: DataFrame, wanted: DataFrame, n_wanted: int) -> list[DataFrame]:
    """``places`` joined with ``wanted`` on ``pair``, in passes that each send a bounded part to every executor."""
    passes = -(-n_wanted // MAX_SENT_ROWS)
    part = F.pmod(F.xxhash64("pair", F.lit("pass")), F.lit(passes))
    return [places.join(F.broadcast(wanted.where(part == i)), "pair") for i in range(passes)]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` with ``n_words``, ``n_hit`` and ``item_ids``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. A window is ``size`` consecutive words of an item of ``items
    (item_id, text)``; an item with fewer words is one window. ``n_hit`` counts
    the document's words inside any occurrence of a window, and ``item_ids``
    lists the items whose windows occur, as strings in order. Null and empty
    texts have no words. An item with a null id marks words but isn't listed. A
    repeated document is returned as often as it occurs, each row judged by its
    own text. Other columns of ``docs`` stay, but for those called like a new one.
    """
    work = Workspace(docs.sparkSession, "benchmark-passages")
    windows = work.save(_windows(items, size), "windows")
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    places = texts.select("doc_id", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))

    # A window's own pairs, without its last word's; a window of one word has that word, which any place may start.
    own = windows.select("window", F.size("words").alias("length"), F.posexplode(_pairs(F.col("words"))).alias("skip", "pair"))
    single = own.where("length = 1")
    own = own.where("skip < length - 1")
    wanted = work.save(own.select("pair").distinct(), "pairs")
    n_wanted = wanted.count()
    counts = [p.groupBy("pair").agg(F.count("*").alias("n")) for p in _found(places.select("pair"), wanted, n_wanted)]
    leads = []
    if counts:
        often = work.save(reduce(DataFrame.unionAll, counts), "frequencies")
        # A window with a pair that no document has can't occur.
        rarest = (
            own.join(often, "pair", "left").groupBy("window")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "skip", "pair")).alias("r")).where("r.n > 0")
            .select("window", "r.skip", "r.pair")
        )
        # Neighbouring windows share their rarest pair: one row for all of them.
        anchors = work.save(rarest.groupBy("pair").agg(F.collect_list(F.struct("window", "skip")).alias("windows")), "anchors")
        leads += _found(places, anchors, anchors.count())
    if n_single := single.count():
        alone = texts.select("doc_id", F.posexplode(F.transform("words", lambda w: F.xxhash64(w))).alias("at", "pair"))
        leads += _found(alone, single.groupBy("pair").agg(F.collect_list(F.struct("window", "skip")).alias("windows")), n_single)
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "item_ids")]
    n_words, nothing = F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.array().cast("array<string>")
    if not leads:
        return docs.select(*kept, n_words, F.lit(0).cast("long").alias("n_hit"), nothing.alias("item_ids"))

    starts = (
        reduce(DataFrame.unionAll, leads).select("doc_id", "at", F.explode("windows").alias("w"))
        .select("doc_id", "w.window", (F.col("at") - F.col("w.skip")).alias("start")).where("start >= 0")
    )
    # One lead for each document, window and start; the window's words come along for the comparison.
    candidates = work.save(
        starts.join(windows, "window").groupBy(F.col("doc_id").alias("__of"))
        .agg(F.collect_list(F.struct("start", "words", "item_ids")).alias("__leads")),
        "leads",
    )
    # The join moves texts, not their words, which take twice the room.
    judged = docs.select(*kept).join(candidates, F.col("doc_id").eqNullSafe(F.col("__of")), "left").withColumn("__words", words_of(F.col("text")))
    holds = lambda c: F.slice("__words", c["start"] + 1, F.size(c["words"])) == c["words"]
    judged = judged.select(*kept, F.size("__words").cast("long").alias("n_words"), F.filter("__leads", holds).alias("__hits"))
    inside = F.array_distinct(F.flatten(F.transform("__hits", lambda c: F.sequence(c["start"], c["start"] + F.size(c["words"]) - 1))))
    listed = F.array_sort(F.array_distinct(F.flatten(F.transform("__hits", lambda c: c["item_ids"]))))
    return judged.select(
        *kept, "n_words", F.greatest(F.size(inside), F.lit(0)).cast("long").alias("n_hit"), F.coalesce(listed, nothing).alias("item_ids")
    )
