"""Near-duplicate documents by bottom-k sketches from one hash function.

Every document becomes the set of its distinct runs of five words. One hash
function orders all runs at random, and a document's sketch is the ``k``
lowest of its set. Documents with equal sets are one class from the start.
For the rest:

1. Inverted lists of retained values name the pairs worth a look. Two sets as
   alike as the threshold share at least ``needed`` retained values, so they
   also share one among the rarest ``size - needed + 1`` values of each; only
   those are listed, and a passage that many documents share lists none.
2. The sketch of the union, read off both sketches, estimates the similarity
   and drops pairs far below the threshold.
3. The full sets of the rest are compared exactly.

Components don't need every pair of a list. First, a list's members are compared
with its most typical one, whose values the fewest others lack; that settles
most of a large group of near copies at about one comparison each. Documents
that are still apart from others in a list are then compared across components,
and no pair that could join two components is left out. That step lists the
rarest values of full sets, where the bound on what a pair can still share is
exact: a copy with many edits of its own is ruled out by them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.text_arrays import Words, text_blocks
from fareway.llm.workspace import Workspace

WORDS = 5
PERCENT = 75
SKETCH = 64
#: How far the estimate may fall short of the threshold before a pair is dropped: 4.6 standard deviations for 64 values.
SLACK = 0.25


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets))


def _sketches(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Per document: the set's size, a 128-bit digest of the whole set, and its sketch."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            sets = list(Words(data, offsets).shingles(width))
            kept = [s[:k] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum()) for s in sets], pa.int64()),
                    pa.array([int((s * (s >> 17 | 1)).sum()) for s in sets], pa.int64()),
                    _lists(kept),
                ],
                names=["doc_id", "n_shingles", "sum1", "sum2", "sketch"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            sets = list(Words(data, offsets).shingles(width))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), _lists(sets)], names=["id", "full"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are alike enough."""
    for batch in batches:
        keep = []
        for x, y in zip(*batch.columns[-2:], strict=True):
            both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        yield batch.select(batch.schema.names[:-2]).filter(pa.array(keep, pa.bool_()))


def _listed_values(sets: DataFrame, k: int, percent: int) -> DataFrame:
    """``(h, id, n, typical)``: each set's rarest retained values, as many as a similar set must hit, without those no other set has.

    ``typical`` adds up how many sets have each of its retained values.
    """
    values = sets.select("id", F.explode("sketch").alias("h"))
    shared = values.groupBy("h").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    ranked = values.join(shared, "h").groupBy("id").agg(F.sum("n_sets").alias("typical"), F.array_sort(F.collect_list(F.struct("n_sets", "h"))).alias("shared"))
    size = F.least("n", F.lit(k))
    # Similar sets that their sketches hold whole share that part of the set; others, in all likelihood, half of the sketch.
    whole = F.col("n") * 100 <= k * percent
    needed = F.when(whole, F.ceil(F.col("n") * percent / 100)).otherwise(F.ceil(size / 2))
    listed = (size - needed + 1) - (size - F.size("shared"))
    return (
        sets.select("id", "n").join(ranked, "id").withColumn("listed", listed.cast("int")).where("listed > 0")
        .select("id", "n", "typical", F.explode(F.slice("shared", F.lit(1), F.col("listed"))).alias("value"))
        .select(F.col("value.h").alias("h"), "id", "n", "typical")
    )


def _side(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.select(F.col("id").alias(key), F.col(column).alias(f"{column}_{key}"))


def _likely(pairs: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose similarity, estimated from the sketch of their union, isn't far below the threshold."""
    lowest = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    common = F.array_intersect(lowest, F.array_intersect("sketch_a", "sketch_b"))
    both = pairs.join(_side(sets, "a", "sketch"), "a").join(_side(sets, "b", "sketch"), "b")
    return both.where(F.size(common) >= (percent / 100 - SLACK) * F.size(lowest)).select(*pairs.columns)


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(_side(full, "a", "full"), "a").join(_side(full, "b", "full"), "b").select(*pairs.columns, "full_a", "full_b")
    return both.mapInArrow(lambda it: _alike(it, percent), pairs.schema)


def _pairs_across(placed: DataFrame, full: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """All pairs ``(a, b)`` of ``placed (id, n, component)`` with different components that may be similar enough.

    Only values that occur in several components can be common to such a pair.
    With a set's values in order of rarity, a pair's first common value tells how
    many more there can be, and so how large a partner can be at most. The smaller
    set of a pair must allow for one at least its own size; a list without such a
    set, as of many pages from one template, needs no comparisons.
    """
    values = placed.join(full, "id").select("id", "n", "component", F.explode("full").alias("h"))
    spread = values.groupBy("h").agg(F.count("*").alias("n_sets"), F.min("component").alias("low"), F.max("component").alias("high"))
    ranked = values.join(spread.where("low < high"), "h").groupBy("id", "n", "component").agg(F.array_sort(F.collect_list(F.struct("n_sets", "h"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    listed = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own).cast("int")
    lists = work.save(
        ranked.withColumn("own", own).withColumn("listed", listed).where("listed > 0")
        .select("id", "n", "component", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("listed"))).alias("at", "value"))
        .select(F.col("value.h").alias("h"), "id", "n", "component", (F.col("n") - F.col("own") - F.col("at")).alias("left")),
        "full-lists",
    )
    reach = F.floor(F.col("left") * (100 + percent) / percent) - F.col("n")
    open_up = F.when(reach >= F.col("n"), F.struct(reach.alias("reach"), "n"))
    sizes = lists.groupBy("h", "component").agg(F.count("*").alias("members"), F.max(open_up["reach"]).alias("most"), F.min(open_up["n"]).alias("least"))
    # Saved, as are other aggregates of lists below, so that Spark can split a very common value's rows in the join.
    largest = work.save(
        sizes.groupBy("h").agg(F.max(F.struct("members", "component")).alias("top"), F.count("*").alias("parts"), F.max("most").alias("most"), F.min("least").alias("least"))
        .where("parts > 1 and most is not null"),
        "largest",
    )
    possible = (reach >= F.col("n")) | ((F.col("n") <= F.col("most")) & (reach >= F.col("least")))
    members = lists.join(largest, "h").where(possible).withColumn("outside", F.col("component") != F.col("top.component")).drop("top", "parts", "most", "least")
    outside = members.where("outside").select("h", *(F.col(c).alias(f"{c}_x") for c in ("id", "n", "component", "left")))
    enough = F.least("left", "left_x") * (100 + percent) >= percent * (F.col("n") + F.col("n_x"))
    pairs = outside.join(members, "h").where("component <> component_x and (not outside or id_x < id)").where(enough)
    return pairs.select(F.least("id_x", "id").alias("a"), F.greatest("id_x", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT, k: int = SKETCH) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    Documents are linked where their sets of ``width``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths; a component's id is its
    smallest ``doc_id``, and that document is the one kept. Words are split at
    white space and A-Z count as a-z. A text of fewer words has one run, of all
    its words. A null, empty or blank text has none and is linked with nothing.
    A ``doc_id`` names one text; if its row is repeated, every copy is returned
    with the same result. A null ``doc_id`` has a null component and isn't
    kept. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    each = work.save(
        texts.mapInArrow(lambda it: _sketches(it, width, k), "doc_id long, n_shingles long, sum1 long, sum2 long, sketch array<long>"),
        "sketches",
    )
    same = ["n_shingles", "sum1", "sum2"]
    classes = each.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    sets = work.save(classes.select(*same, F.col("first.doc_id").alias("id"), F.col("n_shingles").alias("n"), "first.sketch"), "sets")
    listed = work.save(_listed_values(sets, k, percent), "lists")
    full = work.save(
        texts.join(listed.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
        .mapInArrow(lambda it: _full_sets(it, width), "id long, full array<long>"),
        "full-sets",
    )

    # max by typicality; of equally typical members, the smallest.
    heads = listed.groupBy("h").agg(F.max(F.struct("typical", (-F.col("id")).alias("minus_id"), "n")).alias("head"), F.count("*").alias("members"))
    heads = work.save(heads.where("members > 1"), "heads")
    star = (
        listed.join(heads, "h").where(F.col("id") != -F.col("head.minus_id"))
        .where(100 * F.least("n", "head.n") >= percent * F.greatest("n", "head.n"))
        .select((-F.col("head.minus_id")).alias("a"), F.col("id").alias("b"), "head.typical").distinct()
    )
    links = work.save(_confirmed(_likely(star, sets, k, percent), full, percent), "links")

    # The most typical document that each is linked with stands for what is known of its component so far.
    known = links.groupBy(F.col("b").alias("id")).agg((-F.max(F.struct("typical", -F.col("a")))["col2"]).alias("component"))
    placed = work.save(listed.join(known, "id", "left").select("h", "id", "n", F.coalesce("component", "id").alias("component")), "placed")
    still_open = work.save(placed.groupBy("h").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("h"), "open")
    open_sets = work.save(placed.join(still_open, "h").select("id", "n", "component").distinct(), "open-sets")
    more = work.save(_confirmed(_pairs_across(open_sets, full, percent, work), full, percent), "more-links")
    component = connected_components(links.select("a", "b").unionByName(more), work)
    found = (
        each.select("doc_id", *same).join(sets.select(*same, "id"), same, "left").join(component, "id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )
    result = work.save(found, "result")
    work.drop(each, sets, listed, full, heads, links, placed, still_open, open_sets, more)
    return result
