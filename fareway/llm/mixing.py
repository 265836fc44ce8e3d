"""A training mix that takes a stated number of words from each source.

Every document gets a rate, how often the mix takes it on average. Of all rates
that meet the targets and stay between 0 and ``most``, those are chosen that
differ least, by relative entropy over the words of the corpus, from taking
everything once. They depend on the groups of a document alone and not on its
length, so each group keeps its blend of long and short texts. With several
kinds of targets, such as by source and by language, a document's rate follows
from one multiplier for each of its groups. Newton steps find the multipliers;
each is one Spark aggregate over the distinct combinations of groups.

Rates are then rounded to whole copies. From the longest texts to the shortest,
what rounding took too much or too little is made up for by the next texts, so
that a group misses its target by about half of one of its shortest ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fareway.llm.workspace import Workspace

#: Most times that the mix takes a document.
MOST = 3
#: A multiplier whose rate is 0 or the most, to the last digit.
LIMIT = 50.0
#: Parts that documents of one length and group are dealt into, so that no task ranks a common length alone.
PARTS = 1024


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words of each whole text, split at white space; a null text has none."""
    found = pc.count_substring_regex(pa.Array.from_pandas(texts, type=pa.large_string()), r"[^\x20\x09-\x0D]+")
    return found.fill_null(0).to_pandas()


def share_out(sizes: list[int], weights: list[float], most: float = MOST) -> list[float]:
    """The total of ``sizes`` shared by ``weights``; what would give one more than ``most`` times its size goes to the others."""
    targets, left, open_to_more = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_to_more:
        each = left / sum(weights[i] for i in open_to_more)
        full = [i for i in open_to_more if weights[i] * each > most * sizes[i]]
        for i in full or open_to_more:
            targets[i] = float(most * sizes[i]) if full else weights[i] * each
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_to_more -= set(full)
    return targets


def _rate(pull: Column, most: int) -> Column:
    """Documents that nothing pulls are taken once."""
    return most / (1 + (most - 1) * F.exp(-pull))


def _pull(multipliers: np.ndarray) -> Column:
    known = F.array(*(F.lit(float(m)) for m in multipliers)).cast("array<double>")
    return F.aggregate("groups", F.lit(0.0), lambda total, g: total + F.get(known, g))


def _solve(combinations: DataFrame, targets: np.ndarray, most: int) -> np.ndarray:
    """One multiplier for each target, by Newton steps on the dual problem over ``combinations (groups, words)``."""
    first = F.col("groups")[0]
    pair = F.flatten(F.transform("groups", lambda a: F.transform("groups", lambda b: F.struct(a.alias("a"), b.alias("b")))))

    def look(multipliers: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        pull = F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), _pull(multipliers)))
        rated = combinations.select("words", pull.alias("pull"), first.alias("first"), F.explode(pair).alias("at"))
        rate = _rate(F.col("pull"), most)
        cost = F.when((F.col("at.a") == F.col("first")) & (F.col("at.b") == F.col("first")), most * F.log(most - 1 + F.exp("pull"))).otherwise(0.0)
        sums = rated.groupBy("at").agg(
            F.sum(F.col("words") * rate).alias("taken"), F.sum(F.col("words") * rate * (1 - rate / most)).alias("bend"), F.sum(F.col("words") * cost).alias("cost")
        )
        taken, bend, total = np.zeros(len(targets)), np.zeros((len(targets),) * 2), 0.0
        for r in sums.collect():
            bend[r["at"].a, r["at"].b] = r.bend
            total += r.cost
            if r["at"].a == r["at"].b:
                taken[r["at"].a] = r.taken
        return total - multipliers @ targets, taken - targets, bend

    size = look(np.zeros(len(targets)))[1] + targets
    # Groups to leave out, or to take as often as allowed, need no search.
    fixed = (targets <= 0) | (targets >= most * size * (1 - 1e-12))
    multipliers = np.where(targets <= 0, -LIMIT, np.where(fixed, LIMIT, 0.0))
    cost, gap, bend = look(multipliers)
    step = np.ones(len(targets))
    while np.abs(gap[~fixed]).max(initial=0) > 1e-9 * targets.max(initial=0) and np.abs(step).max() > 1e-9:
        step = np.zeros(len(targets))
        step[~fixed] = np.linalg.lstsq(bend[np.ix_(~fixed, ~fixed)], -gap[~fixed], rcond=1e-12)[0]
        while True:
            tried = np.where(fixed, multipliers, np.clip(multipliers + step, -LIMIT, LIMIT))
            found = look(tried)
            if found[0] <= cost + 1e-12 * abs(cost) or np.abs(step).max() <= 1e-9:
                break
            step = step / 2
        step, multipliers, (cost, gap, bend) = tried - multipliers, tried, found
    return multipliers


def _round_group(lengths: pd.DataFrame, most: int) -> pd.DataFrame:
    """Of one group's documents of each length, the copies that all get and how many get one more."""
    lengths = lengths.sort_values("size", ascending=False)
    rate = float(lengths.rate.iloc[0])
    whole = min(int(rate + 1e-9), most)
    owed, more = 0.0, []
    for size, n in zip(lengths["size"].tolist(), lengths.n.tolist(), strict=True):
        owed += size * n * (rate - whole)
        more.append(min(n, max(0, round(owed / size))) if size and whole < most else 0)
        owed -= size * more[-1]
    return lengths.assign(whole=whole, more=more).drop(columns=["rate", "n"])


def mix_documents(docs: DataFrame, targets: dict[str, list[tuple[str | None, float]]], most: int = MOST) -> DataFrame:
    """``docs (doc_id, size, ...)`` with ``copies``, how often the mix takes each row, 0 to ``most``.

    ``targets`` names one or more columns of ``docs`` and, for each of their
    values, the words wanted from it; null is a value like any other, and values
    without a target aren't limited. Each group's words then come near its
    target, as near as whole documents allow. Targets of several columns should
    have the same total; where no mix meets them all, they are met as well as
    possible. The same table always gives the same copies, however it is split;
    of repeated rows, any may have the one copy more. A null size counts as 0,
    and rows of size 0 don't matter to the mix. Without rows the result is empty.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mix")
    keys = [f"__{c}" for c in targets]
    rows = docs.withColumns({f"__{c}": F.col(c).cast("string") for c in targets}).withColumn("__size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
    order = F.xxhash64("doc_id")
    rows = rows.withColumn("__part", F.pmod(order, F.lit(PARTS)).cast("int"))
    lengths = work.save(rows.groupBy(*keys, F.col("__size").alias("size"), F.col("__part").alias("part")).agg(F.count("*").alias("n")), "lengths")

    wanted = [(key, value, float(target)) for key, column in zip(keys, targets.values(), strict=True) for value, target in column]
    combinations = lengths.groupBy(*keys).agg(F.sum(F.col("size") * F.col("n")).cast("double").alias("words"))
    for key in keys:
        own = spark.createDataFrame([(value, i) for i, (k, value, _) in enumerate(wanted) if k == key], f"value string, `{key}_at` int")
        combinations = combinations.join(F.broadcast(own), F.col(key).eqNullSafe(F.col("value")), "left").drop("value")
    combinations = work.save(combinations.withColumn("groups", F.array_compact(F.array(*(f"{k}_at" for k in keys)))), "combinations")
    multipliers = _solve(combinations.where(F.size("groups") > 0), np.array([t for *_, t in wanted]), most)

    same = lambda a, b, names: reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in names])
    rates = combinations.select(*keys, _rate(_pull(multipliers), most).alias("rate"))
    by_length = lengths.groupBy(*keys, "size").agg(F.sum("n").alias("n"))
    by_length = by_length.join(rates, same(by_length, rates, keys)).select(*(by_length[c] for c in by_length.columns), "rate")
    schema = ", ".join([*(f"`{k}` string" for k in keys), "size long", "whole int", "more long"])
    rounded = work.save(by_length.groupBy(*keys).applyInPandas(lambda g: _round_group(g, most), schema), "rounded")

    # One more copy goes to the documents of the first parts, and to the first few of the part where they run out.
    cut = [*keys, "size"]
    before = F.sum("n").over(Window.partitionBy(*cut).orderBy("part")) - F.col("n")
    parts = lengths.withColumn("before", before)
    parts = parts.join(rounded, same(parts, rounded, cut)).select(*(parts[c] for c in parts.columns), "whole", "more")
    chosen = work.save(parts.select(*cut, "part", "whole", (F.col("more") - F.col("before")).alias("first")), "parts")
    chosen = chosen.select(*(F.col(c).alias(f"{c}_of") for c in cut), F.col("part").alias("part_of"), "whole", "first")
    place = F.row_number().over(Window.partitionBy(*keys, "__size", "__part").orderBy(order, "doc_id"))
    ranked = rows.withColumn("__place", place)
    match = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys] + [F.col("__size") == F.col("size_of"), F.col("__part") == F.col("part_of")]
    copies = (F.col("whole") + (F.col("__place") <= F.col("first")).cast("int")).alias("copies")
    return ranked.join(chosen, match).select(*(c for c in docs.columns if c != "copies"), copies)
