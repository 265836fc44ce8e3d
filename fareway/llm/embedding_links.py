"""Near-duplicate vectors by an epsilon grid order join.

On the unit sphere, a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``, called epsilon here. Vectors are sorted by the cells, one
epsilon wide, that they fall into along the leading principal axes. The sorted
sequence is cut into blocks, as few as keep all cores at work and fit into a
task's memory, since a block is sent to every block near it. Two blocks whose
ranges along the axes lie more than epsilon apart hold no link and never meet. The others are joined by halving
both sequences again and again, with the same test for each pair of halves,
until the pieces are small enough to compare all their vectors at once.

A pair of blocks reports how many links each vector has and the edges of a
spanning forest, not the links themselves, so a dense cluster of any size
yields no more rows than it has vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components, roots
from fareway.llm.workspace import Workspace

COSINE = 0.95
AXES = 4
#: Bytes of vectors that a block may hold, vectors in the smallest pieces that are compared whole, and pairs of blocks for each core.
BLOCK_BYTES, PIECE, PAIRS_PER_CORE = 1 << 25, 512, 4

_BLOCK_SCHEMA = "block long, low array<double>, high array<double>, ids binary, copies binary, vectors binary, places binary"


def _piece_edges(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the true cells of ``near`` connect: rows and columns, at most one for each."""
    rows, cols = near.shape
    label = np.full(rows, rows + cols)
    used = near.any(1)
    label[used] = np.flatnonzero(used)
    while True:
        of_col = np.where(near, label[:, None], rows + cols).min(0)
        new = np.where(near, of_col[None, :], rows + cols).min(1)
        if (new == label).all():
            break
        label = new
    linked = np.flatnonzero(of_col < rows + cols)
    return np.concatenate([np.flatnonzero(used), linked + rows]), np.concatenate([label[used], of_col[linked]])


def _join_blocks(group: pd.DataFrame, cosine: float, axes: int) -> pd.DataFrame:
    """Link counts and forest edges between two blocks, or within one."""
    x, y = group.iloc[0], group.iloc[-1]
    same = len(group) == 1
    read = lambda r: (np.frombuffer(r.ids, np.int64), np.frombuffer(r.copies, np.int64), np.frombuffer(r.vectors).reshape(len(r.ids) // 8, -1), np.frombuffer(r.places).reshape(-1, axes))
    (xi, xc, xv, xp), (yi, yc, yv, yp) = read(x), read(y)
    eps = np.sqrt(2 - 2 * cosine) + 1e-9
    n, links, ends = len(xi), np.zeros(len(xi) + len(yi), np.int64), ([np.zeros(0, int)], [np.zeros(0, int)])

    def join(a0: int, a1: int, b0: int, b1: int) -> None:
        if same and b1 <= a0:
            return
        a, b = xp[a0:a1], yp[b0:b1]
        gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
        if gap @ gap > eps * eps:
            return
        if max(a1 - a0, b1 - b0) > PIECE:
            a2, b2 = (a0 + a1) // 2, (b0 + b1) // 2
            for part in ((a0, a2, b0, b2), (a0, a2, b2, b1), (a2, a1, b0, b2), (a2, a1, b2, b1)):
                join(*part)
            return
        near = xv[a0:a1] @ yv[b0:b1].T >= cosine
        if same:
            near &= np.arange(a0, a1)[:, None] < np.arange(b0, b1)[None, :]
        if near.any():
            links[a0:a1] += near @ yc[b0:b1]
            links[n + b0 : n + b1] += xc[a0:a1] @ near
            here = np.concatenate([np.arange(a0, a1), np.arange(b0, b1) + (0 if same else n)])
            for all_ends, own in zip(ends, _piece_edges(near), strict=True):
                all_ends.append(here[own])

    join(0, n, 0, len(yi))
    ids = np.concatenate([xi, yi])
    root = roots(np.concatenate(ends[0]), np.concatenate(ends[1]), len(ids))
    if same:
        links, ids, root = links[:n] + links[n:], xi, root[:n]
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def block_size(count: int, length: int, cores: int) -> int:
    """Vectors in a block, so that all pairs of blocks keep ``cores`` busy, or fewer where a block would grow too large."""
    blocks = math.ceil(math.sqrt(2 * PAIRS_PER_CORE * cores))
    return max(PIECE, min(math.ceil(count / blocks), BLOCK_BYTES // (8 * length)))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, axes: int = AXES) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    Two vectors are linked where their cosine, in double precision, is at least
    ``cosine``. ``component_id`` is the smallest ``vec_id`` that links reach. A
    vector that is null, empty or zero, or holds a null or a value that isn't
    finite, is linked with nothing, and so are vectors of different length.
    Repeated vectors are linked with each other; a repeated row counts as another
    vector. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "vector-links")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    valid = rows.where("vec_id is not null").where(finite)
    distinct = work.save(valid.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")

    found = [work.save(_links(distinct.where(F.size("v") == n), n, cosine, min(axes, n), work), "links") for (n,) in distinct.select(F.size("v")).distinct().collect()]
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.unionAll(more)
    else:
        links = vectors.sparkSession.createDataFrame([], "id long, links long, root long")
    component = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    each = distinct.join(counted, "id", "left").join(component, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    joined = valid.join(each, "v").select("vec_id", "n_links", "component_id")
    alone = rows.where(F.col("vec_id").isNull() | ~F.coalesce(finite, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    result = joined.unionAll(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _links(distinct: DataFrame, length: int, cosine: float, axes: int, work: Workspace) -> DataFrame:
    """Link counts and forest edges among distinct vectors of one length."""
    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                v = np.stack(b.v)
                # By the largest component first: squares of very large or small values would not be finite or would vanish.
                v = v / np.abs(v).max(1, keepdims=True)
                yield pd.DataFrame({"id": b.id, "copies": b.copies, "unit": list(v / np.linalg.norm(v, axis=1, keepdims=True))})

    units = work.save(distinct.select("id", "copies", "v").mapInPandas(scale, "id long, copies long, unit array<double>"), "units")
    count = units.count()
    components = PCA(k=axes, inputCol="x", outputCol="y").fit(units.select(array_to_vector("unit").alias("x"))).pc.toArray() if count > 1 else np.eye(length, axes)
    eps = float(np.sqrt(2 - 2 * cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = np.stack(b.unit) @ components if len(b) else np.zeros((0, axes))
            yield b.assign(place=list(at), cell=list(np.floor(at / eps).astype(np.int32)))

    placed = units.mapInPandas(place, "id long, copies long, unit array<double>, place array<double>, cell array<int>")

    size = block_size(count, length, distinct.sparkSession.sparkContext.defaultParallelism)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(part: pd.DataFrame) -> pd.DataFrame:
            at = np.stack(part.place)
            return pd.DataFrame({
                "block": [int(part.id.min())], "low": [at.min(0)], "high": [at.max(0)], "ids": [part.id.to_numpy(np.int64).tobytes()],
                "copies": [part.copies.to_numpy(np.int64).tobytes()], "vectors": [np.stack(part.unit).tobytes()], "places": [at.tobytes()],
            })

        # Ranges are of about equal size, not exactly; one much above its share becomes several blocks.
        held = pd.DataFrame()
        for b in batches:
            held = pd.concat([held, b]) if len(held) else b
            while len(held) > 1.5 * size:
                yield block(held.iloc[:size])
                held = held.iloc[size:]
        if len(held):
            yield block(held)

    ordered = placed.repartitionByRange(max(1, math.ceil(count / size)), "cell", "id").sortWithinPartitions("cell", "id")
    stored = work.save(ordered.mapInPandas(blocks, _BLOCK_SCHEMA), "blocks")

    # Blocks can only hold links if they cover the same or neighbouring cells of the first axis.
    cells = F.sequence(F.floor(F.col("low")[0] / eps), F.floor(F.col("high")[0] / eps))
    ranges = stored.select("block", "low", "high", cells.alias("cells"))
    left = ranges.select(F.col("block").alias("x"), F.col("low").alias("xl"), F.col("high").alias("xh"), F.explode("cells").alias("cell"))
    wider = F.array_union("cells", F.array(F.element_at("cells", 1) - 1, F.element_at("cells", -1) + 1))
    right = ranges.select(F.col("block").alias("y"), F.col("low").alias("yl"), F.col("high").alias("yh"), F.explode(wider).alias("cell"))
    gaps = [F.greatest(F.lit(0.0), F.col("xl")[i] - F.col("yh")[i], F.col("yl")[i] - F.col("xh")[i]) for i in range(axes)]
    near = left.join(right, "cell").where("x <= y").where(sum((g * g for g in gaps), F.lit(0.0)) <= (eps + 1e-9) ** 2)
    pairs = near.select("x", "y").distinct()
    sides = pairs.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return sides.join(stored.select("block", "ids", "copies", "vectors", "places"), "block").groupBy("x", "y").applyInPandas(
        lambda group: _join_blocks(group, cosine, axes), "id long, links long, root long"
    )
