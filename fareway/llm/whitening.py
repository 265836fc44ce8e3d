"""Embeddings turned into uncorrelated components of equal spread.

Values are first put on a grid of whole numbers. Their sums are then exact, so
the mean doesn't depend on how Spark splits the rows. Every task reduces its
centred rows to one triangular matrix by QR, block after block, and these are
reduced by QR again, a few at a time, until one is left. It has the singular
values and the right singular vectors of all rows together. The covariance is
never formed, which would square the matrix and lose half of the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.singular_values import principal_directions
from fareway.llm.workspace import Workspace

COMPONENTS = 16
#: Grid steps in one unit of an embedding's values, and the step that zero falls on.
STEPS, ZERO = 64, 1_000_000
#: Most steps from zero; values beyond are held there.
MAX_STEP = 1 << 30
#: Bytes of triangular matrices that one task reduces together.
MERGE_BYTES = 64 << 20


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors; directions are columns, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        near = self.sums // self.n
        return (x - near) * self.n - (self.sums - near * self.n)

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of squares of ``centred``, exact; None where it is too large for a long."""
        centred = self.centred(x)
        if not centred.size:
            return [0] * len(x)
        if (centred.astype(float) ** 2).sum(1).max() < 2.0**62:
            return (centred * centred).sum(1).tolist()
        exact = [sum(int(c) ** 2 for c in row) for row in centred]
        return [s if s < 1 << 63 else None for s in exact]


def on_grid(vector: Column) -> Column:
    """The grid step of each value of ``vector``; null where it is null or holds a null or a value that isn't finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = lambda c: F.floor(F.greatest(F.lit(-float(MAX_STEP)), F.least(F.lit(float(MAX_STEP)), c * STEPS))).cast("int") + ZERO
    return F.when(finite, F.transform(vector, step))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column(batch.num_columns - 1)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.int64)


def _added(parts: DataFrame) -> np.ndarray:
    """The sum over all rows of ``parts (values)``, value by value."""
    sums = parts.select(F.posexplode("values")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([r.total for r in sums])


def _per_task(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> DataFrame:
    """One row of sums, ``values``, from each task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if len(b):
                total = add(_rows(b)) if total is None else total + add(_rows(b))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["values"])

    return rows.mapInArrow(run, f"values array<{kind}>")


def _triangle(rows: DataFrame, centre: Callable[[np.ndarray], np.ndarray], dims: int, work: Workspace) -> np.ndarray:
    """The triangular factor of all centred rows."""
    factor = lambda a: np.linalg.qr(a, mode="r")

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dims))
        for b in batches:
            r = factor(np.concatenate([r, centre(_rows(b))]))
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, dims))
        for other in group.r:
            r = factor(np.concatenate([r, np.frombuffer(other).reshape(-1, dims)]))
        return pd.DataFrame({"r": [r.tobytes()]})

    together = max(2, MERGE_BYTES // (8 * dims * dims))
    parts = work.save(rows.mapInArrow(reduce_rows, "r binary"), "triangles")
    while (n := parts.count()) > 1:
        groups = -(-n // together)
        merged = parts.groupBy(F.pmod(F.xxhash64("r"), F.lit(groups)).alias("g")).applyInPandas(merge, "r binary")
        done, parts = parts, work.save(merged, "triangles")
        work.drop(done)
    found = parts.first()
    work.drop(parts)
    return np.frombuffer(found.r).reshape(-1, dims) if found else np.zeros((0, dims))


def fit_whitening(distinct: DataFrame, components: int, work: Workspace) -> tuple[Whitening, float]:
    """The whitening of ``distinct (x)``, vectors of one length, and how far it is from perfect.

    The second figure is the largest entry, by size, of the whitened vectors'
    covariance minus the identity, measured over all of ``distinct``.
    """
    n, dims = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not dims:
        return Whitening(max(n, 1), np.zeros(dims, np.int64), np.zeros((dims, 0)), np.zeros(0), np.zeros(0)), 0.0
    mean = Whitening(n, _added(_per_task(distinct, lambda x: x.sum(0), "long")), np.zeros((dims, 0)), np.zeros(0), np.zeros(0))
    r = _triangle(distinct, lambda x: mean.centred(x) / n, dims, work) / np.sqrt(n)
    variances, directions = principal_directions(r, components)
    fitted = Whitening(n, mean.sums, directions, variances, variances / (r * r).sum() if variances.size else variances)
    if not variances.size:
        return fitted, 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = fitted.project(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    sums = _added(_per_task(distinct, products, "double")) / n
    k = len(variances)
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return fitted, float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for the usable rows of ``vectors (vec_id, embedding)``.

    ``whitened`` holds up to ``components`` values, one for each principal axis
    by falling variance; over the distinct vectors, each has mean 0 and variance
    1 and they are uncorrelated. ``explained`` is each axis's share of the
    variance, ``n`` the number of distinct vectors, and ``deviation`` the squared
    distance from their mean in grid steps, times ``n`` squared.

    Rows whose vector is null, or holds a null or a value that isn't finite, are
    left out, and so are those of another length than most vectors have (of
    equally common lengths, the longer). A repeated vector counts once in the
    fit and is returned each time. Axes without any spread are left out, so
    vectors that are all equal have no components. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    usable = vectors.select("vec_id", on_grid(F.col("embedding").cast("array<double>")).alias("x")).where("x is not null")
    distinct = work.save(usable.select("x").distinct(), "distinct")
    common = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 0
    whitening, error = fit_whitening(distinct.where(F.size("x") == dims), components, work)
    work.drop(distinct)
    rows = usable.where(F.size("x") == dims)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _rows(b) if len(b) else np.zeros((0, dims), np.int64)
            found = [b.column(0), pa.array(whitening.deviations(x), pa.int64()), pa.array(list(whitening.project(x)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(found, names=["vec_id", "deviation", "whitened"])

    scored = rows.mapInArrow(score, f"vec_id {dict(vectors.dtypes)['vec_id']}, deviation long, whitened array<double>")
    shares = F.array(*(F.lit(float(s)) for s in whitening.explained)).cast("array<double>")
    return scored.select(
        "vec_id", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error")
    )
