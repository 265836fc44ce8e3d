"""Where the layered tables live.

A ``Lake`` is a root folder with one sub-folder per table. Tasks that build
layers take a fresh lake under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage every
executor can reach, so written layers survive the loss of any executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake under the checkpoint folder."""
        return cls(f"{checkpoint_root(spark)}/fareway/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def load_marks(self) -> str:
        return self.path("load_marks")

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def analytics(self, table: str) -> str:
        return self.path("analytics", table)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


# Partitions a task may write to at once: a year of months, and the odd months of wrong clocks.
OPEN_PARTITIONS = 200


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """What runs within has ``key`` set to ``value`` in the session."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def open_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Partitioned writes started within keep a file open for each partition they meet.

    By default Spark sorts all rows of a task by partition first, to have one
    file open at a time. That takes memory for every row of the task, and disk
    once they don't fit. Rows beyond ``OPEN_PARTITIONS`` partitions are still sorted.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)


def greatest_value(spark: SparkSession, path: str, column: str) -> int | None:
    """The greatest value of a whole-number column of the Parquet table at ``path``.

    It comes from the statistics in the files' footers, so no row is read. Only
    Spark's version 2 reader can do that; it is chosen for this query alone.
    """
    reader = session_setting(spark, "spark.sql.sources.useV1SourceList", "")
    with reader, session_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"):
        return spark.read.parquet(path).agg(F.max(column)).first()[0]


# The folder name that stands for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def clear_partitions(spark: SparkSession, path: str, partitions: Sequence[Mapping[str, int | bool | None]]) -> None:
    """Leave the given partitions of the Parquet table at ``path`` without rows.

    Each is a mapping of every partition column to its value. Spark has no
    writer for "no rows here", so this overwrites each one from an empty view,
    through a catalog entry that is dropped again; the table is external, so
    dropping it leaves the files alone. Partition values are text there, as in
    the folders' names, which is how NULL can be named too.
    """
    stored = read_if_exists(spark, path) if partitions else None
    if stored is None:
        return
    tag = uuid.uuid4().hex[:12]
    name, empty = f"fareway_cleared_{tag}", f"fareway_no_rows_{tag}"
    keys = list(partitions[0])
    columns = stored.drop(*keys).schema
    spark.createDataFrame([], columns).createOrReplaceTempView(empty)
    declared = ", ".join([columns.toDDL(), *[f"{k} STRING" for k in keys]])
    spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{path}'")
    try:
        for values in partitions:
            spec = ", ".join(f"{k}='{NULL_PARTITION if v is None else str(v).lower()}'" for k, v in values.items())
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)
