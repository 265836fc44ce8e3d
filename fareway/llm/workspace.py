"""Intermediate tables of one run, kept where every executor can read them.

A table saved here cuts the lineage behind it, so a lost executor costs only
its running tasks, and its file size lets Spark choose between a broadcast and
a shuffled join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareway.plans.lake import checkpoint_root


class Workspace:
    """A new folder under the session's shared checkpoint folder."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/fareway/{label}-{uuid.uuid4().hex[:12]}"
        self._saved = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        self._saved += 1
        path = f"{self.root}/{self._saved:03d}-{name}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` returned and nothing reads any more."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table.path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
