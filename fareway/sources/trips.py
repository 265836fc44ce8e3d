"""Read landed trip rows, whatever their layout, as one declared schema.

The feed changed layout in October 2023 (narrower and integral types, a
renamed column, one more surcharge, another column order). Each layout is
read with its own declared schema, conformed by case-insensitive name to
``SOURCE_SCHEMA`` and the results are unioned by name. No schema is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.columns import glob_to_regex, nan_to_null
from fareway.schema import SOURCE_SCHEMA, TRIP_FILE_GLOB, TRIP_TABLES


def conform(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast a landed layout to ``SOURCE_SCHEMA``.

    Columns are matched by name ignoring case; missing ones become NULL.
    Integers widen to bigint or double unchanged and NaN in any double
    column becomes NULL. Columns named in ``keep`` follow unchanged.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in SOURCE_SCHEMA.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            c = F.lit(None).cast(field.dataType)
        else:
            c = F.col(f"`{src}`").cast(field.dataType)
            if isinstance(field.dataType, T.DoubleType):
                c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def _source_file(path_col: Column, name_col: Column, file_name: Column) -> Column:
    # A landed file stands for itself; a table holding several landed files
    # is addressed as "<table path>#<file name>".
    return F.when(name_col == file_name, path_col).otherwise(
        F.concat(path_col, F.lit("#"), file_name)
    )


def read_layout(
    spark: SparkSession,
    path: str,
    layout: T.StructType,
    with_source_file: bool = False,
) -> DataFrame:
    """Read one layout's files at ``path`` with its declared schema."""
    raw = spark.read.schema(layout).parquet(path)
    if "file_name" not in [f.name for f in layout.fields]:
        raw = raw.withColumn("file_name", F.col("_metadata.file_name"))
    if not with_source_file:
        return conform(raw)
    raw = raw.withColumn(
        "source_file",
        _source_file(F.col("_metadata.file_path"), F.col("_metadata.file_name"), F.col("file_name")),
    )
    return conform(raw, keep=["source_file"])


def read_trips(
    spark: SparkSession,
    sources: Sequence[tuple[str, T.StructType]],
    with_source_file: bool = False,
) -> DataFrame:
    """Source rows of several landed layouts, unioned by name.

    One row per landed row: repeats stay and nothing is filtered.
    """
    frames = [read_layout(spark, p, layout, with_source_file) for p, layout in sources]
    return reduce(lambda a, b: a.unionByName(b), frames)


def trip_table_sources(data_dir: str) -> list[tuple[str, T.StructType]]:
    """The trip tables of a folder of tables, with their declared layouts."""
    return [(f"{data_dir.rstrip('/')}/{name}.parquet", layout) for name, layout in TRIP_TABLES]


def read_trip_tables(
    spark: SparkSession, data_dir: str, with_source_file: bool = False
) -> DataFrame:
    """Source rows of both trip layouts stored in ``data_dir``."""
    return read_trips(spark, trip_table_sources(data_dir), with_source_file)


def landed_rows(source: DataFrame, pattern: str = TRIP_FILE_GLOB) -> DataFrame:
    """Keep rows whose landed file name matches the trip-file glob."""
    return source.where(F.col("file_name").rlike(glob_to_regex(pattern)))


def file_versions(
    spark: SparkSession, sources: Sequence[tuple[str, T.StructType]], pattern: str = TRIP_FILE_GLOB
) -> DataFrame:
    """Each landed trip file and when it was last written; reads no other column."""

    def names(path: str, layout: T.StructType) -> DataFrame:
        name = "file_name" if "file_name" in layout.names else "_metadata.file_name"
        written = F.col("_metadata.file_modification_time").alias("written_at")
        return spark.read.schema(layout).parquet(path).select(F.col(name).alias("file_name"), written)

    found = reduce(DataFrame.unionAll, [names(*source) for source in sources])
    return landed_rows(found, pattern).groupBy("file_name").agg(F.max("written_at").alias("written_at"))
