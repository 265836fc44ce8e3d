"""File-stream source of landed trip files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schema import TRIP_FILE_GLOB
from fareway.sources.trips import conform

#: How a part of a landed file is named: like the file, with the part's number before the ending.
PART_NUMBER = r"\.part-\d+(\.\w+)$"


def file_layout(layout: T.StructType) -> T.StructType:
    """A layout as stored in a landed file, which carries no file name."""
    return T.StructType([f for f in layout.fields if f.name != "file_name"])


def landed_stream(
    spark: SparkSession,
    layouts: Sequence[tuple[str, T.StructType]],
    pattern: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Source rows of files landing in each (folder, layout) pair.

    ``file_name`` is the landed file's name and ``source_file`` its path. A
    large file may land in several parts, ``<name>.part-<number>.parquet``, which
    count as one file. Each stored file is taken whole, within one micro-batch;
    parts of one file are taken together unless ``max_files_per_trigger`` is set.
    """
    frames = []
    for path, layout in layouts:
        reader = spark.readStream.schema(file_layout(layout)).option("pathGlobFilter", pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.parquet(path).select(
            "*",
            F.regexp_replace("_metadata.file_name", PART_NUMBER, "$1").alias("file_name"),
            F.regexp_replace("_metadata.file_path", PART_NUMBER, "$1").alias("source_file"),
        )
        frames.append(conform(raw, keep=["source_file"]))
    return reduce(lambda a, b: a.unionByName(b), frames)
