"""Token totals of a corpus, kept up to date by signed changes.

A corpus changes all the time: documents arrive, are taken down, or are counted
anew. Counting everything again for each change doesn't scale, so the totals
by source, language and tokenizer version are sums of batches. A batch holds
the signed difference that it makes to each total: an insert adds, a delete
subtracts, and a revised count does both. Sums don't depend on the order of
batches, and a batch that is committed again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.tokenizer import vocabulary

KEYS = ["source", "lang", "tokenizer"]
COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
TOTALS = "source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, vocabulary_path: str, tokenizer: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, n_tokens)`` of every whole text; a null or empty text has 0 tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_path)
        for batch in batches:
            n = pa.array([len(words.ids(t.as_py())) for t in batch.column(3)], pa.int64())
            version = pa.array([tokenizer] * len(batch), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], version, n], names=["doc_id", "source", "lang", "tokenizer", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(source as string) source", "cast(lang as string) lang", "cast(text as string) text").mapInArrow(count, COUNTS)


def changes(deleted: DataFrame | None = None, inserted: DataFrame | None = None) -> DataFrame:
    """The signed difference per key that taking out and putting in these counts makes.

    Both have the columns of ``count_tokens``. To revise counts, give the old
    rows as deleted and the new ones as inserted. Null keys are keys of their
    own, null counts are 0, and every repeated row counts.
    """
    signed = [df.select(*KEYS, F.lit(sign).alias("sign"), F.coalesce("n_tokens", F.lit(0)).alias("n")) for df, sign in ((deleted, -1), (inserted, 1)) if df is not None]
    if not signed:
        raise ValueError("a batch needs deleted or inserted counts")
    rows = signed[0] if len(signed) == 1 else signed[0].unionAll(signed[1])
    return rows.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("docs"), F.sum(F.col("sign") * F.col("n")).cast("long").alias("tokens"))


class TokenRollup:
    """Committed batches under one folder that all executors share.

    Each attempt writes its rows to a new folder. The batch counts from the
    moment that a marker with its name and that folder exists. An attempt that
    fails leaves rows that no marker names, and nobody reads them. If two
    attempts at one batch finish at once, both have markers, and the totals
    read the first by name only. ``fold`` sums up what is committed, so that
    totals don't read every batch since the first.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, kind: str) -> list[str]:
        """The markers of one kind, sorted."""
        markers = self._path(f"{self.root}/{kind}")
        return sorted(s.getPath().getName() for s in self._files.listStatus(markers)) if self._files.exists(markers) else []

    def committed(self) -> dict[str, str]:
        """The folder of each committed batch."""
        return {batch: folder for batch, folder in (n.rsplit("~", 1) for n in reversed(self._names("commits")))}

    def commit(self, batch: str, difference: DataFrame) -> bool:
        """Add a batch of ``changes``; False, and nothing happens, if a batch of that name is committed already."""
        if batch in self.committed():
            return False
        folder = uuid.uuid4().hex
        difference.write.parquet(f"{self.root}/batches/{folder}")
        self._files.mkdirs(self._path(f"{self.root}/commits/{batch}~{folder}"))
        return True

    def fold(self) -> None:
        """Store the sums of all batches committed so far; totals then read these and the batches that follow.

        The batches stay known, so none can be committed again. A fold that fails
        or runs beside another changes no total.
        """
        batches = self.committed()
        folder = uuid.uuid4().hex
        self._sums(batches).write.parquet(f"{self.root}/batches/{folder}")
        names = self.spark.createDataFrame([(b,) for b in batches], "batch string")
        names.write.parquet(f"{self.root}/folded/{folder}")
        # The last by name covers the most batches.
        self._files.mkdirs(self._path(f"{self.root}/folds/{len(batches):012d}~{folder}"))

    def _sums(self, batches: dict[str, str]) -> DataFrame:
        """Totals over the latest fold and those of ``batches`` that it doesn't hold."""
        folders = []
        if folds := self._names("folds"):
            folders = [folds[-1].split("~")[1]]
            held = {r.batch for r in self.spark.read.schema("batch string").parquet(f"{self.root}/folded/{folders[0]}").collect()}
            batches = {b: f for b, f in batches.items() if b not in held}
        paths = [f"{self.root}/batches/{f}" for f in [*folders, *batches.values()]]
        rows = self.spark.read.schema(TOTALS).parquet(*paths) if paths else self.spark.createDataFrame([], TOTALS)
        sums = rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.where("docs <> 0 or tokens <> 0")

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, docs, tokens)`` over all batches; keys without documents are left out."""
        return self._sums(self.committed())
