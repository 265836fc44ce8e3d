"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one
works on. ``run`` applies them to the ``documents`` table of a folder and keeps
every stage's result as a table that all executors can read, so a lost executor
never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import tasks
from fareway.llm.contamination import WINDOW, find_benchmark_passages, words_of
from fareway.llm.near_duplicates import near_duplicates
from fareway.llm.packing import pack_documents
from fareway.llm.quality_model import score_quality
from fareway.llm.substring_dedup import drop_repeated_passages
from fareway.llm.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    scored = score_quality(docs, tasks.quality_model(spark, data_dir))
    return scored.where("score >= 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of the first document of each group of near copies, and of every document without one.

    Documents without an id come after those with one.
    """
    work = Workspace(spark, "near-copies")
    if not docs.where("doc_id is null").isEmpty():
        return _keep_one_by_row(docs, work)
    found = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    copies = work.save(found.where("not kept").select("doc_id"), "copies")
    # Usually few or none, so that only their texts are moved to find one row of each.
    repeated = work.save(found.where("kept and n > 1").select("doc_id"), "repeated")
    single = docs.join(copies.unionAll(repeated), "doc_id", "left_anti").select(*docs.columns)
    return single.unionAll(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def _keep_one_by_row(docs: DataFrame, work: Workspace) -> DataFrame:
    """The same where some rows have no id: all rows are stored with a key of their own and compared by it."""
    rows = work.save(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.*")
    # Rows without text are in no group, but an id still stands for one document.
    kept = first.groupBy("doc_id", F.when(F.col("unnamed"), F.col("row_key"))).agg(F.min("row_key").alias("row_key")).select("row_key")
    return rows.join(work.save(kept, "kept"), "row_key", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that stand in an earlier one."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Items shorter than one window don't count: a single common word would drop
    every document that has it.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").where(F.size(words_of(F.col("text"))) >= WINDOW)
    return find_benchmark_passages(docs, items).where("n_hit = 0").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, in sequences ready for training."""
    return pack_documents(docs, tasks.vocabulary_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
