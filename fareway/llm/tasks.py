"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns its whole result.

Tables are Parquet: ``documents (doc_id, text, lang, source, n_chars)``,
``labels (doc_id, quality, toxic)``, ``pages (page_id, url, html)``,
``embeddings (vec_id, embedding)`` and ``benchmark (item_id, text)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.contamination import find_benchmark_passages
from fareway.llm.embedding_links import link_vectors
from fareway.llm.host_trust import UrlRule, judge_urls
from fareway.llm.labels import labelled_texts
from fareway.llm.main_text import extract_main_text
from fareway.llm.mixing import mix_documents, share_out, word_count
from fareway.llm.near_duplicates import near_duplicates
from fareway.llm.packing import pack_documents
from fareway.llm.periodic_runs import collapse_runs
from fareway.llm.quality_model import AdditiveModel, score_quality, train_quality
from fareway.llm.substring_dedup import drop_repeated_passages
from fareway.llm.token_rollup import TokenRollup, changes, count_tokens
from fareway.llm.toxicity import score_toxicity, train_toxicity
from fareway.llm.whitening import whiten
from fareway.llm.workspace import Workspace

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]

#: How much the sources of a mix weigh, in order of their names and over again.
SOURCE_WEIGHTS = [5, 2, 1]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: one fold of its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _labelled(spark: SparkSession, data_dir: str, held_out: Column) -> DataFrame:
    return labelled_texts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out))


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside one fold in five."""
    held_out = _held_out(5, 0)
    model = train_toxicity(_labelled(spark, data_dir, held_out))
    return _judged(score_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text"), model), held_out)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after three batches.

    Documents land with token counts estimated from their length, are then
    counted, and those that reviewers find toxic or of low quality are taken down.
    """
    work = Workspace(spark, "token-totals")
    docs = _table(spark, data_dir, "documents")
    counted = work.save(count_tokens(docs, vocabulary_path(), "byte_bpe_50k"), "counted")
    estimate = F.coalesce(F.ceil(F.col("n_chars") / 4), F.lit(0)).cast("long")
    estimated = docs.select("doc_id", "source", "lang", F.lit("byte_bpe_50k").alias("tokenizer"), estimate.alias("n_tokens"))
    rejected = _table(spark, data_dir, "labels").where("toxic = 1 or quality = 0").select("doc_id").distinct()
    rollup = TokenRollup(spark, f"{work.root}/rollup")
    rollup.commit("landed", changes(inserted=estimated))
    rollup.commit("counted", changes(deleted=estimated, inserted=counted))
    rollup.commit("taken-down", changes(deleted=counted.join(rejected, "doc_id", "left_semi")))
    return rollup.totals()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    found = find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    listed = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's near duplicates: how many, and the component they form."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    return drop_repeated_passages(_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near copies and whether it is the one to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """A quality model from the labels outside one fold in three."""
    return train_quality(_labelled(spark, data_dir, _held_out(3, 1)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels outside one fold in three."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _judged(score_quality(docs, quality_model(spark, data_dir)), _held_out(3, 1))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rules and by the links between hosts."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's place along the leading principal axes, in standard deviations; one row per axis."""
    found = whiten(_table(spark, data_dir, "embeddings"))
    axis = F.posexplode(F.arrays_zip("whitened", "explained")).alias("pos", "axis")
    return found.select("vec_id", "n", "deviation", "identity_error", axis).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "axis.whitened", "axis.explained", "identity_error"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs it has, the one repeated most often, and checksums of all runs and of the text without them."""
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    found = collapse_runs(docs).withColumn("top", F.array_max(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.s")).alias("start"), F.col("top.n").alias("length"), (-F.col("top.p")).alias("period"),
        F.expr("1000 * top.n div -top.p").alias("exponent_milli"), digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes from every document, for sources to have their weights' shares."""
    work = Workspace(spark, "source-mix")
    docs = _table(spark, data_dir, "documents")
    # Saved without texts, so that these are read and counted once.
    sized = work.save(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]
    targets = [(s.source, s["size"], t) for s, t in zip(sources, share_out([s["size"] for s in sources], weights), strict=True)]
    mixed = mix_documents(sized, {"source": [(name, target) for name, _, target in targets]})
    known = F.broadcast(spark.createDataFrame(targets, "name string, source_size long, target double"))
    return mixed.join(known, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
