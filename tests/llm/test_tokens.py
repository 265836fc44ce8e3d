"""Packing and token totals."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareway.llm.packing import best_cuts, pack_documents
from fareway.llm.tasks import token_totals, vocabulary_path
from fareway.llm.token_rollup import TokenRollup, changes, count_tokens
from tests.llm import plain


def _ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path().replace(".tiktoken", ".json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_give_back_every_document(spark):
    r = random.Random(1)
    texts = [None, "", "a", "<|endoftext|> x", "word " * 30_000, "é😀\x00\u2028 \u00a0x", *(plain.made_up_text(r, r.randrange(900)) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1)).repartition(2)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, vocabulary_path()).collect():
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, ids in enumerate(_ids(texts)):
        assert sum((part for _, part, _ in sorted(documents[i])), []) == [*ids, 0]
        assert {n for *_, n in documents[i]} == {len(ids) + 1}
    fill = []
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        fill.append(sum(n for _, n in pieces))
    assert max(fill) <= 1024 and sum(fill) > 0.97 * 1024 * (len(fill) - 2)
    assert pack_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_cuts_cost_least():
    r = random.Random(2)
    for _ in range(200):
        places = np.cumsum([r.randint(1, 6) for _ in range(r.randint(1, 12))]).tolist()
        penalties = [r.randrange(5) for _ in places]

        def cost(cuts: list[int]) -> int:
            return sum(10 - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts[:-1]], cuts, strict=True))

        best = {0: 0}
        for p, extra in zip(places, penalties, strict=True):
            best[p] = min(best[q] + 10 - (p - q) + extra for q in best if p - q <= 10)
        assert cost(best_cuts(places, penalties, 10)) == best[places[-1]]


def test_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    docs = spark.createDataFrame([(1, "s", "en", "a b c"), (2, "s", "en", None), (3, None, "de", "d e"), (3, None, "de", "d e")], "doc_id long, source string, lang string, text string")
    counts = count_tokens(docs, vocabulary_path(), "v1")
    rollup = TokenRollup(spark, f"file://{tmp_path}")
    totals = lambda: {(r.source, r.lang, r.tokenizer): (r.docs, r.tokens) for r in rollup.totals().collect()}
    assert totals() == {}
    assert rollup.commit("day-1", changes(inserted=counts))
    assert totals() == {("s", "en", "v1"): (2, 3), (None, "de", "v1"): (2, 4)}
    assert not rollup.commit("day-1", changes(inserted=counts))
    revised = counts.where("doc_id = 1").withColumn("tokenizer", F.lit("v2")).withColumn("n_tokens", F.lit(9).cast("long"))
    assert rollup.commit("day-2", changes(deleted=counts.where("doc_id = 1"), inserted=revised))
    assert rollup.commit("day-3", changes(deleted=counts.where("doc_id = 3")))
    assert rollup.commit("day-4", changes(inserted=counts.limit(0)))
    assert totals() == {("s", "en", "v1"): (1, 0), ("s", "en", "v2"): (1, 9)}


def test_folded_batches_count_once_and_are_read_no_more(spark, tmp_path):
    rows = spark.createDataFrame([(1, "s", "en", "v1", 5), (2, None, "en", "v1", None)], "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    rollup = TokenRollup(spark, f"file://{tmp_path}")
    totals = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in rollup.totals().collect()}
    rollup.fold()
    assert totals() == {}
    for day in range(3):
        assert rollup.commit(f"day-{day}", changes(inserted=rows))
    before = totals()
    assert before == {("s", "en"): (3, 15), (None, "en"): (3, 0)}
    rollup.fold()
    read = {name.split("/")[-2] for name in rollup.totals().inputFiles()}
    assert totals() == before and len(read) == 1
    # Another attempt at a folded batch, finished late, has a marker too.
    (tmp_path / "commits" / "day-0~0").mkdir()
    assert not rollup.commit("day-1", changes(inserted=rows)) and totals() == before
    assert rollup.commit("day-3", changes(deleted=rows))
    rollup.fold()
    assert totals() == {("s", "en"): (2, 10), (None, "en"): (2, 0)}


def test_totals_of_the_tables_match_a_fresh_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rejected = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1 or quality = 0").collect()}
    rows = [r for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if r.doc_id not in rejected]
    expected = defaultdict(lambda: [0, 0])
    for r, ids in zip(rows, _ids([r.text for r in rows]), strict=True):
        expected[r.source, r.lang][0] += 1
        expected[r.source, r.lang][1] += len(ids)
    assert {(r.source, r.lang): [r.docs, r.tokens] for r in token_totals(spark, folder).collect()} == expected
