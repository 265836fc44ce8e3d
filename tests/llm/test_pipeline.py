"""The corpus pipeline over made-up documents: every stage's decision takes effect."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.plain import made_up_text


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    r = random.Random(1)
    sentence = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n)).capitalize() + ". "
    prose = lambda: "".join(sentence(12) for _ in range(8))
    passage, item = "".join(sentence(12) for _ in range(5)), sentence(15)
    junk = lambda: "".join(f"w{r.randrange(5000)}$$$ " for _ in range(80))
    texts = {i: junk() if i % 4 == 0 else prose() for i in range(300)}
    texts |= {1000: texts[1] + "end", 1001: prose() + passage, 1002: prose() + passage, 1003: prose() + item}
    folder = f"file://{tmp_path}"
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, made_up_text(r, 20)), (3, texts[1].split()[1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
    kept = {x.doc_id: x.text for x in docs.collect()}
    clean = {i for i in range(300) if i % 4}
    assert set(kept) == clean | {1001, 1002}
    assert all(kept[i] == texts[i] for i in clean | {1001}) and kept[1002] == texts[1002].replace(passage, "")
    packed = corpus_pipeline.run(spark, folder)
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == set(kept)


def test_one_row_stays_of_repeated_rows_and_of_copies_without_an_id(spark):
    r = random.Random(2)
    a, b, c = (made_up_text(r, 40) for _ in range(3))
    named = [(7, a), (7, a), (8, a), (3, b), (5, ""), (5, ""), (6, None)]
    unnamed = [(None, b), (None, c), (None, c)]
    for rows, expected in ((named, [(3, b), (5, ""), (6, None), (7, a)]), (unnamed + named, [(None, c), (3, b), (5, ""), (6, None), (7, a)])):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
        assert sorted(map(tuple, found.collect()), key=lambda x: x[0] or 0) == expected
