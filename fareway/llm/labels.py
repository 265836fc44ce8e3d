"""Labelled texts to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled texts that training reads.
MAX_TRAINING_ROWS = 10_000


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``labels (doc_id, ...)`` with the ``text`` of their documents.

    Of more than ``max_rows`` labels, about that many are drawn at random. That
    bounds what is sent to every executor, and no text is moved to find them.
    """
    total = labels.count()
    if total > max_rows:
        labels = labels.sample(fraction=max_rows / total, seed=7)
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
