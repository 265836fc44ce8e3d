"""Jobs whose first texts, in a Python process of its own, are all null or empty."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

SCRIPT = """
import pyarrow as pa
from fareway.llm import near_duplicates, quality_model, toxicity
from fareway.llm.text_arrays import Words, text_blocks

texts = pa.array([None, "", None], pa.string())
batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), texts], names=["doc_id", "text"])
{call}
"""

CALLS = {
    "sketches": "(found,) = near_duplicates._sketches(iter([batch]), 5, 64)\nassert found.column(1).to_pylist() == [0, 0, 0]",
    "full sets": "(found,) = near_duplicates._full_sets(iter([batch]), 5)\nassert found.column(1).to_pylist() == [[], [], []]",
    "quality": "assert quality_model.text_figures(texts).shape[0] == 3",
    "toxicity": "import numpy as np\nmodel = toxicity.ToxicityModel(np.array([5]), np.array([1.0]), 0.0)\nassert len(model.scores(texts)) == 3",
    "words": "((_, data, offsets),) = text_blocks(texts)\nassert len(Words(data, offsets).hashes()) == 0",
}


@pytest.mark.parametrize("name", CALLS)
def test_first_texts_are_null_or_empty(name):
    root = Path(__file__).resolve().parents[2]
    subprocess.run([sys.executable, "-c", SCRIPT.format(call=CALLS[name])], check=True, cwd=root)
