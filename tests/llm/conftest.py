import os
from pathlib import Path

import pytest

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).resolve().parents[2]), *filter(None, [os.environ.get("PYTHONPATH")])])

# Made up for the tests: plain sentences, copies, and texts that are null, empty or odd.
PASSAGE = " ".join(f"shared{i}" for i in range(40))
TEXTS = [
    "the quick brown fox jumps over the lazy dog near the old river bank today",
    "the quick brown fox jumps over the lazy dog near the old river bank today",
    "THE QUICK brown fox jumps over the lazy dog near the old river bank today",
    f"first start {PASSAGE} first end", f"another start {PASSAGE} another end é{PASSAGE}",
    None, "", " \n\t", "one", "a\x00b  c\n\nd <|endoftext|> é字🙂", "ab" * 300, "word " * 2000,
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id here at all", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
