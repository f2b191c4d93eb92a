"""Every stage of the corpus pipeline on odd rows, an empty table and columns named like the operators' own."""

import os
import random

import pytest

import corpus_pipeline
from reelstack.llm.sampling import hash_sample

COLUMNS = ["_row", "_chunk", "_bits", "_digest", "_quality", "print", "row", "id", "kept", "block", "_hash"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made up for the test: prose of a few words, noise, and a benchmark question.
    rng, root = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    prose = lambda n: " ".join(rng.choices(["water", "soldering", "triangle", "lender", "warden", "tribal", "so", "we"], k=n)) + "."
    item = "which of these rivers flows through the largest number of capital cities today"
    shared = prose(60)
    texts = [prose(50) for _ in range(40)] + ["#|&$ " * 60] * 3 + [None, "", " ", "one", prose(40_000), f"{prose(30)} {item} {prose(9)}"]
    texts += [f"{prose(30)} {shared} {prose(30)}", f"{prose(25)} {shared} {prose(40)}", texts[0], texts[1] + " so"]
    rows = [(i, t, "en", "web", len(t or ""), *[f"{c}{i}" for c in COLUMNS]) for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(20), None, None, None, *[None] * len(COLUMNS))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(43)] + [(None, 1)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages_keep_all_columns(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, documents, folder)
        rows = kept.collect()
        assert stage(spark, documents.where("false"), folder).collect() == []
        if number == 4:
            assert sorted((str(r["doc_id"]), r["text"]) for r in rows) == sorted(
                (str(r["doc_id"]), r["text"] or "") for r in documents.collect())
            continue
        assert kept.columns == documents.columns and rows
        assert all(r[c] in (None, f"{c}{r['doc_id']}") for r in rows for c in COLUMNS)
        found = [r["doc_id"] for r in rows]
        if number == 0:
            assert set(range(40)) <= set(found) and not {40, 41, 42} & set(found)
        if number == 1:
            assert len(found) == len(set(found)) and 51 not in found and {0, 2, 48} <= set(found)
        if number == 2:
            assert len(rows) == documents.count()
            assert all(r["n_chars"] == len(r["text"]) for r in rows)
            assert {r["doc_id"]: r["n_chars"] for r in rows}[49] < {r["doc_id"]: r["n_chars"] for r in documents.collect()}[49]
        if number == 3:
            assert 48 not in found and len(rows) == documents.count() - 1


def test_sample_is_that_of_the_smallest_hashes(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 100 = 0, 'few', 'many') as label")
    hashed = {r[0]: (r[2], r[1]) for r in rows.selectExpr("id", "label", "xxhash64(id)").collect()}
    found = [tuple(r) for r in hash_sample(rows, "id", "label", 200).collect()]
    for label in ("few", "many"):
        assert sorted(i for i, x in found if x == label) == sorted(sorted((i for i in hashed if hashed[i][1] == label), key=hashed.get)[:200])
    hot = rows.selectExpr("cast(0 as long) as id", "label")
    assert hash_sample(hot, "id", "label", 200).count() == 400
    assert hash_sample(rows.where("false"), "id", "label", 5).count() == 0
