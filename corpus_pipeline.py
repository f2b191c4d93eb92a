"""Turns raw documents into token ids for training, one stage after the other.

    python corpus_pipeline.py FOLDER

FOLDER holds `documents`, `labels` and `benchmark` as Parquet; further columns of documents pass through all stages but the last.  Every stage gets what the one
before it kept, and each result is stored in the cluster's shared folder before the next stage
reads it, so a lost executor or a failed stage costs that stage only.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.decontamination import drop_contaminated
from reelstack.llm.quality import ACCEPT, fit_quality, score_quality
from reelstack.llm.repeats import without_repeats
from reelstack.llm.simhash import drop_near_copies
from reelstack.llm.staging import staged, unused
from reelstack.llm.tokenizing import TOKENIZER, encode


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the compression classifier, learned from `labels`, does not reject.

    A null or empty text favours neither class and is judged by the share of good labels.
    """
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    name = unused(docs, "_quality")
    return score_quality(docs, model, score=name).where(F.col(name) >= ACCEPT).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest doc_id, nulls last.

    Null texts and texts without words are copies of one another.
    """
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur more than once.

    A null text becomes empty.  The column n_chars, if there is one, is counted again.
    """
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item, nor a whole shorter item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids as little-endian unsigned 32-bit numbers, and their text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return encode(docs, path).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                                     F.col("decoded").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`; returns the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).show()
