"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes of its word
shingles; texts that share most shingles get fingerprints that differ in few bits.  Pairs
within two bits are found without comparing all: cut into two halves, such fingerprints
have a half that differs in one bit at most.  So every half is indexed as it is and once for
each bit with that bit left out, and an equality join meets all candidates, which are then
verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelstack.llm.components import components
from reelstack.llm.staging import bound_batches, staged, tidy, unused

SEED = 42
SHINGLE = 3


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a whole text as an unsigned number.

    A-Z are lower-cased, words are runs of anything but ASCII white space, shingles are
    `shingle` consecutive words joined by single spaces, each counted as often as it occurs.
    Fewer words than that make one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle, len(words)) - 1:] - 1
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())),
                         dtype=np.uint64, count=len(last))
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are set in over half of the hashes."""
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "simhash", shingle: int = SHINGLE) -> DataFrame:
    """`docs` with the texts' fingerprints as signed 64-bit numbers in column `name`."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("long")
    @tidy
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(found.view(np.int64))

    return docs.withColumn(name, prints(F.col(text)))


def close_pairs(prints: DataFrame, name: str = "simhash") -> DataFrame:
    """All pairs (a, b) of different fingerprints that differ in one or two bits.

    `prints` holds distinct fingerprints.  Every half is indexed 33 times: as it is, and with
    each bit left out.  Two halves that meet because of a left-out bit must differ in it, so
    only rows with the bit at 0 are matched with rows that have it at 1.
    """
    index = prints.select(F.col(name).alias("print"), F.explode(F.sequence(F.lit(0), F.lit(65))).alias("variant"))
    index = (index.withColumn("half", F.expr("if(variant < 33, shiftrightunsigned(print, 32), print & 4294967295L)"))
             .withColumn("bit", F.expr("variant % 33")))
    index = index.select(
        "print", F.expr("(half & ~shiftleft(1L, bit)) | shiftleft(cast(variant as long), 33)").alias("key"),
        F.expr("if(bit = 32, null, (shiftright(half, bit) & 1) = 1)").alias("set"))
    left = index.where("not coalesce(set, false)").select(F.col("print").alias("a"), "key")
    right = index.where("coalesce(set, true)").select(F.col("print").alias("b"), "key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    left_out = F.expr("shiftright(key, 33) % 33 != 32")
    # Spark's size estimate misses the rows that the index adds, so it would broadcast a table too large for that.
    return left.hint("merge").join(right, "key").where((near <= 2) & (left_out | (F.col("a") < F.col("b")))).select(
        "a", "b")


def _roots(prints: DataFrame) -> DataFrame:
    """(print, root) of each fingerprint in column `print` that is close to another one."""
    return components(close_pairs(prints, "print")).select(F.col("node").alias("print"), "root")


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, simhash, component_id): groups of texts linked through fingerprints within two bits.

    component_id is the smallest id of the group.  Equal fingerprints always belong together,
    texts without words included.  A row without an id takes part in linking but does not name
    a group; a group without any id has a null component_id.
    """
    rows = staged(with_fingerprint(docs.select(id, text), text, "simhash", shingle).drop(text), "fingerprints")
    owners = staged(rows.groupBy(F.col("simhash").alias("print")).agg(F.min(id).alias("owner")), "owners")
    roots = owners.join(_roots(owners), "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = roots.groupBy("root").agg(F.min("owner").alias("component_id"))
    # Stored, so that the rows of one very common fingerprint can be split in the join.
    named = staged(roots.join(lowest, "root").select(F.col("print").alias("simhash"), "component_id"), "groups")
    return rows.join(named, "simhash").select(id, "simhash", "component_id")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """`docs` with one row of every group of near copies: that with the smallest id, nulls last.

    Of rows with equal ids one stays.  All columns are kept as they are.
    """
    row, chunk, bits = (unused(docs, name) for name in ("_row", "_chunk", "_bits"))
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    given = rows.select(F.col(row).alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    prints = staged(with_fingerprint(given, "text", "print", shingle).drop("text"), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    owners = staged(prints.groupBy("print").agg(first.alias("first")), "owners")
    roots = owners.join(_roots(owners), "print", "left")
    stay = roots.groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first")).select("first.row")
    # One bit a row: small enough that the texts need not be shuffled to meet it.
    survivors = staged(stay.groupBy(F.shiftright("row", 15).alias(chunk)).agg(
        F.bitmap_construct_agg(F.col("row").bitwiseAND(32767)).alias(bits)), "survivors")
    byte = F.expr(f"cast(conv(hex(substring({bits}, cast(({row} & 32767) div 8 as int) + 1, 1)), 16, 10) as int)")
    return (rows.withColumn(chunk, F.shiftright(row, 15)).join(survivors, chunk)
            .where(byte.bitwiseAND(F.expr(f"shiftleft(1, cast({row} & 7 as int))")) != 0).select(docs.columns))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the smallest doc_id
    of the document's group).
    """
    groups = simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", _digits("simhash").alias("fingerprint"), "component_id")


def _digits(name: str) -> Column:
    return F.lpad(F.lower(F.hex(name)), 16, "0")
