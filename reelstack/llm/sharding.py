"""Sharding by minimax contiguous partition.

Groups of equal texts are atomic and stand in the order of their hashes.  The shards are
consecutive runs of groups, cut so that the largest shard is as small as any such cut allows.
That capacity is found by binary search; a greedy pass, filling shard after shard, tells
whether a capacity is enough.

The groups stay distributed.  The search works on ranges of the hash order of which only
total and largest group are known.  They bound the capacity from both sides, and only ranges
in which a cut may fall are looked at more closely, until the bounds meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.llm.staging import staged

#: Bits of the group hash, and bits by which a range is split when it is looked at closely.
KEY_BITS = 63
STEP_BITS = 12


@dataclass
class Ranges:
    """Consecutive ranges of groups, in order: first key, groups, total and largest group size."""

    key: np.ndarray
    groups: np.ndarray
    size: np.ndarray
    largest: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.concatenate([[0], np.cumsum(self.size)]).astype(np.int64)

    @property
    def total(self) -> int:
        return int(self.before[-1])

    def whole_cuts(self, capacity: int, shards: int) -> list[int] | None:
        """Greedy cuts between ranges: the index where each further shard starts, or None."""
        cuts, at = [], 0
        for _ in range(shards):
            to = int(np.searchsorted(self.before, self.before[at] + capacity, "right")) - 1
            if to == len(self.size):
                return cuts
            if to == at:
                return None
            cuts.append(to)
            at = to
        return None

    def furthest(self, at: int, capacity: int) -> int:
        """The most that shards can hold once one more is filled, if ranges of several groups split anywhere."""
        to = min(at + capacity, self.total)
        i = int(np.searchsorted(self.before, to, "right")) - 1
        return int(self.before[i]) if i < len(self.size) and self.groups[i] == 1 else to

    def may_do(self, capacity: int, shards: int) -> bool:
        at = 0
        for _ in range(shards):
            at = self.furthest(at, capacity)
        return at >= self.total

    def open_ranges(self, low: int, high: int, shards: int) -> np.ndarray:
        """Ranges of several groups in which a cut for a capacity from low to high may fall."""
        first = last = 0
        found = np.zeros(len(self.size), dtype=bool)
        for _ in range(shards - 1):
            to = first + low
            i = min(int(np.searchsorted(self.before, to, "right")) - 1, len(self.size) - 1)
            first = max(int(self.before[i]), min(to, self.total) - int(self.largest[i]), first)
            last = self.furthest(last, high)
            found |= (self.before[1:] > first) & (self.before[:-1] <= last)
        return np.flatnonzero(found & (self.groups > 1))


def _smallest(enough, low: int, high: int) -> int:
    """Binary search for the smallest capacity from low to high that is enough; high is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def capacity_bounds(ranges: Ranges, shards: int) -> tuple[int, int]:
    """Bounds of the smallest feasible capacity; equal once the ranges tell it exactly."""
    least = max(int(ranges.largest.max()), -(-ranges.total // shards))
    high = _smallest(lambda c: ranges.whole_cuts(c, shards) is not None, least, ranges.total)
    return _smallest(lambda c: ranges.may_do(c, shards), least, high), high


def _ranges(groups: DataFrame, shift: int, inside: list[int] | None, outer: int) -> list[tuple]:
    """(key, shift, groups, total, largest) of the non-empty ranges of 2**shift keys, within ranges of 2**outer."""
    if inside is not None:
        groups = groups.where(F.shiftright("key", outer).isin([k >> outer for k in inside]))
    start = F.shiftleft(F.shiftright("key", shift), shift)
    found = groups.groupBy(start.alias("start")).agg(F.count("*"), F.sum("size"), F.max("size")).collect()
    return [(r[0], shift, r[1], r[2], r[3]) for r in found]


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The key at which each shard after the first starts, for groups (key, size) with sizes above 0.

    At most 4096 ranges are read at first, then those that the open ones are split into.  Where
    several cuts do, the greedy one is taken, which fills the first shards.
    """
    shift = KEY_BITS - STEP_BITS
    parts = _ranges(groups, shift, None, 0)
    if not parts:
        return []
    while True:
        parts.sort()
        ranges = Ranges(*(np.array([p[i] for p in parts], dtype=np.int64) for i in (0, 2, 3, 4)))
        low, high = capacity_bounds(ranges, shards)
        if low == high:
            return [parts[i][0] for i in ranges.whole_cuts(high, shards)]
        split = set(ranges.open_ranges(low, high, shards).tolist())
        outer = max(parts[i][1] for i in split)
        split = {i for i in split if parts[i][1] == outer}
        finer = _ranges(groups, max(outer - STEP_BITS, 0), [parts[i][0] for i in split], outer)
        parts = [p for i, p in enumerate(parts) if i not in split] + finer


def shard_documents(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row, equal texts in the same shard.

    The size is the text's UTF-8 length plus 1, a null text counting as an empty one.  Slots
    number a shard's rows from 0 without gaps.  An empty shard is possible where a single
    group of copies outweighs the others.  Rows with null or repeated ids get slots of their own.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = staged(docs.select(
        F.col(id), (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(raw), 1).alias("key")), "sizes")
    cuts = minimax_cuts(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    return _number(rows.withColumn("shard", _shard_of(cuts)), id).drop("key")


def _shard_of(cuts: list[int]) -> Column:
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("key") >= cut).cast("int")
    return shard


def _number(rows: DataFrame, id: str) -> DataFrame:
    """Adds the slot: rows are numbered within buckets of a shard, after those of earlier buckets."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(id, "key"), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows")).select(
        "shard", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_bucket").orderBy(id, "key")
    return (rows.withColumn("_place", F.row_number().over(within)).join(offsets, ["shard", "_bucket"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_bucket", "_before", "_place"))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with shards as equal in bytes as equal texts allow.

    Returns doc_id, size, text_crc32, law (`bytes`: what is balanced), shard, slot and
    grown_shard (null: this law makes no promise for another number of shards).
    """
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
