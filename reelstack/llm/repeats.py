"""Removing passages that occur more than once, by distributed prefix doubling.

Every position of every text stands for the string that starts there.  Positions get a rank
for their first 100 bytes, and those whose rank is unique drop out.  The others pair their rank
with that of the position 100 bytes on, which ranks them by 200 bytes: positions that still
share a rank start a repeated passage.  Ranks are 64-bit fingerprints, which the tasks that own
a range of them sort and count; so no position needs to know another one.

In the first round only some positions ask: in each 200-byte string the one with the lowest
rank.  Equal strings choose the same position, so a string whose choice is unique is unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstack.llm.blocks import (Block, compress, decompress, exchange, map_blocks, mix, pack_blocks, pack_sorted,
                                  parts_of, shares, unpack_sorted)

LENGTH = 200
#: Bytes of text in a block; its arrays hold eight bytes for each.
BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _ranks(raw: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of the `length` bytes from each position on; equal strings get equal ones."""
    room = max(len(raw), BLOCK)
    values = mix(np.arange(1, 257, dtype=np.uint64))[raw]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_STEP, room)[:len(raw)], dtype=np.uint64)])
    n = len(raw) - length + 1
    return mix((sums[length:] - sums[:-length]) * _powers(_BACK, room)[:n])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each `width` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


class Positions:
    """The strings of `length` bytes in a block's texts, and their ranks."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        self.length, self.half = length, length // 2
        self.ends = np.cumsum([len(t) for t in texts])
        raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
        if len(raw) < length:
            self.first = self.lowest = np.empty(0, np.uint64)
            self.inside = np.empty(0, bool)
            return
        self.first = _ranks(raw, self.half)
        self.lowest = _sliding(self.first, length - self.half + 1, np.minimum)
        # A string must not run over its text's end.
        self.inside = np.ones(len(self.lowest) + 1, dtype=bool)
        for end in self.ends.tolist():
            self.inside[max(0, end - length + 1):end] = False
        self.inside = self.inside[:len(self.lowest)]

    def chosen(self) -> np.ndarray:
        """Ranks of the positions that are lowest in at least one string."""
        if not self.inside.any():
            return np.empty(0, np.uint64)
        width = self.length - self.half + 1
        pad = np.zeros(width - 1, np.uint64)
        highest = _sliding(np.concatenate([pad, np.where(self.inside, self.lowest, 0), pad]), width, np.maximum)
        return self.first[self.first == highest]

    def open(self, repeated: np.ndarray) -> np.ndarray:
        """Where strings start whose chosen rank is among the repeated ones (ascending)."""
        starts = np.flatnonzero(self.inside)
        return starts[_among(self.lowest[starts], repeated)]

    def doubled(self, starts: np.ndarray) -> np.ndarray:
        """Ranks by the whole length: pairs of the ranks of both halves."""
        return mix(self.first[starts] * np.uint64(_STEP) ^ self.first[starts + self.length - self.half])


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values


def _ask(ranks: np.ndarray, parts: int) -> list[bytes]:
    """Each part's distinct ranks, and which of them the block holds more than once."""
    keys, times = np.unique(ranks, return_counts=True)
    out = []
    for s in shares(keys, parts):
        packed = pack_sorted(keys[s])
        out.append(len(packed).to_bytes(8, "little") + packed + compress(np.packbits(times[s] > 1).tobytes()))
    return out


def _repeated(requests: list[bytes]) -> list[bytes]:
    """For each request a bit for every rank: it occurs more than once in all texts."""
    cut = [8 + int.from_bytes(r[:8], "little") for r in requests]
    asked = [unpack_sorted(r[8:at]) for r, at in zip(requests, cut)]
    more = [np.unpackbits(np.frombuffer(decompress(r[at:]), np.uint8), count=len(a)).astype(bool)
            for r, at, a in zip(requests, cut, asked)]
    ranks = np.sort(np.concatenate([*asked, *(a[m] for a, m in zip(asked, more))]))
    twice = ranks[1:][ranks[1:] == ranks[:-1]]
    return [compress(np.packbits(_among(a, twice)).tobytes()) for a in asked]


def _answered(ranks: np.ndarray, replies: list[bytes]) -> np.ndarray:
    """The ranks among a block's own that the replies call repeated, ascending."""
    keys = np.unique(ranks)
    found = [np.unpackbits(np.frombuffer(decompress(r), np.uint8), count=s.stop - s.start)
             for r, s in zip(replies, shares(keys, len(replies)))]
    return keys[np.concatenate(found).astype(bool)]


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """(begin, end) of the maximal runs of bytes within `length` bytes of ascending starts."""
    if not len(starts):
        return np.empty((0, 2), dtype=np.int64)
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return np.stack([starts[np.concatenate([[0], new])], starts[np.concatenate([new - 1, [len(starts) - 1]])] + length], 1)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   whole_characters: bool = False) -> DataFrame:
    """(id, n_bytes, spans, kept): texts without any byte of a repeated string of `length` bytes.

    A string is repeated if it starts at another place too, in the same text or another one;
    places may overlap, and every copy is removed.  spans lists the removed runs as (start,
    end) bytes, kept has the remaining bytes.  A run may begin or end within a character; with
    `whole_characters` what is left of such a character goes too, so that kept is text.  Null
    counts as empty; texts shorter than `length` stay whole.  Rows with null or repeated ids
    stay rows of their own.  `id` may be a struct of columns.
    """
    parts = parts_of(docs)
    blocks = pack_blocks(docs, id, text, size=BLOCK)

    def ask_chosen(block: Block) -> list[bytes]:
        return _ask(Positions(block.texts, length).chosen(), parts)

    def still_open(block: Block, replies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        at = Positions(block.texts, length)
        starts = at.open(_answered(at.chosen(), replies))
        return starts, at.doubled(starts)

    def ask_doubled(block: Block, replies: list[bytes]) -> list[bytes]:
        return _ask(still_open(block, replies)[1], parts)

    def cut(block: Block, chosen: list[bytes], doubled: list[bytes]) -> Iterator[pa.RecordBatch]:
        starts, ranks = still_open(block, chosen)
        starts = starts[_among(ranks, _answered(ranks, doubled))]
        ends = np.cumsum([len(t) for t in block.texts])
        bounds = np.searchsorted(starts, [0, *ends]).tolist()
        spans, kept = [], []
        for t, end, a, b in zip(block.texts, ends.tolist(), bounds, bounds[1:]):
            runs = covered(starts[a:b] - (end - len(t)), length, len(t)).tolist()
            spans.append([{"start": x, "end": y} for x, y in runs])
            edges = [0, *(x for run in runs for x in run), len(t)]
            rest = [t[x:y] for x, y in zip(edges[::2], edges[1::2])]
            if whole_characters and runs:
                rest = [r.decode("utf-8", "ignore").encode() for r in rest]
            kept.append(b"".join(rest))
        yield pa.record_batch({
            "id": block.ids, "n_bytes": pa.array([len(t) for t in block.texts], pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            "kept": pa.array(kept, pa.binary())})

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([T.StructField("id", blocks.schema["ids"].dataType.elementType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("spans", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])
    first = exchange(blocks, ask_chosen, _repeated)
    second = exchange(blocks, ask_doubled, _repeated, first)
    return map_blocks(blocks, cut, schema, first, second).withColumnRenamed("id", id)


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """`docs` with the same rows and columns, the texts cut as `remove_repeats` says; null becomes empty."""
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("id") if rest else F.lit(0).alias("id"), text)
    cut = remove_repeats(rows, "id", text, length, whole_characters=True)
    columns = {c: F.col("id")[c] for c in rest} | {text: F.col("kept").cast("string")}
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages of 200 bytes.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
