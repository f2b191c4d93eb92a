"""Blocks of documents that look up many keys at once.

Some operators need, for every word or byte position, a figure that depends on the whole
corpus.  A row for each would move far more data than the texts hold.  Here documents are
packed into blocks of bounded size.  Each block sends its distinct keys, sorted and compressed,
to the tasks that own them; these see all blocks' keys of their share, and answer every block
in the order of its request.  A very common key costs one entry a block, however often it
occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext

from reelstack.llm.staging import bound_batches, bucketed, give_back_memory, staged, tidy

BLOCK_BYTES = 16 << 20


@dataclass
class Block:
    """A block's rows: the values of the id column and the texts in UTF-8, all of one group."""

    number: int
    group: int
    ids: pa.Array
    texts: list[bytes]


def compress(raw: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(raw)


def decompress(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers, compressed by bytes of equal weight."""
    return compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys, stored as differences."""
    return pack_numbers(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shares(keys: np.ndarray, parts: int) -> list[slice]:
    """The slice of ascending, evenly spread 64-bit keys that each of `parts` tasks owns."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    at = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(at, at[1:])]


def parts_of(df: DataFrame) -> int:
    """Tasks that keys are dealt to: as many as the session's shuffles have."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_blocks(docs: DataFrame, id: str, text: str, group: str | None = None, size: int = BLOCK_BYTES) -> DataFrame:
    """A stored table of blocks of `docs`, each of about `size` bytes of text and of one `group` only.

    Whole texts are packed, a null one as empty; a text longer than `size` has a block of its
    own.  `id` may be a struct of all columns that are needed later.
    """
    bound_batches(docs.sparkSession)
    chosen = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"),
                         (F.col(group).cast("int") if group else F.lit(0)).alias("group"))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("group", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(chosen.schema["id"].dataType)),
                           T.StructField("sizes", T.BinaryType()), T.StructField("body", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}
        filled: dict[int, int] = {}

        def close(g: int) -> pa.RecordBatch:
            nonlocal made
            made += 1
            ids = pa.concat_arrays([x for x, _ in held[g]])
            texts = [t for _, part in held.pop(g) for t in part]
            filled.pop(g)
            sizes = np.fromiter(map(len, texts), dtype="<i8", count=len(texts))
            return pa.record_batch({
                "block": pa.array([made], pa.int64()), "group": pa.array([g], pa.int32()),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "sizes": pa.array([compress(sizes.tobytes())], pa.binary()),
                "body": pa.array([compress(b"".join(texts))], pa.binary())})

        for batch in batches:
            groups = batch.column("group").to_numpy(zero_copy_only=False)
            for g in np.unique(groups).tolist():
                rows = np.flatnonzero(groups == g)
                texts = [t or b"" for t in batch.column("text").take(pa.array(rows)).to_pylist()]
                ends = np.cumsum([len(t) for t in texts])
                at = 0
                while at < len(rows):
                    room = size - filled.get(g, 0) + (int(ends[at - 1]) if at else 0)
                    to = max(int(np.searchsorted(ends, room, "right")), at + (g not in held))
                    if to > at:
                        held.setdefault(g, []).append((batch.column("id").take(pa.array(rows[at:to])), texts[at:to]))
                        filled[g] = filled.get(g, 0) + sum(map(len, texts[at:to]))
                    if to < len(rows):
                        yield close(g)
                    at = to
        for g in list(held):
            yield close(g)

    return bucketed(chosen.mapInArrow(tidy(pack), schema), "block", "blocks")


def map_blocks(blocks: DataFrame, use: Callable[..., Iterator[pa.RecordBatch]], schema: str | T.StructType,
               *answers: DataFrame) -> DataFrame:
    """The rows that `use(block, *replies)` yields for every block.

    `answers` are results of `exchange`; replies lists one of them's answers to the block, by part.
    """
    bound_batches(blocks.sparkSession)
    count = len(answers)
    for i, answer in enumerate(answers):
        blocks = blocks.join(answer.select("block", F.col("answers").alias(f"answers{i}")), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = batch.drop_columns(["ids"])
            for i in range(batch.num_rows):
                row = plain.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(np.frombuffer(decompress(row["sizes"]), dtype="<i8")).tolist()
                body = decompress(row["body"])
                texts = [body[a:b] for a, b in zip([0, *ends], ends)]
                replies = [[a for _, a in sorted(row[f"answers{k}"])] for k in range(count)]
                yield from use(Block(row["block"], row["group"], batch.column("ids")[i].values, texts), *replies)

    return blocks.mapInArrow(tidy(run), schema)


def exchange(blocks: DataFrame, ask: Callable[..., list[bytes]], answer: Callable[[list[bytes]], list[bytes]],
             *earlier: DataFrame, store: bool = True) -> DataFrame:
    """(block, answers): a reply from every part to every block, stored if it is read more than once.

    `ask(block, *replies of earlier exchanges)` gives a block's request to each part; `answer`
    gets all requests to one part and returns a reply to each, in their order.
    """
    def request(block: Block, *replies: list[bytes]) -> Iterator[pa.RecordBatch]:
        asked = ask(block, *replies)
        yield pa.record_batch({"block": pa.array([block.number] * len(asked), pa.int64()),
                               "part": pa.array(range(len(asked)), pa.int32()), "request": pa.array(asked, pa.binary())})

    def reply(group: pd.DataFrame) -> pd.DataFrame:
        answered = group[["block", "part"]].assign(answer=answer(group["request"].tolist()))
        give_back_memory()
        return answered

    requests = map_blocks(blocks, request, "block long, part int, request binary", *earlier)
    replies = requests.groupBy("part").applyInPandas(reply, "block long, part int, answer binary")
    replies = replies.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("part", "answer"))).alias("answers"))
    return staged(replies, "answers") if store else replies
