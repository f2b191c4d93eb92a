"""Tokenizing a corpus with a table of distinct words.

Byte-level BPE never merges across words, so a word always gets the same token ids.  Documents
are split into words in Spark, each distinct word is encoded once, and the ids are joined back
to the words' positions.  Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from reelstack.llm.blocks import (Block, compress, decompress, exchange, map_blocks, pack_blocks, pack_numbers,
                                  parts_of, unpack_numbers)

#: White space at a text's end or before more white space, which may belong to one token with it.
_WIDE_SPACE = re.compile(r"\s(?:\s|\Z)")
TOKENIZER = "byte_bpe_50k.json"
#: Bytes of text in a block.  A task needs about ten times as much for its words.
BLOCK = 8 << 20


@lru_cache(maxsize=1)
def _loaded(content: str) -> Tokenizer:
    """The tokenizer of a JSON text, without the truncation and padding it may name.

    It works in one thread: Spark already runs a task on every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_tokens(tokenizer: Tokenizer) -> tuple[str, ...]:
    """The added tokens, which are found in a text before it is split."""
    return tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


def split(text: str, special: tuple[str, ...] = ()) -> list[str]:
    """Pieces of a text that are encoded independently; joined they give the text.

    Byte-level BPE starts a new word at every space with something other than white space after
    it, and takes a single line break as a word, so a text is cut there and nowhere else.  Where
    white space is wider, or the text holds the character that marks the cuts, only such spaces
    are looked for.  A text with a special token stays whole.
    """
    if any(s in text for s in special):
        return [text]
    if "\0" not in text and not _WIDE_SPACE.search(text):
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
    first, *rest = text.split(" ")
    words = [[first]]
    for piece in rest:
        if piece and not piece[0].isspace():
            words.append([])
        words[-1].append(" " + piece)
    return ["".join(w) for w in words]


def _pack_words(words: list[str]) -> bytes:
    raw = [w.encode() for w in words]
    lengths = np.fromiter(map(len, raw), dtype=np.uint64, count=len(raw))
    sizes = pack_numbers(lengths)
    return len(sizes).to_bytes(8, "little") + sizes + compress(b"".join(raw))


def _unpack_words(packed: bytes) -> list[str]:
    at = 8 + int.from_bytes(packed[:8], "little")
    ends = np.cumsum(unpack_numbers(packed[8:at])).tolist()
    body = decompress(packed[at:])
    return [body[int(a):int(b)].decode() for a, b in zip([0, *ends], ends)]


def _encode(words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after the other, and how many each has."""
    ids, lengths = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
    for at in range(0, len(words), 2_000):  # what the tokenizer returns is large
        tokens = [e.ids for e in tokenizer.encode_batch_fast(words[at:at + 2_000], add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))
        ids.append(np.fromiter((i for t in tokens for i in t), dtype="<u4", count=int(lengths[-1].sum())))
    return np.concatenate(ids), np.concatenate(lengths)


def _pack_ids(lengths: np.ndarray, ids: np.ndarray) -> bytes:
    sizes = pack_numbers(lengths)
    return len(sizes).to_bytes(8, "little") + sizes + pack_numbers(ids)


def _unpack_ids(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    at = 8 + int.from_bytes(packed[:8], "little")
    return unpack_numbers(packed[8:at]).astype(np.int64), unpack_numbers(packed[at:]).astype("<u4")


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start : start + length] of every pair, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def encode(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids, decoded): token ids of every whole text, and the text that they decode to.

    The ids are little-endian unsigned 32-bit numbers.

    `tokenizer` is the path of a byte-level BPE file in JSON.  The ids are those the tokenizer
    itself gives without adding special tokens; a special token's own text is one token.  A
    null or empty text has no ids.  Rows with null or repeated ids stay rows of their own.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    context = docs.sparkSession.sparkContext  # both are of the vocabulary's size: a few MB
    shared, pieces = context.broadcast(content), context.broadcast(token_pieces(content))
    special = special_tokens(_loaded(content))
    del content  # only the tasks that encode need it
    parts = parts_of(docs)
    blocks = pack_blocks(docs, id, text, size=BLOCK)

    def numbered(block: Block) -> tuple[dict[str, int], list[np.ndarray]]:
        """The block's distinct words in order of appearance, and each text as their numbers."""
        place: dict[str, int] = {}
        texts = []
        for t in block.texts:
            words = split(t.decode(), special)
            texts.append(np.fromiter((place.setdefault(w, len(place)) for w in words), dtype=np.uint32, count=len(words)))
        return place, texts

    def owners(place: dict[str, int]) -> np.ndarray:
        """The part that owns each word."""
        return np.fromiter((xxh64_intdigest(w) % parts for w in place), dtype=np.int64, count=len(place))

    def ask(block: Block) -> list[bytes]:
        place, _ = numbered(block)
        dealt: list[list[str]] = [[] for _ in range(parts)]
        for w, part in zip(place, owners(place).tolist()):
            dealt[part].append(w)
        return [_pack_words(words) for words in dealt]

    def answer(requests: list[bytes]) -> list[bytes]:
        place: dict[str, int] = {}
        asked = []
        for r in requests:
            words = _unpack_words(r)
            asked.append(np.fromiter((place.setdefault(w, len(place)) for w in words), dtype=np.int64, count=len(words)))
        flat, lengths = _encode(list(place), _loaded(shared.value))
        _loaded.cache_clear()  # later tasks of this worker may not need it
        starts = np.cumsum(lengths) - lengths
        return [_pack_ids(lengths[at], gather(flat, starts[at], lengths[at])) for at in asked]

    def join_back(block: Block, replies: list[bytes]) -> Iterator[pa.RecordBatch]:
        place, texts = numbered(block)
        order = np.argsort(owners(place), kind="stable")
        del place
        sizes, ids = zip(*map(_unpack_ids, replies))
        sizes, flat = np.concatenate(sizes), np.concatenate(ids)
        starts, lengths = np.empty_like(sizes), np.empty_like(sizes)
        starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
        for at in range(0, len(texts), 256):
            out = [gather(flat, starts[t], lengths[t]) for t in texts[at:at + 256]]
            yield pa.record_batch({"id": block.ids.slice(at, 256), "ids": pa.array([x.tobytes() for x in out], pa.binary()),
                                   "decoded": pa.array([text_of(x, *pieces.value) for x in out], pa.string())})

    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])
    return map_blocks(blocks, join_back, schema, exchange(blocks, ask, answer, store=False)).withColumnRenamed("id", id)


def token_pieces(content: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of their ids, and where each begins and how long it is.

    A token is written with one printable character for each byte: printable Latin-1 bytes stand
    for themselves, the others for the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = _loaded(content).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        pieces[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    return np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def text_of(ids: np.ndarray, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> str:
    """The text of token ids, joined from `token_pieces`; bytes that are no UTF-8 become U+FFFD."""
    parts = (ids[at:at + 65_536] for at in range(0, len(ids), 65_536))  # of a very long text, not all at once
    return b"".join(gather(values, starts[p], lengths[p]).tobytes() for p in parts).decode("utf-8", "replace")


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Stored token ids with their text in a column `text`; null counts as no ids."""
    with open(tokenizer, encoding="utf-8") as f:
        pieces = encoded.sparkSession.sparkContext.broadcast(token_pieces(f.read()))

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(lambda raw: text_of(np.frombuffer(raw or b"", dtype="<u4"), *pieces.value))

    return encoded.withColumn(text, decoded(F.col(ids)))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.  The tokenizer's path defaults to
    `byte_bpe_50k.json` in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_digests(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def token_digests(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every row, from its encoded and decoded text."""
    return encode(docs, tokenizer, id, text).select(
        id, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
