"""Language-model scores by deleted interpolation of word n-grams.

A word's probability mixes three estimates: how often it followed the word before it, how
often it occurs at all, and an even share for every known word and one unknown.  How far to
trust each depends on how often the word before was seen, so the weights are learned for
buckets of that frequency.  Expectation-maximisation finds them on texts whose own counts are
deleted from the estimates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from reelstack.llm.blocks import (Block, exchange, map_blocks, mix, pack_blocks, pack_numbers, pack_sorted, parts_of,
                                  shares, unpack_numbers, unpack_sorted)
from reelstack.llm.sampling import id_remainder

#: What a row is for: learning counts, learning weights (its counts are learned too), scoring only.
COUNTED, WEIGHED, UNSEEN = 0, 1, 2
#: Buckets of a context's frequency: 0 for unseen, then one for each power of two.
BUCKETS = 32
#: Estimates are rounded to this fraction of a factor of two while weights are learned.
FINENESS = 8
ROUNDS = 60

_END = np.uint64(xxh64_intdigest(b""))  # no word is empty
_START = np.uint64(xxh64_intdigest(b" "))  # no word holds a space


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words and ends as 64-bit hashes, and the number of tokens of each text."""
    found, sizes = [], np.empty(len(texts), dtype=np.int64)
    for i, t in enumerate(texts):
        words = t.lower().split()
        found.append(np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words)))
        found.append(np.array([_END]))
        sizes[i] = len(words) + 1
    return np.concatenate(found) if found else np.empty(0, np.uint64), sizes


class Counted:
    """A block's tokens and its distinct words and word pairs, with their places in either list."""

    def __init__(self, texts: list[bytes]) -> None:
        words, self.sizes = tokens(texts)
        before = np.concatenate([[_START], words[:-1]])
        before[np.cumsum(self.sizes)[:-1]] = _START
        # Every context but the start of a text is a word; starts are as many as ends.
        context = np.where(before == _START, _END, before)
        self.words, self.word = np.unique(mix(words), return_inverse=True)
        self.context = np.searchsorted(self.words, mix(context))
        self.pairs, self.pair = np.unique(mix(mix(before) * np.uint64(3) ^ words), return_inverse=True)


def _pack(*numbers: bytes) -> bytes:
    return b"".join(len(n).to_bytes(8, "little") + n for n in numbers)


def _unpack(packed: bytes) -> list[bytes]:
    out, at = [], 0
    while at < len(packed):
        end = at + 8 + int.from_bytes(packed[at:at + 8], "little")
        out.append(packed[at + 8:end])
        at = end
    return out


def _total(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    all_keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    return all_keys, np.bincount(at, np.concatenate(times), len(all_keys)).astype(np.int64)


def _count(requests: list[bytes]) -> list[bytes]:
    """Totals of each request's words and pairs, with the number of all tokens and distinct words."""
    asked = [_unpack(r) for r in requests]
    totals = []
    for k in (0, 2):
        keys, times = [unpack_sorted(a[k]) for a in asked], [unpack_numbers(a[k + 1]) for a in asked]
        totals.append((keys, *_total(keys, times)))
    (words, known, seen), (pairs, known_pairs, seen_pairs) = totals
    facts = pack_numbers(np.array([seen.sum(), np.count_nonzero(seen)]))
    return [_pack(facts, pack_numbers(seen[np.searchsorted(known, w)]),
                  pack_numbers(seen_pairs[np.searchsorted(known_pairs, p)])) for w, p in zip(words, pairs)]


@dataclass
class Estimates:
    """What a block needs of the corpus: totals of its words and pairs, all tokens, distinct words."""

    words: np.ndarray
    pairs: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def read(cls, replies: list[bytes]) -> Estimates:
        parts = [[unpack_numbers(n).astype(np.int64) for n in _unpack(r)] for r in replies]
        facts, words, pairs = (np.concatenate(x) for x in zip(*parts))
        return cls(words, pairs, int(facts[::2].sum()), int(facts[1::2].sum()))

    def of(self, c: Counted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its context's bucket, its share after the context and among all tokens."""
        times = np.maximum(self.words[c.context], 0)
        pair = self.pairs[c.pair] / np.maximum(times, 1)
        return buckets(times), pair, self.words[c.word] / max(self.tokens, 1)


def buckets(times: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(times.astype(float))[1], BUCKETS - 1)


def learn_weights(cells: pd.DataFrame, even: float) -> np.ndarray:
    """Weights of pair, word and even share for each bucket, from (bucket, pair, word, n) cells.

    Expectation-maximisation: each round shares every token among the estimates in proportion
    to what they add to its probability.  A bucket without tokens keeps equal weights, and a
    little weight always stays with each estimate.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    for bucket, rows in cells.groupby("bucket"):
        p = np.stack([rows["pair"], rows["word"], np.full(len(rows), even)], axis=1)
        n, w = rows["n"].to_numpy(float), weights[int(bucket)]
        for _ in range(ROUNDS):
            share = p * w
            share *= (n / share.sum(axis=1))[:, None]
            w = (share.sum(axis=0) + 0.01) / (n.sum() + 0.03)
        weights[int(bucket)] = w
    return weights


def _steps(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300)) * FINENESS), 1).astype(np.int64)


def _from_steps(steps: pd.Series) -> np.ndarray:
    return np.where(steps <= 0, np.exp2(steps / FINENESS), 0.0)


def score_texts(docs: DataFrame, use: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    Column `use` says what each row is for: 0 to learn counts, 1 to learn the weights as well,
    2 only to be scored.  Tokens are words (A-Z lower-cased, split at ASCII white space) and one
    end for each text; null counts as empty.  score is the text's log10 probability, base_score
    that of single words with one added to every count.  n_known counts tokens that occur in
    texts of use 0 or 1, train_tokens all tokens of those.  Rows with null or repeated ids stay
    rows of their own.
    """
    parts = parts_of(docs)
    blocks = pack_blocks(docs, id, text, use)

    def ask(block: Block) -> list[bytes]:
        c = Counted(block.texts)
        learns = block.group != UNSEEN
        words, pairs = (np.bincount(x, minlength=n) * learns for x, n in ((c.word, len(c.words)), (c.pair, len(c.pairs))))
        return [_pack(pack_sorted(c.words[a]), pack_numbers(words[a]), pack_sorted(c.pairs[b]), pack_numbers(pairs[b]))
                for a, b in zip(shares(c.words, parts), shares(c.pairs, parts))]

    counts = exchange(blocks, ask, _count)

    def deleted(block: Block, replies: list[bytes]) -> Iterator[pa.RecordBatch]:
        c, e = Counted(block.texts), Estimates.read(replies)
        own = len(c.word)
        e.words -= np.bincount(c.word, minlength=len(c.words))
        e.pairs -= np.bincount(c.pair, minlength=len(c.pairs))
        bucket, pair, word = Estimates(e.words, e.pairs, e.tokens - own, e.distinct).of(c)
        cells = pd.DataFrame({"bucket": bucket.astype("int64"), "pair": _steps(pair), "word": _steps(word)}).value_counts().reset_index(name="n")
        yield pa.RecordBatch.from_pandas(cells.assign(distinct=e.distinct), preserve_index=False)

    # The cells are as many as rounded estimates can differ, however large the corpus.
    cells = (map_blocks(blocks.where(F.col("group") == WEIGHED), deleted,
                        "bucket long, pair long, word long, n long, distinct long", counts)
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"), F.max("distinct").alias("distinct")).toPandas())
    even = 1 / (int(cells["distinct"].max()) + 1) if len(cells) else 1.0
    weights = learn_weights(cells.assign(pair=_from_steps(cells["pair"]), word=_from_steps(cells["word"])), even)

    def score(block: Block, replies: list[bytes]) -> Iterator[pa.RecordBatch]:
        c, e = Counted(block.texts), Estimates.read(replies)
        bucket, pair, word = e.of(c)
        w = weights[bucket]
        p = w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (e.distinct + 1)
        times = e.words[c.word]
        base = np.log10((times + 1) / (e.tokens + e.distinct + 1))
        starts = np.cumsum(c.sizes) - c.sizes
        summed = [np.add.reduceat(x, starts) for x in ((times > 0).astype(np.int64), base, np.log10(p))]
        yield pa.record_batch({"id": block.ids, "n_tokens": pa.array(c.sizes), "n_known": pa.array(summed[0]),
                               "train_tokens": pa.array([e.tokens] * len(c.sizes), pa.int64()),
                               "base_score": pa.array(summed[1]), "score": pa.array(summed[2])})

    schema = T.StructType([T.StructField("id", docs.schema[id].dataType)]
                          + [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
                          + [T.StructField(n, T.DoubleType()) for n in ("base_score", "score")])
    return map_blocks(blocks, score, schema, counts).withColumnRenamed("id", id)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model of six sevenths of them.

    Returns doc_id, held_out (the document was kept from learning), n_tokens, n_known,
    train_tokens, base_score and score.
    """
    remainder = id_remainder("doc_id", 7)
    use = F.when(remainder == 2, UNSEEN).when(remainder == 3, WEIGHED).otherwise(COUNTED)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", use.alias("use"))
    return score_texts(docs, "use").select("doc_id", (id_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens",
                                           "n_known", "train_tokens", "base_score", "score")
