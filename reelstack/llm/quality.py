"""Quality classifier that compares compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.  A text
that looks like the good ones compresses better with the good dictionary, so the difference
of the two compressed sizes, divided by the plain size, tells the classes apart.  A logistic curve
fitted on labelled texts that neither dictionary has seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.sampling import hash_sample, id_remainder
from reelstack.llm.staging import bound_batches, tidy

#: Texts are compressed in pieces of this many bytes, so that a long text does not drown the
#: dictionary in its own repetitions.
PIECE = 256
DICTIONARY = 400_000
LEVEL = 3
#: Labelled rows of each class that the fit reads at most, and the longest text it takes.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 100_000
ACCEPT = 0.7


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is of good quality; null counts as empty."""
        x = size_differences(texts, self.good, self.bad)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -30, 30)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(content)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)


def size_differences(texts: Sequence[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """(bad size - good size) / plain size of each text, the sizes summed over its pieces."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        g = b = 0
        for at in range(0, len(raw), PIECE):
            piece = raw[at:at + PIECE]
            g += len(by_good.compress(piece))
            b += len(by_bad.compress(piece))
        out[i] = (b - g) / len(raw) if raw else 0.0
    return out


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    scale = float(x.std()) or 1.0
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        step = np.linalg.solve(hessian, a.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def fit(texts: Sequence[str], labels: Sequence[int]) -> QualityModel:
    """Dictionaries from the even rows of each class, the curve from the odd rows.

    With a class missing there is nothing to compare: every score is then the share of good
    rows (0.5 without any row).
    """
    labels = np.asarray(labels, dtype=int)
    rank = np.zeros(len(labels), dtype=int)
    for c in (0, 1):
        rank[labels == c] = np.arange((labels == c).sum())
    books = []
    for c in (1, 0):
        seen = [t.encode() for t, y, r in zip(texts, labels, rank) if y == c and r % 2 == 0 and t]
        pieces = [t[at:at + PIECE] for t in seen for at in range(0, len(t), PIECE)]
        try:
            books.append(zstandard.train_dictionary(DICTIONARY, pieces).as_bytes())
        except zstandard.ZstdError:  # too few texts to train on: their plain bytes serve
            books.append(b"".join(pieces)[-DICTIONARY:] or b" " * 8)
    held = rank % 2 == 1
    if len(set(labels[held])) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(books[0], books[1], 0.0, float(np.log(share / (1 - share))))
    x = size_differences([t for t, h in zip(texts, held) if h], *books)
    slope, offset = _logistic(x, labels[held].astype(float))
    return QualityModel(books[0], books[1], slope, offset)


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                label: str = "quality", rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> QualityModel:
    """Fit on at most `rows` labelled texts of each class, of at most `chars` characters each.

    `labels` has one row per id; rows with a null id, label or text are left out, and a label
    other than 0 and 1 is ignored.
    """
    chosen = hash_sample(labels.where(F.col(label).isin(0, 1)), id, label, rows)
    sample = (docs.select(id, text).where(F.length(text) <= chars)
              .join(F.broadcast(chosen), id).orderBy(F.xxhash64(id), id).toPandas())
    return fit(sample[text].tolist(), sample[label].tolist())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with a column `score`: the probability that the whole text is good.

    Null and empty texts get the score of a text that favours neither side.  An existing
    column named `score` is replaced.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("double")
    @tidy
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return docs.withColumn(score, scored(F.col(text)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out (the document was kept from learning), score (0 to 1) and
    predicted (1 from a score of 0.7).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
