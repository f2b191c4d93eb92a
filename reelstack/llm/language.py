"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every language's most frequent n-grams are stored in one table whose slots hold a bit per
language.  Reading an n-gram's slots and combining them with AND gives all languages that
contain it at once.  A text's n-grams are counted per language, the counts are corrected for
the filter's false positives, and the language with the largest share is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.sampling import hash_sample, id_remainder

#: Bytes of an n-gram: four bytes of lower-cased UTF-8, every run of non-letters one space.
GRAM = 4
#: Slots of the filter (a power of two) and slots set for each n-gram.
SLOTS = 1 << 20
HASHES = 3
#: N-grams kept of each language, and documents of each that the fit reads at most.
GRAMS_PER_LANGUAGE = 4000
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 100_000
#: Languages in one number of a slot; further ones get further numbers.
MASK = 64

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_OTHERS = regex.compile(r"[^\p{L}]+")
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def grams(text: str) -> np.ndarray:
    """The text's n-grams as 32-bit numbers, repeats included; none for fewer than two letters."""
    raw = np.frombuffer(f" {_OTHERS.sub(' ', text).strip()} ".lower().encode(), dtype=np.uint8).astype(np.uint32)
    n = len(raw) - GRAM + 1
    if n < 1:
        return np.empty(0, dtype=np.uint32)
    out = np.zeros(n, dtype=np.uint32)
    for i in range(GRAM):
        out = (out << np.uint32(8)) | raw[i:i + n]
    return out


def _slots(keys: np.ndarray, multiplier: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + np.uint64(1)) * np.uint64(multiplier)
    return (mixed >> np.uint64(64 - (SLOTS.bit_length() - 1))).astype(np.int64)


def _count(bits: np.ndarray, language: int) -> int:
    return np.count_nonzero(bits[language // MASK] & np.uint64(1 << language % MASK))


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    table: np.ndarray  # a bit per language in each slot; a row for every 64 languages
    false_positives: np.ndarray  # chance that a foreign n-gram seems to belong to each language

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """For each n-gram the bits of all languages that contain it, a row for every 64 languages."""
        found = self.table[:, _slots(keys, _MULTIPLIERS[0])]
        for m in _MULTIPLIERS[1:HASHES]:
            found &= self.table[:, _slots(keys, m)]
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and its share among all languages' corrected counts."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        keys = grams(text)
        bits = self.masks(keys)
        counts = np.array([_count(bits, i) for i in range(len(self.languages))], float)
        rate = self.false_positives
        counts = np.maximum((counts - len(keys) * rate) / (1 - rate), 0)
        best = int(counts.argmax())
        total = counts.sum()
        return self.languages[best], float(counts[best] / total) if total else 0.0


def build_filter(top: dict[str, np.ndarray]) -> LanguageFilter:
    """The filter of each language's chosen n-grams."""
    table = np.zeros((-(-len(top) // MASK), SLOTS), dtype=np.uint64)
    names = tuple(sorted(top))
    for i, name in enumerate(names):
        for m in _MULTIPLIERS[:HASHES]:
            table[i // MASK, np.unique(_slots(top[name], m))] |= np.uint64(1 << i % MASK)
    filled = np.array([_count(table, i) / SLOTS for i in range(len(names))])
    return LanguageFilter(names, table, filled ** HASHES)


def fit_languages(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                  rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS, keep: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Learn from at most `rows` texts of each language, of at most `chars` characters each.

    Rows with a null id, text or language are left out.  Equally frequent n-grams are ranked
    by their number, so the same rows always give the same filter.
    """
    ids = hash_sample(docs, id, lang, rows).select(F.col(id).alias("_id"), F.col(lang).alias("_lang"))
    sample = (docs.select(id, text).where(F.length(text) <= chars)
              .join(F.broadcast(ids.distinct()), F.col(id) == F.col("_id")).select("_lang", F.col(text).alias("_text")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("_lang")["_text"]:
                keys, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": keys.astype("int64"), "n": n})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    packed = counts.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("n")).alias("n"), "gram"))), 1, keep)["gram"].alias("grams")).collect()
    return build_filter({r["lang"]: np.array(r["grams"], dtype=np.uint32) for r in packed})


def identify(docs: DataFrame, known: LanguageFilter, text: str = "text") -> DataFrame:
    """`docs` with columns lang_pred and score, from whole texts.

    A null text and one without a letter get `und` and 0.  Existing columns of these two
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)  # 8 MB for every 64 languages, whatever the input's size

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return (docs.withColumn("_found", predicted(F.col(text)))
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them.

    Returns doc_id, held_out (the document was kept from learning), lang_pred and score.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    known = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
