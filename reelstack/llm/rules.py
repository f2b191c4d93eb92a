"""Quality rules applied as a cascade: a text is dropped by the first rule that rejects it.

All texts get a few base measures, since users want to see them.  The other rules run only until one
rejects, so their order decides the cost but never the verdict.  On a sample of the table each rule is timed and its rejections
are counted; rules that reject most per second come first.
"""

from __future__ import annotations

import re
import time
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS, SMALL = (bytes(range(ord(a), ord(a) + 26)) for a in "Aa")
#: Digits, punctuation and control characters.
OTHERS = bytes(c for c in range(128) if c not in SPACE + CAPITALS + SMALL)
#: Words in a window; a word in a window that occurs again counts as repeated.
WINDOW = 5
#: Bytes that are split into words at a time, so that a long text is never held as a list of words.
PIECE = 1 << 20
#: Texts that the rules are tried out on to find their order (about so many; each is read whole).
SAMPLE_ROWS = 1000

_GAP = re.compile(rb"[\x20\x09-\x0D]")


@dataclass(frozen=True)
class Measures:
    """What is known of a text before any rule runs."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int


def _words(raw: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(raw):
        gap = _GAP.search(raw, at + PIECE)
        end = gap.start() if gap else len(raw)
        yield from raw[at:end].split()
        at = end


def _count(raw: bytes, chars: bytes) -> int:
    return len(raw) - len(raw.translate(None, chars))


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in windows that occur twice or more; `ids` numbers the distinct words from 0."""
    if len(ids) <= window:
        return 0
    distinct = int(ids.max()) + 1
    starts, kinds = ids[:len(ids) - window + 1], distinct
    for k in range(1, window):
        if kinds > (1 << 62) // distinct:  # renumber before the numbers outgrow 64 bits
            _, starts = np.unique(starts, return_inverse=True)
            kinds = int(starts.max()) + 1
        starts, kinds = starts * distinct + ids[k:len(ids) - window + 1 + k], kinds * distinct
    _, which, times = np.unique(starts, return_inverse=True, return_counts=True)
    if len(times) == len(starts):
        return 0
    again, hit = times[which] > 1, np.zeros(len(ids), dtype=bool)
    for k in range(window):
        hit[k:k + len(again)] |= again
    return int(hit.sum())


def measure(text: str | None) -> Measures:
    """Measures of a whole text; null has no words."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, _words(raw)), np.int64)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return Measures(len(ids), len(text) - _count(raw, SPACE), _count(raw, SYMBOLS), len(lines), len(lines) - len(set(lines)),
                    repeated_words(ids))


def base_failed(m: Measures) -> bool:
    """Fewer than 10 words, or more than a fifth of them in repeated windows."""
    return m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words


def _shouted(text: str, m: Measures) -> bool:
    raw = text.encode("utf-8", "surrogatepass")
    capitals = _count(raw, CAPITALS)
    return 2 * capitals > capitals + _count(raw, SMALL)


def _few_letters(text: str, m: Measures) -> bool:
    return 10 * _count(text.encode("utf-8", "surrogatepass"), OTHERS) > 4 * m.word_chars


def _compressible(text: str, m: Measures) -> bool:
    raw = text.encode("utf-8", "surrogatepass")
    return 10 * len(zlib.compress(raw, 1)) < len(raw)


Rule = Callable[[str, Measures], bool]
#: Each rule says whether it rejects a text.
RULES: dict[str, Rule] = {
    "compressible": _compressible,
    "few letters": _few_letters,
    "shouted": _shouted,
    "symbols": lambda text, m: 10 * m.n_symbols > m.n_words,
    "exclamations": lambda text, m: 5 * text.count("!") > m.n_words,
    "repeated lines": lambda text, m: 10 * m.n_dup_lines > 3 * m.n_lines,
    "word length": lambda text, m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
}


def rejected(text: str, m: Measures, order: Sequence[Rule]) -> bool:
    """Whether any rule rejects the text; rules after the first that does are not run."""
    return any(rule(text, m) for rule in order)


def rule_order(docs: DataFrame, rules: Mapping[str, Rule] = RULES, id: str = "doc_id", text: str = "text",
               rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of `rules`, those first that reject most texts per second of work on a sample of `docs`.

    The sample holds about `rows` texts, chosen by a hash of their id, and is measured where it lies: only each rule's
    seconds and rejections leave the tasks.  Rules that reject nothing come last, the cheapest of them first.
    """
    def tried(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seconds, hits = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for frame in frames:
            for whole in frame[text]:
                m = measure(whole)
                if base_failed(m):
                    continue
                for name, rule in rules.items():
                    began = time.perf_counter()
                    hits[name] += rule(whole, m)
                    seconds[name] += time.perf_counter() - began
        yield pd.DataFrame({"name": list(rules), "seconds": list(seconds.values()), "hits": list(hits.values())})

    share = min(1.0, rows / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(id), F.lit(1 << 30)) < int(share * (1 << 30))).select(text)
    found = (chosen.mapInPandas(tried, "name string, seconds double, hits long").groupBy("name")
             .agg(F.sum("seconds").alias("seconds"), F.sum("hits").alias("hits")).collect())
    cost = {r["name"]: (-r["hits"] / (r["seconds"] + 1e-9), r["seconds"]) for r in found}
    return sorted(rules, key=lambda name: cost.get(name, (0, 0)))


def apply_rules(docs: DataFrame, order: Sequence[str], rules: Mapping[str, Rule] = RULES, text: str = "text",
                into: str = "quality_rules") -> DataFrame:
    """`docs` with a struct column `into`: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    A null or empty text has no words and fails.  All rows and all other columns stay; a column named `into` is replaced.
    """
    cascade = [rules[name] for name in order]
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{f} long" for f in fields) + ", base_failed boolean, kept boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for whole in texts:
                m = measure(whole)
                failed = base_failed(m)
                rows.append((*(getattr(m, f) for f in fields), failed, not failed and not rejected(whole, m, cascade)))
            yield pd.DataFrame(rows, columns=[*fields, "base_failed", "kept"])

    return docs.withColumn(into, judged(F.col(text)))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs, rule_order(docs)).select("doc_id", "quality_rules.*")
