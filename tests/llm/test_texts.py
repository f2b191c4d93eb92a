"""Operators on texts against plain Python, over rows with nulls, copies and odd characters."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstack.llm import decontamination, ngrams, quality, repeats, sharding, simhash, tokenizing


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_shards_keep_copies_together_and_number_rows(docs, no_docs):
    placed = sharding.shard_documents(docs, 3).collect()
    assert len(placed) == docs.count()
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    homes = {}
    for r in placed:
        homes.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert max(map(len, homes.values())) == 1
    assert sharding.shard_documents(no_docs, 3).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_largest_shard_is_as_small_as_possible(spark, shards):
    sizes = np.random.default_rng(shards).integers(1, 50, 300).tolist() + [400]
    keys = [(i * 7919 % 301) << 40 for i in range(301)]
    groups = spark.createDataFrame(list(zip(keys, sizes)), "key long, size long")
    cuts = [0, *sharding.minimax_cuts(groups, shards), 1 << 63]
    largest = max(sum(s for k, s in zip(keys, sizes) if a <= k < b) for a, b in zip(cuts, cuts[1:]))
    ordered = [s for _, s in sorted(zip(keys, sizes))]
    best = np.cumsum(ordered).astype(float)
    before = np.concatenate([[0], np.cumsum(ordered)])
    for _ in range(shards - 1):
        best = np.array([min(max(best[j - 1] if j else 0, before[i + 1] - before[j]) for j in range(i + 1))
                         for i in range(len(ordered))])
    assert largest == best[-1] and len(cuts) <= shards + 1


def test_simhash_groups_are_components_of_close_fingerprints(docs, no_docs):
    found = simhash.simhash_groups(docs).collect()
    prints = [r["simhash"] & (1 << 64) - 1 for r in found]
    group = list(range(len(found)))
    for _ in found:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    for i, r in enumerate(found):
        ids = [found[j]["doc_id"] for j in range(len(found)) if group[j] == group[i] and found[j]["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    assert simhash.drop_near_copies(docs).count() == len(set(group))
    assert simhash.drop_near_copies(docs).columns == docs.columns
    assert simhash.simhash_groups(no_docs).count() == 0


def test_close_pairs_are_all_pairs_within_two_bits(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = base.repeat(6) ^ (np.uint64(1) << rng.integers(0, 64, 240, dtype=np.uint64))
    values = np.unique(np.concatenate([base, near])).view(np.int64).tolist()
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "simhash long"))
    mask = (1 << 64) - 1
    assert {frozenset(p) for p in pairs.collect()} == {
        frozenset((a, b)) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_repeated_bytes_are_removed(docs, no_docs):
    length = 200
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    times = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = []
    for i, t in texts:
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if times[t[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        expected.append((i, len(t), sum(map(bool, bytes(gone).split(b"\0"))), bytes(b for b, g in zip(t, gone) if not g)))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", F.size("spans"), "kept").collect()
    assert sorted(((a, b, c, bytes(k)) for a, b, c, k in found), key=repr) == sorted(expected, key=repr)
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0


def test_tokens_are_those_of_the_tokenizer(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()]
    expected = [(r["doc_id"], np.array(i, "<u4").tobytes(), r["text"] or "") for r, i in zip(docs.collect(), ids)]
    found = tokenizing.encode(docs, path)
    assert sorted(((a, bytes(b), c) for a, b, c in found.collect()), key=repr) == sorted(expected, key=repr)
    again = tokenizing.decode(found, path, text="again")
    assert again.where("again != decoded").count() == 0
    assert tokenizing.encode(no_docs, path).count() == 0


def test_word_order_raises_the_score_of_unseen_texts(spark):
    rng = np.random.default_rng(4)
    chain = [" ".join(f"w{(a + i) % 97}" for i in range(50)) for a in rng.integers(0, 97, 60)]
    mixed = [" ".join(rng.permutation(t.split())) for t in chain[:10]]
    rows = [(i, t, i % 3) for i, t in enumerate(chain)] + [(100 + i, t, 2) for i, t in enumerate(mixed)]
    found = ngrams.score_texts(spark.createDataFrame(rows, "doc_id long, text string, use int"), "use").collect()
    unseen = [r["score"] - r["base_score"] for r in found if r["doc_id"] < 100 and r["doc_id"] % 3 == 2]
    assert min(unseen) > 40 > max(r["score"] - r["base_score"] for r in found if r["doc_id"] >= 100)


def test_scores_add_up(docs, no_docs):
    use = docs.withColumn("use", F.coalesce(F.col("doc_id") % 3, F.lit(0)))
    tokens = [(r["use"], (r["text"] or "").encode().lower().split() + [b""]) for r in use.collect()]
    seen = Counter(w for u, t in tokens if u != 2 for w in t)
    total = seen.total()
    expected = sorted((len(t), sum(w in seen for w in t), total,
                       round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t), 6)) for _, t in tokens)
    found = ngrams.score_texts(use, "use").collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    assert ngrams.score_texts(no_docs.withColumn("use", F.lit(0)), "use").count() == 0


def test_benchmark_windows_are_found(spark, docs, no_docs):
    items = [(1, "fox jumps over the lazy dog near the old river bank and more"), (2, "One!"), (3, None), (3, "..."),
             (None, "no id here"), (4, " ".join(f"shared{i}" for i in range(5, 30))), (4, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    expected = []
    for r in docs.collect():
        words, hit, ids = split(r["text"]), set(), set()
        for item, t in items:
            w = split(t)
            n = min(10, len(w))
            for a in range(len(w) - n + 1 if w else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == w[a:a + n]:
                        hit.update(range(b, b + n))
                        ids.add(item)
        expected.append((r["doc_id"], len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    assert rows(decontamination.contamination(docs, benchmark)) == sorted(expected, key=repr)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.count() == sum(e[2] == 0 for e in expected) and kept.columns == docs.columns
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


@pytest.mark.parametrize("add", [simhash.with_fingerprint, lambda docs: quality.score_quality(docs, quality.fit([], []))])
def test_long_texts_reach_python_in_small_batches(spark, add):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    docs = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    add(docs)
    sizes = docs.mapInArrow(lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) > 24_000_000 and max(r.n for r in sizes) < 8_000_000
