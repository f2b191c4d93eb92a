"""Classifiers by held-out accuracy, embeddings against exact cosines, archives by round trip."""

import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd

from reelstack.llm import archive, language, neighbours, quality


def test_quality_tells_prose_from_noise(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("wa", "so", "tri", "len") for b in ("ter", "ring", "der", "lo")]
    # Made up for the test: prose of a few words, and noise.
    good = lambda: " ".join(rng.choices(words, k=60)) + "."
    bad = lambda: "".join(rng.choices("#$%&XQZ|! ", k=300))
    texts = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "taken") for i, t, _ in texts] + [(900, None, ""), (901, "", "")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i < 300] + [(900, 1), (5000, 0), (7, None)],
                                   "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == (q == 1) for i, _, q in texts if i >= 300]) > 0.97
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 402
    assert quality.fit_quality(docs, labels.where("false")).score(["any", None]).tolist() == [0.5, 0.5]


def test_language_is_found_in_unseen_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "sh", "and"], "bb": ["über", "sch", "ung", "ein"], "cc": ["ção", "que", "nh", "os"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "123 !?", None)], "doc_id long, text string, lang string")
    known = language.fit_languages(docs.where("doc_id < 90"))
    found = {r["doc_id"]: r for r in language.identify(docs, known).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[90:]]) > 0.97
    assert {found[500]["lang_pred"], found[501]["lang_pred"]} == {"und"}
    assert language.fit_languages(docs.where("false")).predict("text") == ("und", 0.0)


def test_embedding_links_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(30, 16))
    vectors = np.concatenate([centre, centre[:10] + rng.normal(size=(10, 16)) * 0.05, np.tile(centre[0], (20, 1))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [None] + [1.0] * 15, 0), (103, [float("nan")] * 16, 0),
           (104, vectors[0].tolist(), None), (105, [], 0), (106, [1.0, 2.0], 0)]
    found = {r["vec_id"]: r for r in neighbours.embedding_links(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    for i in range(len(vectors)):
        assert found[i]["n_links"] == linked[i].sum() - 1
    root = np.arange(len(vectors))
    for _ in root:
        root = np.array([root[row].min() for row in linked])
    assert [found[i]["component_id"] for i in range(len(vectors))] == root.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)


def test_a_dense_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WHOLE", 100)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "SHARD", 1000)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=16) + rng.normal(size=(300, 16)) * 0.02, rng.normal(size=(50, 16))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = neighbours.embedding_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [
        (i, 299, 0) if i < 300 else (i, 0, i) for i in range(350)]


def test_clusters_split_in_levels_and_near_copies_stay_together(spark, monkeypatch):
    for name, value in {"SHARD": 20, "FANOUT": 4, "SAMPLE": 10, "DENSE": 12, "LEVELS": 2}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=8) + rng.normal(size=(400, 8)) * 0.01, rng.normal(size=(400, 8))])
    rows = [("8 x", i, 1, v.astype("<f8").tobytes()) for i, v in enumerate(vectors)]
    members = neighbours._deal(spark.createDataFrame(rows, "label string, node long, copies long, vector binary"), 2, 0.98)
    found = members.select("node", "shard", "shards").toPandas()
    assert set(found["node"]) == set(range(800))
    assert set.intersection(*(set(s) for s in found.loc[found["node"] < 400, "shards"]))
    assert found["shard"].max() > 4 * neighbours.FANOUT  # numbers of the second level and below


def test_links_of_a_dense_group_are_counted_in_little_memory():
    # Three thousand vectors that are all linked: four and a half million pairs.
    group = pd.DataFrame({"node": np.arange(3000), "copies": 1, "shard": 5, "shards": [[5]] * 3000})
    tracemalloc.start()
    found = neighbours._tally((np.ones((300, 3000), dtype=bool) for _ in range(10)), group, group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["links"] == 2999).all() and (found["root"] == 0).all() and peak < 300e6


def test_archived_pages_come_back(spark, scratch):
    long = "copied page é " * 100
    rows = [(1, "http://a.example/x", long), (2, "http://b.example/y", long), (3, None, None), (4, "not a url [", "short"),
            (5, "http://a.example/x", "short"), (6, "http://a.example/x\r\nWARC-Type: other", long + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = archive.write_archives(pages, f"{scratch}/warc")
    index = archive.build_index(captures, f"{scratch}/index")
    found = {r["id"]: r for r in archive.read_archives(archive.look_up(index, pages), f"{scratch}/warc").collect()}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert found[i]["payload"] is None if i == 1 else bytes(found[i]["payload"]) == raw
    assert (found[1]["record_type"], found[1]["refers_to"]) == ("revisit", 2)
    unknown = spark.createDataFrame([(1, "http://other.example/"), (99, "http://a.example/x")], "page_id long, url string")
    assert archive.look_up(index, unknown).count() == 0


def test_pages_that_share_an_id_or_have_none_are_all_archived(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_LINES", 2)
    url, long = "http://a.example/x", "y" * 2000
    rows = [(5, url, "one"), (5, url, "two"), (5, url, "two"), (5, url, long), (5, url, long), (4, url, long), (None, url, long),
            (None, None, "none"), (None, None, None), (None, None, "z" * 1000), (None, None, "z" * 1000), (6, url, "six")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = archive.build_index(archive.write_archives(pages, f"{scratch}/warc"), f"{scratch}/index")
    found = archive.read_archives(archive.look_up(index, pages), f"{scratch}/warc").collect()
    expected = [(i, "revisit" if h == long and i != 5 else "response", 5 if h == long and i != 5 else None, len(h or ""))
                for i, _, h in rows]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in found)


def test_more_languages_than_one_mask_holds():
    words = {f"l{i:03}": f"{chr(97 + i % 26)}{chr(97 + i // 26)}" * 4 for i in range(150)}
    known = language.build_filter({name: np.unique(language.grams(word)) for name, word in words.items()})
    assert all(known.predict(word)[0] == name for name, word in words.items() if len(set(word)) == 2 and word[::-1] not in words.values())
