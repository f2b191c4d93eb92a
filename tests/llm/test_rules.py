"""Quality measures against a plain version, and a cascade whose order changes cost only."""

import random
import re
from collections import Counter

import numpy as np

from reelstack.llm import rules
from reelstack.llm.rules import RULES, apply_rules, measure, rejected, repeated_words, rule_order


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(hit))


def test_measures_equal_a_plain_version(monkeypatch):
    rng = random.Random(4)
    odd = [None, "", " ", "\x85\xa0 \x1c", "a b c d e f a b c d e", "x " * 9, "a\n\na\n \n b\r\nb\r", "é🙂 # & <|>\n" * 3]
    made = [rng.choice([" ", "\n", "\t "]).join(rng.choices("ab c de# é |x".split(" "), k=rng.randrange(60))) for _ in range(300)]
    for piece in (1 << 20, 3):
        monkeypatch.setattr(rules, "PIECE", piece)
        for text in odd + made:
            m = measure(text)
            assert (m.n_words, m.word_chars, m.n_symbols, m.n_lines, m.n_dup_lines, m.n_repeat_words) == plain(text), text


def test_windows_of_many_distinct_words_are_told_apart():
    ids = np.concatenate([np.arange(60_000), np.arange(100, 107), [5]])
    assert repeated_words(ids) == 14


def test_order_changes_cost_not_verdict(spark, docs):
    # Made up for the test: shouting, and a menu.
    junk = ["!! ".join(["LOUD"] + [f"W{i}" for i in range(60)]), " | ".join(f"menu{i}" for i in range(60))]
    more = spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(junk * 3)], docs.schema)
    every = docs.unionByName(more).withColumnRenamed("row", "kept")
    order = rule_order(every)
    assert sorted(order) == sorted(RULES)
    found = {}
    for names in (order, order[::-1]):
        rows = apply_rules(every, names).collect()
        assert len(rows) == every.count() and {r["kept"] for r in rows} == {"x", None}
        found[tuple(names)] = sorted((str(r["doc_id"]), r["text"] or "", tuple(r["quality_rules"])) for r in rows)
    assert len({str(v) for v in found.values()}) == 1
    verdicts = {r["doc_id"]: r["quality_rules"] for r in apply_rules(every, order).collect()}
    assert verdicts[0]["kept"] and not any(verdicts[i]["kept"] for i in (5, 6, 100, 101))
    assert not verdicts[100]["base_failed"]


def test_rules_after_a_rejection_do_not_run():
    ran = []
    first = lambda text, m: ran.append(1) or True
    second = lambda text, m: ran.append(2) or True
    assert rejected("text", measure("text"), [first, second]) and ran == [1]


def test_costly_rules_that_reject_little_come_last(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(40)], "doc_id long, text string")
    slow = lambda text, m: sum(range(20_000)) < 0
    quick = lambda text, m: True
    assert rule_order(docs, {"slow": slow, "quick": quick}) == ["quick", "slow"]
    assert rule_order(docs.where("false"), {"slow": slow, "quick": quick}) == ["slow", "quick"]
