"""Cheapest repairs against trying out every edit, and whole conversations against a plain version."""

import hashlib
import random
import re
from itertools import product

from reelstack.llm import conversations
from reelstack.llm.conversations import cheapest_edits, repair_conversations, repaired_turns

GOOD = re.compile(r"(s?(ua)+)?")


def tried_out(codes, inserts=2):
    """Cheapest (cost, letters) found by trying every edit of every turn with up to two inserts before each and at the end."""
    best = None
    gaps = ["", *("".join(p) for n in range(1, inserts + 1) for p in product("ua", repeat=n))]
    choices = []
    for code in codes:
        extra, own = 5 * code.isupper(), code.lower()
        row = [("D", "", 2)] + ([] if code == "x" else [("K", own, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)])
        choices.append([("I" * len(g) + letter, g + role, cost + 5 * len(g)) for g in gaps for letter, role, cost in row])
    choices.append([("I" * len(g), g, 5 * len(g)) for g in gaps])
    for picked in product(*choices):
        if GOOD.fullmatch("".join(p[1] for p in picked)):
            found = sum(p[2] for p in picked), "".join(p[0] for p in picked)
            best = min(best, found) if best else found
    return best


def test_cheapest_edits_equal_trying_out_all():
    for codes in ["", *("".join(p) for n in (1, 2) for p in product("suaoxSUA", repeat=n)), "uxa", "suu", "aUa", "sua", "uaS"]:
        (_, cost, letters, _), = cheapest_edits(codes)
        assert (cost, letters) == tried_out(codes), codes


def test_dear_deletions_make_inserts_worth_while(monkeypatch):
    monkeypatch.setattr(conversations, "DELETE", 9)
    cheapest_edits.cache_clear()
    assert cheapest_edits("uau")[0][1:3] == (5, "KKKI")
    cheapest_edits.cache_clear()


def plain(rows):
    """One conversation's report, written without blocks, paths or hashes of parts."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    seen, codes, faults = set(), "", dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        if fault:
            faults[fault] += 1
            code = code.upper() if fault == "truncated" else "x"
        seen.add((role, text))
        codes += code
    (_, cost, audit, _), = cheapest_edits(codes)
    lines, given = [], iter(rows)
    for letter in audit:
        _, role, text = (0, "", "") if letter == "I" else next(given)
        if letter != "D":
            before = lines[-1].split(":")[0][:1] if lines else ""
            lines.append(f"{role if letter == 'K' else 'assistant' if before == 'u' else 'user'}:{text}")
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *faults.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, n):
    """Made up for the test: turns with all kinds of faults."""
    texts = ["Yes.", "No!", "cut of", "", None, " \n", "Why?\t", "é🙂.", "Longer. But cut"]
    return [(rng.choice([None, i, i, i, i + 1]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.") for i in range(n)]


def test_reports_equal_a_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    talks = {i: made_up(rng, rng.randrange(1, 12)) for i in range(150)} | {None: made_up(rng, 5), 900: made_up(rng, 1500)}
    turns = spark.createDataFrame([(i, *row, "x") for i, rows in talks.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, seen string")
    known = spark.createDataFrame([(1,), (777,), (777,)], "conv_id long")
    report = repair_conversations(turns, known)
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: plain(rows) for i, rows in talks.items()}
    lines = {}
    for r in repaired_turns(turns, report).collect():
        lines.setdefault(r["conv_id"], []).append((r["position"], f"{r['role']}:{r['text']}"))
    for i in talks:
        told = sorted(lines.get(i, []))
        assert [p for p, _ in told] == list(range(len(told)))
        assert hashlib.sha256("\n".join(x for _, x in told).encode()).hexdigest() == found[i][-1], i


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).collect() == [] == repaired_turns(turns, repair_conversations(turns)).collect()
