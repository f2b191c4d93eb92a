"""Cheapest repair of conversations whose turns were lost, repeated, emptied or given to the wrong role.

A good conversation is an optional system turn followed by user and assistant turns in pairs, or
nothing at all.  Every turn is kept, given to another role or deleted, and empty turns can be put in.
The repair is a shortest path: its nodes are (turns read, role placed last), and the weight of a path is one whole
number whose high digits hold the cost and whose low digits hold the edits' letters, one byte each,
first edit first.  Bytes not written yet are zero, so the smallest number is the cheapest repair and,
of equally cheap ones, the first in alphabetical order.

After every turn a path ends in that turn's own letter, so no path's letters begin another's, and a
long conversation can go through in blocks: what came before a block counts as one digit, the path's rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
#: Turns, and characters of text, that one block of a conversation holds before it is decided.
BLOCK_TURNS, BLOCK_CHARS = 256, 1 << 22

REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")

_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
_NAMES = {"u": "user", "a": "assistant"}
_START = (("", 0, 0),)


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str, entries: tuple[tuple[str, int, int], ...] = _START, last: bool = True):
    """Cheapest edits of a block of turns for each role that can stand last: (role, cost, letters, index of entry).

    `codes` has a character for each turn: its role's initial (s, u, a, or o for any other), upper case if the turn is
    unfinished, or x if it must go.  `entries` are the paths that reach the block: role placed last, cost, and rank
    among them.  With `last` the conversation ends here, so one path is left.
    """
    width = 8 * (2 * len(codes) + 2)

    def extended(node, cost, letters):
        weight, used, entry = node
        used += 8 * len(letters)
        return weight + (cost << width + 8) + (int.from_bytes(letters, "big") << width - used), used, entry

    nodes = {role: ((cost << width + 8) + (rank << width), 0, i) for i, (role, cost, rank) in enumerate(entries)}
    for code in codes:
        own, unfinished = code.lower(), UNFINISHED if code.isupper() else 0
        reached: dict[str, tuple[int, int, int]] = {}
        for before, node in nodes.items():
            options = [(before, DELETE, b"D")]
            if code != "x":
                for role in "ua":
                    missing = role != _NEXT[before]
                    letter, cost = (b"K", KEEP) if own == role else (b"R", REROLE)
                    options.append((role, cost + unfinished + INSERT * missing, b"I" * missing + letter))
                if own == "s" and not before:
                    options.append(("s", KEEP + unfinished, b"K"))
            for role, cost, letters in options:
                path = extended(node, cost, letters)
                if role not in reached or path < reached[role]:
                    reached[role] = path
        nodes = reached
    if last:
        ends = {"": b"", "a": b"", "u": b"I", "s": b"II"}
        nodes = {"": min(extended(node, INSERT * len(ends[role]), ends[role]) for role, node in nodes.items())}
    return tuple((role, weight >> width + 8, (weight % (1 << width)).to_bytes(width // 8, "big").rstrip(b"\0").decode(), i)
                 for role, (weight, _, i) in sorted(nodes.items(), key=lambda x: x[1][0] % (1 << width + 8)))


def edited_lines(turns: list[tuple[str, str]], letters: str, before: str) -> Iterator[str]:
    """`role:text` of every turn that a block has after its edits; `before` is the role placed last before it."""
    given = iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(given)
        if letter == "D":
            continue
        if letter in "IR":
            role = _NAMES[_NEXT[before]]
        before = role[:1]
        yield f"{role}:{text}"


class _Conversation:
    """Counts, and all paths that can still become the cheapest repair, of one conversation read in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[tuple[str, str]] = []
        self.codes: list[str] = []
        self.chars = self.blank = self.repeated = self.truncated = self.illegal = self.distinct = 0
        self.first = self.latest = self.initial = None
        # Role placed last, cost, letters so far as a chain of blocks, and the hash of the repaired lines.
        self.paths = [("", 0, None, None)]

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.turns) >= BLOCK_TURNS or self.chars > BLOCK_CHARS:
            self._decide(last=False)
        if turn is not None and turn != self.latest:
            self.first, self.latest, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        end = text.rstrip(SPACE)[-1:]
        code = self.initial if self.initial and self.initial in "sua" else "o"
        if not end or seen:
            code = "x"
            self.blank, self.repeated = self.blank + (not end), self.repeated + bool(end)
        elif end not in ".!?":
            code = code.upper()
            self.truncated += 1
        self.codes.append(code)
        self.turns.append((role, text))
        self.chars += len(text)

    def _decide(self, last: bool) -> None:
        entries = tuple((role, cost, rank) for rank, (role, cost, _, _) in enumerate(self.paths))
        found = []
        for role, cost, letters, i in cheapest_edits("".join(self.codes), entries, last):
            before, _, chain, digest = self.paths[i]
            lines = "\n".join(edited_lines(self.turns, letters, before))
            if lines:
                digest, lines = (digest.copy(), "\n" + lines) if digest else (hashlib.sha256(), lines)
                digest.update(lines.encode("utf-8", "surrogatepass"))
            found.append((role, cost, (chain, letters), digest))
        self.paths, self.turns, self.codes, self.chars = found, [], [], 0

    def report(self) -> tuple:
        self._decide(last=True)
        _, cost, chain, digest = self.paths[0]
        parts = []
        while chain:
            chain, letters = chain
            parts.append(letters)
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, self.blank, self.repeated, self.truncated, self.illegal, cost, "".join(reversed(parts)),
                (digest or hashlib.sha256()).hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in REPORT.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in REPORT.split(", ")]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    now, done = None, []
    for batch in batches:
        for conv_id, there, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                done += [now.report()] if now else []
                now = _Conversation(conv_id)
            if there:
                now.add(turn, role, text, seen)
        if len(done) >= 1000:
            yield packed(done)
            done = []
    if now:
        yield packed([*done, now.report()])


def repair_conversations(turns: DataFrame, known: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cheapest repair and fingerprint of the repaired text of every conversation.

    Turns are taken by their number, null first, then by role and text.  A null role or text counts as one space, and turns
    without a conversation id form one conversation.  `known` may hold further ids (a column named like `conv`): those without
    any turn are reported with zeros and an empty repair.  Other columns are ignored.

    Returns conv_id; gaps (numbers missing between the first and last turn); blank, duplicate and truncated (turns whose
    first fault is having no text, repeating an earlier turn, or not ending in `.`, `!` or `?`); illegal (neighbours whose roles
    don't follow each other); cost; audit, a letter for each edit in order: Keep, Rerole, Delete or Insert; and
    repaired_sha256 of the repaired `role:text` lines.

    The text is shuffled once.  A conversation is read as a sorted stream, since its hash needs its turns in order,
    and never held whole.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(conv).alias("conv_id"), F.lit(True).alias("there"), F.col(turn).alias("turn"),
                        F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"))
    if known is not None:
        rows = rows.unionByName(known.select(F.col(conv).alias("conv_id"), F.lit(False).alias("there")).distinct(),
                                allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "there", "role", "text").orderBy("turn")
    return (rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_reports, REPORT))


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, position (from 0), edit (K, R or I), role and text.

    `turns` has the columns conv_id, turn, role and text; `report` is what `repair_conversations` found for them.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    given = (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
             .select("conv_id", F.row_number().over(order).alias("_nth"), F.col("role").alias("_role"), "text"))
    so_far = Window.partitionBy("conv_id").orderBy("_at")
    placed = F.col("edit") != "D"
    edits = (report.select("conv_id", F.posexplode(F.split("audit", "")).alias("_at", "edit")).where("edit != ''")
             .withColumn("_nth", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)))
             .withColumn("position", F.count_if(placed).over(so_far) - 1).where(placed))
    edits, given = edits.alias("e"), given.alias("g")
    joined = edits.join(given, F.col("e.conv_id").eqNullSafe(F.col("g.conv_id")) & (F.col("e._nth") == F.col("g._nth")), "left")
    first = Window.partitionBy("e.conv_id").orderBy("position")
    system = F.coalesce(F.first("_role").over(first).startswith("s") & (F.first("edit").over(first) == "K"), F.lit(False))
    pair = (F.col("position") - system.cast("int")) % 2
    return joined.select("e.conv_id", "position", "edit",
                         F.when(F.col("edit") == "K", F.col("_role")).when(pair == 0, "user").otherwise("assistant").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
