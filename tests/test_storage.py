"""Versioned tables with several writers."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelstack.storage import TableStore, _Log

SCHEMA = "who long, n long"


def test_no_update_is_lost_between_writers(spark, scratch):
    def add(who):
        store = TableStore(spark, f"{scratch}/wh")
        for n in range(3):
            store.update("t", SCHEMA, lambda rows: rows.unionByName(spark.createDataFrame([(who, n)], SCHEMA)))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(4)))
    store = TableStore(spark, f"{scratch}/wh")
    assert sorted(map(tuple, store.read("t").collect())) == [(w, n) for w in range(4) for n in range(3)]


def test_the_second_writer_starts_again_from_the_first_ones_version(spark, scratch):
    store, seen = TableStore(spark, f"{scratch}/wh"), []

    def slow(rows):
        seen.append(rows.count())
        if len(seen) == 1:
            store.commit("t", spark.createDataFrame([(1, 1), (1, 2)], SCHEMA))
        return rows.unionByName(spark.createDataFrame([(2, 1)], SCHEMA))

    assert store.update("t", SCHEMA, slow).count() == 3 and seen == [0, 2]


def test_batches_failures_and_absent_tables(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    with pytest.raises(FileNotFoundError):
        store.read("t")
    one = lambda rows: rows.unionByName(spark.createDataFrame([(0, 0)], SCHEMA))
    for batch in (0, 1, 1, 0):
        store.update("t", SCHEMA, one, "stream", batch)
    store.update("t", SCHEMA, one, "other", 0)
    store.commit("t", one(store.read("t")))
    assert store.read("t").count() == 4 and store.holds_batch("t", "stream", 1) and not store.holds_batch("t", "stream", 2)
    with pytest.raises(ZeroDivisionError):
        store.update("t", SCHEMA, lambda rows: 1 / 0)
    assert store.update("t", SCHEMA, lambda rows: None).count() == 4


def test_entries_are_never_overwritten_by_renaming_either(spark, scratch, monkeypatch):
    log = _Log(spark, f"{scratch}/log")

    class Elsewhere:
        """The same file system, but not known as a local disk."""
        def __init__(self, fs): self.fs = fs
        def getScheme(self): return "elsewhere"
        def __getattr__(self, name): return getattr(self.fs, name)

    log._fs = Elsewhere(log._fs)
    assert log.add(1, {"a": 1}) and not log.add(1, {"a": 2}) and log.add(2, {"a": "é"})
    assert log.latest() == (2, {"a": "é"})
