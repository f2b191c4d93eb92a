"""A store carried from one day to the next."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstack import jobs
from reelstack.plans import monitoring
from reelstack.storage import TableStore
from reelstack.streaming.cdc import inserted_rows
from reelstack.tables import BRONZE_SCHEMAS, Tables

T1, T2 = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 2)
CUT = 1577836800


def plain(df):
    return sorted(map(str, df.collect()))


def test_one_run_at_a_time_and_a_killed_run_is_closed(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/wh")
    with pytest.raises(KeyError), jobs.root_run(store, T1):
        with pytest.raises(jobs.RunInProgress), jobs.root_run(store, T1):
            pass
        raise KeyError("stop")
    # A killed run never leaves its block.
    killed = jobs.root_run(store, T1)
    killed.__enter__()
    with pytest.raises(jobs.RunInProgress), jobs.root_run(store, T2):
        pass
    monkeypatch.setattr(jobs, "RUN_LIMIT", dt.timedelta(0))
    with jobs.root_run(store, T2):
        pass
    log = store.read_appended(jobs.RUN_LOG, monitoring.RUN_LOG_SCHEMA)
    runs = log.groupBy("execution_id").agg(F.array_sort(F.collect_list("status")).alias("s")).collect()
    assert sorted(r["s"] for r in runs) == [["FAILED", "RUNNING"], ["FAILED", "RUNNING"], ["RUNNING", "SUCCESS"]]


def test_a_refresh_continues_what_a_stream_began(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    streamed = jobs.cdc_ratings_stream(spark, sf001, T1, store)
    refreshed = jobs.refresh_ratings_aggregate(spark, sf001, T2, store)
    alone = jobs.refresh_ratings_aggregate(spark, sf001, T2, TableStore(spark, f"{scratch}/other"))
    assert streamed.columns == refreshed.columns and plain(refreshed) == plain(alone)
    jobs.fold_ratings(inserted_rows(spark, sf001, BRONZE_SCHEMAS["ratings"], glob="ratings.parquet"), Tables(spark, sf001).movies,
                      store, T2, f"{scratch}/again")
    n = "sum(rated)"
    assert store.read("movielens_ratings_incremental").selectExpr(n).first() == (
        2 * TableStore(spark, f"{scratch}/other").read("movielens_ratings_incremental").selectExpr(n).first()[0],)
