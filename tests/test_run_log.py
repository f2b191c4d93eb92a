"""The run log after open runs are closed."""

from reelstack import jobs
from reelstack.storage import TableStore


def test_closing_runs_stores_the_log_with_all_columns(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    given = spark.read.parquet(f"{sf001}/run_log.parquet")
    closed = jobs.close_runs(spark, sf001, store=store)
    stored = store.read("run_log")
    assert stored.columns == given.columns
    assert stored.count() == given.count()
    assert stored.select(closed.columns).exceptAll(closed).isEmpty()
