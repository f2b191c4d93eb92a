"""Dead-letter sweeps are repeatable: a second sweep adds nothing; retries rewrite the queue."""

import datetime as dt

from reelstack import jobs
from reelstack.storage import TableStore

NOW = dt.datetime(2025, 7, 1)


def test_second_sweep_adds_nothing(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    first = {r.queue: r.rows_added for r in jobs.process_dead_letters(spark, sf001, NOW, store).collect()}
    second = {r.queue: r.rows_added for r in jobs.process_dead_letters(spark, sf001, NOW + dt.timedelta(hours=1),
                                                                       store).collect()}
    assert first["TRANSFORMATION"] > 0 and first["DATA_QUALITY"] > 0
    assert second == {"TRANSFORMATION": 0, "DATA_QUALITY": 0}
    assert jobs.read_queue(store, "TRANSFORMATION").count() == first["TRANSFORMATION"]


def test_failed_merge_queues_once_and_retries_rewrite(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    failures = jobs.safe_merge_imdb(spark, sf001, NOW, store).collect()
    assert len(failures) == 1 and failures[0].error_code == "DUPLICATE_KEY"
    assert not store.exists("imdb_movies_incremental")
    counts = [jobs.reprocess_cdc_queue(store, NOW).first().retry_count for _ in range(4)]
    assert counts == [1, 2, 3, 3]
    assert jobs.read_queue(store, "CDC").first().reprocessed is True
