"""Streams: a restart loads only new input, a replayed batch changes nothing, and the
streamed result equals the batch result."""

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from reelstack.plans import incremental
from reelstack.sources.landing import LANDING_ROUTES
from reelstack.streaming.ingest import auto_ingest, ingest_history, ingested_rows
from reelstack.storage import TableStore
from reelstack.streaming.cdc import fold_batch, inserted_rows, stream_upsert
from reelstack.tables import BRONZE_SCHEMAS, Tables
from tests.conftest import data_dir

NOW = dt.datetime(2025, 7, 1)


def test_streamed_imdb_merge_equals_refresh(spark, scratch):
    root = str(data_dir() / "sf0.01")
    t = Tables(spark, root)
    landing = Path(scratch) / "basics"
    landing.mkdir()
    whole = t.title_basics
    # Two arrivals: the table split in two files, the second landing after a restart.
    whole.where(F.col("startyear") % 2 == 0).write.parquet(str(landing / "a"))
    store = TableStore(spark, f"{scratch}/wh")

    def fold(target, batch):
        return incremental.cdc_imdb(target, batch, t.title_ratings, NOW)

    stream = inserted_rows(spark, str(landing), BRONZE_SCHEMAS["title_basics"], recursive=True)
    ck = f"{scratch}/ck"
    stream_upsert(stream, store, "imdb", incremental.IMDB_INCREMENTAL_SCHEMA, fold, ck)
    whole.where(~(F.col("startyear") % 2 == 0) | F.col("startyear").isNull()).write.parquet(str(landing / "b"))
    stream = inserted_rows(spark, str(landing), BRONZE_SCHEMAS["title_basics"], recursive=True)
    stream_upsert(stream, store, "imdb", incremental.IMDB_INCREMENTAL_SCHEMA, fold, ck)
    streamed = store.read("imdb")
    batch = incremental.refresh_imdb_movies(spark.createDataFrame([], incremental.IMDB_INCREMENTAL_SCHEMA),
                                            whole, t.title_ratings, NOW)
    assert streamed.count() == batch.count()
    assert streamed.select("tconst").subtract(batch.select("tconst")).count() == 0


def test_replayed_batch_gives_same_table(spark, scratch):
    root = str(data_dir() / "sf0.01")
    t = Tables(spark, root)
    store = TableStore(spark, f"{scratch}/wh")
    name, schema = "ratings_fold", incremental.RATINGS_TABLE_SCHEMA
    batch = t.ratings.limit(500)

    def fold(target, rows):
        return incremental.cdc_ratings(target, t.movies, rows, NOW)

    fold_batch(store, name, schema, fold, batch, "stream", 0)
    first = store.read(name).collect()
    # The same batch delivered again changes nothing; another stream's batch of that number does.
    fold_batch(store, name, schema, fold, batch, "stream", 0)
    again = store.read(name).collect()
    fold_batch(store, name, schema, fold, batch, "other", 0)
    assert store.read(name).agg(F.sum("rating_count")).first()[0] == 2 * sum(r["rating_count"] for r in first)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_auto_ingest_restart_loads_each_file_once(spark, scratch):
    t = Tables(spark, str(data_dir() / "sf0.01"))
    landing = Path(scratch) / "landing"
    landing.mkdir()
    route = [r for r in LANDING_ROUTES if r.table == "movies"]

    def drop_file(df, name):
        tmp = Path(scratch) / f"tmp-{name}"
        df.coalesce(1).write.option("header", "true").option("quote", '"').option("escape", '"').csv(str(tmp))
        part = next(tmp.glob("part-*.csv"))
        shutil.copy(part, landing / name)

    drop_file(t.movies.where("movie_id % 2 = 0"), "a_movies.csv")
    auto_ingest(spark, str(landing), f"{scratch}/out", f"{scratch}/ck", NOW, routes=route)
    drop_file(t.movies.where("movie_id % 2 = 1"), "b_movies.csv")
    auto_ingest(spark, str(landing), f"{scratch}/out", f"{scratch}/ck", NOW, routes=route)
    # A file with a header only.
    (landing / "c_movies.csv").write_text("movie_id,title,genres\n")
    for _ in range(2):
        auto_ingest(spark, str(landing), f"{scratch}/out", f"{scratch}/ck", NOW, routes=route)
    loaded = ingested_rows(spark, f"{scratch}/out", "movies")
    assert loaded.count() == t.movies.where("movie_id is not null").count()
    history = {r["file_name"]: r for r in ingest_history(spark, f"{scratch}/out").collect()}
    assert ingest_history(spark, f"{scratch}/out").count() == len(history) == 3
    assert (history["c_movies.csv"]["status"], history["c_movies.csv"]["row_count"]) == ("SUCCESS", 0)
