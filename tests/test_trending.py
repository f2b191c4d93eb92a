"""Monthly counts of a stream of ratings."""

import datetime as dt
from decimal import Decimal

from reelstack.plans import trending
from reelstack.storage import TableStore
from reelstack.streaming.cdc import inserted_rows, stream_upsert
from reelstack.tables import BRONZE_SCHEMAS


def at(month, day=5):
    return int(dt.datetime(2024, month, day, tzinfo=dt.timezone.utc).timestamp())


def test_late_ratings_correct_their_month_and_a_stop_counts_nothing_twice(spark, scratch):
    movies = [(1, "A", None), (1, "A again", None), (2, "B", None)]
    spark.createDataFrame(movies, BRONZE_SCHEMAS["movies"]).write.parquet(f"{scratch}/in/movies.parquet")
    store = TableStore(spark, f"{scratch}/wh")

    def deliver(*rows):
        frame = spark.createDataFrame([(u, m, None if r is None else Decimal(r), t) for u, m, r, t in rows],
                                      BRONZE_SCHEMAS["ratings"])
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/in/days")
        name, schema = "movie_ratings_by_month", trending.MONTHLY_SCHEMA
        found = spark.read.parquet(f"{scratch}/in/movies.parquet")
        stream_upsert(inserted_rows(spark, f"{scratch}/in/days", BRONZE_SCHEMAS["ratings"]), store, name, schema,
                      lambda counts, batch: trending.add_ratings(counts, batch, found), f"{scratch}/ck",
                      commit=lambda change, writer, batch: [store.put_rows(name, schema, trending.MONTHLY_KEYS, change, writer=writer,
                                                                           batch=batch) for _ in range(2)])
        return [(r["month"].month, *r[1:]) for r in trending.trending_movies(store.read(name, schema)).orderBy("month", "rank").collect()]

    assert deliver((1, 1, 4, at(3)), (1, 1, 4, at(3)), (2, 2, 3, at(3)), (3, 9, 5, at(3)), (4, 2, None, at(3)), (5, 2, 1, 0)) == [
        (3, 1, 1, 2, 0, 2), (3, 2, 2, 1, 0, 1)]
    assert deliver((6, 2, 3, at(4)), (7, 2, 3, at(4)), (8, 1, 1, at(4)), (9, 1, 1, at(6))) == [
        (3, 1, 1, 2, 0, 2), (3, 2, 2, 1, 0, 1), (4, 1, 2, 2, 1, 1), (6, 1, 1, 1, 0, 1)]
    assert deliver((9, 2, 2, at(3, 31)), (9, 2, 2, at(3, 1)))[:3] == [
        (3, 1, 2, 3, 0, 3), (3, 2, 1, 2, 0, 2), (6, 1, 1, 1, 0, 1)]
