"""Movies whose number of ratings rises from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstack.functions import epoch_date

MONTHLY_SCHEMA = "month date, movie_id bigint, ratings bigint"
MONTHLY_KEYS = ("month", "movie_id")


def add_ratings(counts: DataFrame, new_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The rows of `counts` (`MONTHLY_SCHEMA`) that `new_ratings` change, with the new ratings added.

    Ratings without a value or a time, and those of unlisted movies, don't count.
    """
    arrived = (new_ratings.where("rating is not null and rating_timestamp > 0")
               .groupBy(F.trunc(epoch_date("rating_timestamp"), "MM").alias("month"), "movie_id").agg(F.count("*").alias("_new"))
               .join(movies, "movie_id", "left_semi"))
    return arrived.join(counts, list(MONTHLY_KEYS), "left").select(
        *MONTHLY_KEYS, (F.col("_new") + F.coalesce("ratings", F.lit(0))).alias("ratings"))


def trending_movies(counts: DataFrame, top: int = 10) -> DataFrame:
    """Each month's `top` movies by the rise in ratings over the calendar month before; equal ones by ratings, then lowest id.

    Only rises above zero count, so a month may have fewer movies or none.
    """
    months = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    risen = (counts.withColumn("previous_ratings", F.when(follows, F.lag("ratings").over(months)).otherwise(F.lit(0)))
             .withColumn("rise", F.col("ratings") - F.col("previous_ratings")).where("rise > 0"))
    best = Window.partitionBy("month").orderBy(F.desc("rise"), F.desc("ratings"), "movie_id")
    return (risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("month", "rank", "movie_id", "ratings", "previous_ratings", "rise"))


TRENDING_MOVIES_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', to_timestamp(rating_timestamp) AT TIME ZONE 'UTC') AS DATE) AS month, movie_id, count(*) AS ratings
  FROM ratings WHERE rating IS NOT NULL AND rating_timestamp > 0 AND movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL),
risen AS (
  SELECT c.month, c.movie_id, c.ratings, coalesce(p.ratings, 0) AS previous_ratings, c.ratings - coalesce(p.ratings, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.movie_id = c.movie_id AND p.month + INTERVAL 1 MONTH = c.month)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY rise DESC, ratings DESC, movie_id) AS rank, movie_id, ratings,
       previous_ratings, rise
FROM risen WHERE rise > 0 QUALIFY rank <= 10
"""
