"""Star schema: dimensions with dense surrogate keys, facts and a bridge.

Dimensions are rebuilt whole on each run; keys are assigned with the
distributed numbering in `reelstack.operators.keys`, never by a single-task
global window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.functions import genre_names, ratio_rounded, split_tokens
from reelstack.operators.keys import dense_sequence
from reelstack.plans import silver
from reelstack.plans import sqltext as q


def dim_movies(clean: DataFrame, imdb: DataFrame) -> DataFrame:
    """Cleaned catalogue rows left-joined to IMDb movies on imdb_id, keyed in movie_id order.

    Rows without an imdb_id cannot match; they skip the join, so they do not all
    land in the one partition a null key hashes to.
    """
    matchable = clean.where(F.col("imdb_id").isNotNull())
    keyless = clean.where(F.col("imdb_id").isNull()).select(
        "*", F.lit(None).cast("string").alias("tconst"), F.lit(None).cast("decimal(38,1)").alias("imdb_rating"),
        F.lit(None).cast("bigint").alias("numvotes"))
    joined = matchable.join(
        imdb.select(F.col("tconst"), "imdb_rating", "numvotes"),
        matchable["imdb_id"] == F.col("tconst"), "left",
    ).unionByName(keyless).select(
        "movie_id", "title", "original_language", "status", "runtime", "release_date", "release_year",
        "budget", "revenue", "imdb_id", "tconst", "imdb_rating", "numvotes",
        F.col("popularity").alias("tmdb_popularity"),
        F.col("vote_average").alias("tmdb_vote_average"),
        F.col("vote_count").alias("tmdb_vote_count"),
        "production_companies",
        F.col("genres").alias("genres_json"),
    )
    keyed = dense_sequence(joined, [F.col("movie_id").asc_nulls_last()], "movie_sk")
    return keyed.select("movie_sk", *joined.columns)


def dim_genres(clean: DataFrame, imdb: DataFrame) -> DataFrame:
    """Distinct genre names from catalogue arrays and IMDb comma lists, keyed in code-point order."""
    catalogue = clean.select(F.explode(genre_names("genres")).alias("genre"))
    imdb_names = imdb.select(F.explode(split_tokens("genres", ",")).alias("genre"))
    names = (catalogue.unionByName(imdb_names)
             .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
             .distinct())
    return dense_sequence(names, [F.col("genre")], "genre_sk").select("genre_sk", "genre")


DIM_GENRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY genre COLLATE "C") AS BIGINT) AS genre_sk, genre FROM (
  SELECT DISTINCT genre FROM (
    SELECT unnest({q.genre_names('genres')}) AS genre FROM ({silver.CLEAN_MOVIES_METADATA_SQL})
    UNION ALL
    SELECT trim(unnest(string_split(genres, ','))) FROM ({silver.IMDB_MOVIES_SQL}))
  WHERE genre IS NOT NULL AND genre <> '')
"""


def dim_actors(cast_crew: DataFrame) -> DataFrame:
    """Distinct (nconst, primaryname, category) of actor and actress credits, keyed by name."""
    people = (cast_crew.where(F.col("category").isin("actor", "actress"))
              .select("nconst", "primaryname", "category").distinct())
    order = [F.col("primaryname").asc_nulls_last(), F.col("nconst").asc_nulls_last(),
             F.col("category").asc_nulls_last()]
    return dense_sequence(people, order, "actor_sk").select("actor_sk", "nconst", "primaryname", "category")


DIM_ACTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY primaryname COLLATE "C" NULLS LAST, nconst COLLATE "C" NULLS LAST,
       category COLLATE "C" NULLS LAST) AS BIGINT) AS actor_sk, nconst, primaryname, category
FROM (SELECT DISTINCT nconst, primaryname, category FROM ({silver.IMDB_CAST_CREW_SQL})
      WHERE category IN ('actor', 'actress'))
"""


def dim_directors(cast_crew: DataFrame) -> DataFrame:
    """Distinct (nconst, primaryname) of director credits, keyed by name."""
    people = cast_crew.where(F.col("category") == "director").select("nconst", "primaryname").distinct()
    order = [F.col("primaryname").asc_nulls_last(), F.col("nconst").asc_nulls_last()]
    return dense_sequence(people, order, "director_sk").select("director_sk", "nconst", "primaryname")


DIM_DIRECTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY primaryname COLLATE "C" NULLS LAST, nconst COLLATE "C" NULLS LAST)
       AS BIGINT) AS director_sk, nconst, primaryname
FROM (SELECT DISTINCT nconst, primaryname FROM ({silver.IMDB_CAST_CREW_SQL}) WHERE category = 'director')
"""


def dim_date(spark: SparkSession, start: _dt.date = _dt.date(1950, 1, 1), days: int = 29220) -> DataFrame:
    """Calendar dimension: one row per day from `start` (29,220 days end on 2029-12-31).

    day_of_week counts from Sunday = 0; week_of_year is the ISO week.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.monthname("full_date").alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        F.dayname("full_date").alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
    )


def dim_countries(catalog: DataFrame) -> DataFrame:
    """Distinct trimmed non-empty countries of the streaming catalogue, keyed in code-point order."""
    names = (catalog.where(F.col("country").isNotNull())
             .select(F.explode(split_tokens("country", ",")).alias("country"))
             .where(F.col("country") != "").distinct())
    return dense_sequence(names, [F.col("country")], "country_sk").select("country_sk", "country")


DIM_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY country COLLATE "C") AS BIGINT) AS country_sk, country FROM (
  SELECT DISTINCT trim(unnest(string_split(country, ','))) AS country FROM ({silver.NETFLIX_CATALOG_SQL})
  WHERE country IS NOT NULL) WHERE country <> ''
"""


def fact_ratings(user_ratings: DataFrame) -> DataFrame:
    """Rating facts: one row per dated, matched rating."""
    return user_ratings.select("user_id", "movie_id", "rating", "rating_date", "rating_year", "rating_month",
                               "title", "genres")


def fact_movie_financials(movies_dim: DataFrame) -> DataFrame:
    """Financial facts per movie dimension row with positive budget and revenue."""
    profit = F.col("revenue") - F.col("budget")
    return movies_dim.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "movie_sk", "movie_id", "title", "budget", "revenue",
        profit.alias("profit"),
        ratio_rounded(profit.cast("decimal(38,0)") * 100, F.col("budget"), 2).alias("roi"),
        ratio_rounded(profit.cast("decimal(38,0)") * 100, F.col("revenue"), 2).alias("profit_margin"),
        "release_year", "imdb_rating", "numvotes", "tmdb_popularity",
    )


def fact_netflix_catalog(catalog: DataFrame) -> DataFrame:
    """Streaming catalogue facts: every cleaned column."""
    return catalog.select("show_id", "type", "title", "director", "cast_members", "country", "date_added",
                          "added_year", "release_year", "maturity_rating", "duration", "genre", "description")


def fact_cast_performance(cast_crew: DataFrame) -> DataFrame:
    """Credit facts: cast and crew rows without job and characters."""
    return cast_crew.select("tconst", "nconst", "category", "primaryname", "title", "release_year",
                            "imdb_rating", "numvotes")


def bridge_movie_genre(movies_dim: DataFrame, genres_dim: DataFrame) -> DataFrame:
    """One row per movie dimension row and named genre of its array, with both keys."""
    named = (movies_dim.where(F.col("genres_json").isNotNull())
             .select("movie_sk", "movie_id", "title", F.explode(genre_names("genres_json")).alias("genre")))
    return named.join(genres_dim, "genre").select("movie_sk", "movie_id", "title", "genre_sk", "genre")


# Reference SQL for the dimension's rows without its key (the order among equal movie_ids is open).
DIM_MOVIES_ROWS_SQL = f"""
SELECT c.movie_id, c.title, c.original_language, c.status, c.runtime, c.release_date, c.release_year, c.budget,
       c.revenue, c.imdb_id, i.tconst, i.imdb_rating, i.numvotes, c.popularity AS tmdb_popularity,
       c.vote_average AS tmdb_vote_average, c.vote_count AS tmdb_vote_count, c.production_companies,
       c.genres AS genres_json
FROM ({silver.CLEAN_MOVIES_METADATA_SQL}) c LEFT JOIN ({silver.IMDB_MOVIES_SQL}) i ON c.imdb_id = i.tconst
"""
