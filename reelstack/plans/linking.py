"""Linking the films of all sources to one IMDb movie each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstack.functions import month_day_year_date
from reelstack.plans import incremental, silver


def _plain(title) -> Column:
    """A title as it is compared: lower case, without outer spaces; null if nothing is left."""
    return F.nullif(F.trim(F.lower(title)), F.lit(""))


def link_movie_sources(basics: DataFrame, title_ratings: DataFrame, metadata: DataFrame, movies: DataFrame,
                       netflix: DataFrame) -> DataFrame:
    """(source, source_id, tconst) of every film of the catalogue, the ratings site and the streaming catalogue.

    Catalogue films name their IMDb movie; the others are found by title and year.  Rows that share an id pool their
    matches, and the movie with most votes wins, then the lowest tconst.  For each title and year only that winner is
    joined, so films with a common title don't multiply.
    """
    votes = title_ratings.groupBy("tconst").agg(F.max("numvotes").alias("numvotes"))
    films = (basics.where((F.col("titletype") == "movie") & F.col("tconst").isNotNull())
             .select("tconst", F.col("startyear").cast("long").alias("_year"), _plain("primarytitle").alias("_title"))
             .join(votes, "tconst", "left")
             .withColumn("_film", F.struct(F.col("numvotes").isNull().alias("unrated"), (-F.col("numvotes")).alias("votes"), "tconst")))
    by_id = films.groupBy(F.col("tconst").alias("imdb_id")).agg(F.min("_film").alias("_film"))
    by_title = (films.where("_year is not null and _title is not null").groupBy("_year", "_title")
                .agg(F.min("_film").alias("_film")))

    catalogue = (silver.clean_movies_metadata(metadata)
                 .select(F.lit("catalogue").alias("source"), F.col("movie_id").cast("string").alias("source_id"), "imdb_id")
                 .join(by_id, "imdb_id", "left").drop("imdb_id"))
    dated = r"(?s)\A(.*)\(([0-9]{4})\) *\z"
    site = movies.where("movie_id is not null").select(
        F.lit("ratings_site").alias("source"), F.col("movie_id").cast("string").alias("source_id"),
        F.regexp_extract("title", dated, 2).try_cast("long").alias("_year"), _plain(F.regexp_extract("title", dated, 1)).alias("_title"))
    streamed = netflix.where("type = 'Movie' and show_id is not null").select(
        F.lit("streaming").alias("source"), F.col("show_id").cast("string").alias("source_id"),
        F.trim("release_year").try_cast("long").alias("_year"), _plain("title").alias("_title"))
    titled = site.unionByName(streamed).distinct().join(by_title, ["_year", "_title"], "left").drop("_year", "_title")
    return (catalogue.unionByName(titled).groupBy("source", "source_id")
            .agg(F.min("_film").alias("_film")).select("source", "source_id", F.col("_film.tconst").alias("tconst")))


LINK_MOVIE_SOURCES_SQL = f"""
WITH votes AS (SELECT tconst, max(numvotes) AS numvotes FROM title_ratings GROUP BY tconst),
films AS (SELECT b.tconst, b.startyear AS year, lower(trim(b.primarytitle, ' ')) AS title, v.numvotes
          FROM title_basics b LEFT JOIN votes v ON b.tconst = v.tconst WHERE b.titletype = 'movie' AND b.tconst IS NOT NULL),
named AS (
  SELECT 'catalogue' AS source, CAST(movie_id AS VARCHAR) AS source_id, imdb_id, NULL AS year, NULL AS title
  FROM ({silver.CLEAN_MOVIES_METADATA_SQL})
  UNION ALL
  SELECT 'ratings_site', CAST(movie_id AS VARCHAR), NULL, TRY_CAST(regexp_extract(title, '^(.*)\\(([0-9]{{4}})\\) *$', 2, 's') AS BIGINT),
         lower(trim(regexp_extract(title, '^(.*)\\(([0-9]{{4}})\\) *$', 1, 's'), ' ')) FROM movies WHERE movie_id IS NOT NULL
  UNION ALL
  SELECT 'streaming', show_id, NULL, TRY_CAST(trim(release_year) AS BIGINT), lower(trim(title, ' '))
  FROM netflix_titles WHERE type = 'Movie' AND show_id IS NOT NULL)
SELECT n.source, n.source_id, first(f.tconst ORDER BY f.numvotes DESC NULLS LAST, f.tconst) AS tconst
FROM named n LEFT JOIN films f ON n.imdb_id = f.tconst OR (n.year = f.year AND n.title = f.title AND n.title <> '')
GROUP BY n.source, n.source_id
"""


def unified_movies(links: DataFrame, basics: DataFrame, title_ratings: DataFrame, catalogue: DataFrame, ratings: DataFrame,
                   tags: DataFrame, netflix: DataFrame) -> DataFrame:
    """What all sources know about each linked film, one row per tconst.

    `links` comes from `link_movie_sources`, `catalogue` is the keyed metadata table.  Every source is reduced to one row for
    each of its own ids before it meets the links, so films with many ratings, tags or listings don't multiply.  What no source
    knows is null; the numbers of ratings and tags are 0 then.
    """
    linked = links.where("tconst is not null")
    ids = lambda source: linked.where(F.col("source") == source).select("tconst", "source_id")
    numbered = lambda source: ids(source).select("tconst", F.col("source_id").cast("long").alias("movie_id"))

    named = (basics.where("titletype = 'movie'").groupBy("tconst").agg(F.min(F.struct(
        F.col("primarytitle").isNull().alias("untitled"), "primarytitle", F.col("startyear").isNull().alias("undated"), "startyear"))
        .alias("_named")))
    scored = title_ratings.groupBy("tconst").agg(F.max(F.struct("numvotes", "averagerating")).alias("_scored"))
    money = (numbered("catalogue").join(catalogue, "movie_id").groupBy("tconst")
             .agg(F.min_by(F.struct("budget", "revenue"), "movie_id").alias("_money")))
    rated = ratings.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    tagged = tags.groupBy("movie_id").agg(F.count("tag").alias("tags"))
    opinion = (numbered("ratings_site").join(rated, "movie_id", "left").join(tagged, "movie_id", "left").groupBy("tconst")
               .agg(F.sum("total").alias("_total"), F.sum("n").alias("_n"), F.sum("tags").alias("_tags")))
    shown = (netflix.groupBy(F.col("show_id").alias("source_id")).agg(F.min(month_day_year_date("date_added")).alias("since")))
    streamed = (ids("streaming").join(shown, "source_id").groupBy("tconst")
                .agg(F.min("since").alias("streaming_since"), F.lit(True).alias("_on")))

    films = linked.select("tconst").distinct()
    for known in (named, scored, money, opinion, streamed):
        films = films.join(known, "tconst", "left")
    return films.select(
        "tconst", F.col("_named.primarytitle").alias("title"), F.col("_named.startyear").cast("long").alias("release_year"),
        F.col("_scored.averagerating").alias("imdb_rating"), F.col("_scored.numvotes").alias("numvotes"), "_money.budget", "_money.revenue",
        F.try_divide(F.col("_total").cast("double"), F.col("_n")).alias("user_rating"),
        F.coalesce("_n", F.lit(0)).alias("user_ratings"), F.coalesce("_tags", F.lit(0)).alias("tag_count"),
        F.coalesce("_on", F.lit(False)).alias("on_streaming"), "streaming_since")


UNIFIED_MOVIES_SQL = f"""
WITH links AS (SELECT * FROM ({LINK_MOVIE_SOURCES_SQL}) WHERE tconst IS NOT NULL),
site AS (SELECT tconst, CAST(source_id AS BIGINT) AS movie_id FROM links WHERE source = 'ratings_site')
SELECT l.tconst, b.primarytitle AS title, b.startyear AS release_year, r.averagerating AS imdb_rating, r.numvotes, m.budget, m.revenue,
       u.user_rating, coalesce(u.user_ratings, 0) AS user_ratings, coalesce(g.tag_count, 0) AS tag_count,
       s.tconst IS NOT NULL AS on_streaming, s.streaming_since
FROM (SELECT DISTINCT tconst FROM links) l
LEFT JOIN (SELECT * FROM title_basics WHERE titletype = 'movie' QUALIFY row_number() OVER (
             PARTITION BY tconst ORDER BY primarytitle NULLS LAST, startyear NULLS LAST) = 1) b ON b.tconst = l.tconst
LEFT JOIN (SELECT * FROM title_ratings QUALIFY row_number() OVER (
             PARTITION BY tconst ORDER BY numvotes DESC NULLS LAST, averagerating DESC NULLS LAST) = 1) r ON r.tconst = l.tconst
LEFT JOIN (SELECT k.tconst, c.budget, c.revenue FROM links k JOIN ({incremental.REFRESH_CATALOG_METADATA_SQL}) c
             ON k.source = 'catalogue' AND k.source_id = CAST(c.movie_id AS VARCHAR)
           QUALIFY row_number() OVER (PARTITION BY k.tconst ORDER BY c.movie_id) = 1) m ON m.tconst = l.tconst
LEFT JOIN (SELECT tconst, CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS user_rating, count(rating) AS user_ratings
           FROM site JOIN ratings USING (movie_id) GROUP BY tconst) u ON u.tconst = l.tconst
LEFT JOIN (SELECT tconst, count(tag) AS tag_count FROM site JOIN tags USING (movie_id) GROUP BY tconst) g ON g.tconst = l.tconst
LEFT JOIN (SELECT k.tconst, min(CAST(try_strptime(trim(n.date_added), '%B %-d, %Y') AS DATE)) AS streaming_since
           FROM links k JOIN netflix_titles n ON k.source = 'streaming' AND k.source_id = n.show_id GROUP BY k.tconst) s
       ON s.tconst = l.tconst
"""
