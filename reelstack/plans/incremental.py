"""Incremental silver and gold tables: full refreshes and change-driven merges.

Each table has a declared key and a ``last_updated`` stamp.  Refreshes upsert the
whole qualifying source; change-driven merges fold only newly inserted rows.  No
merge deletes: rows that leave the source or stop qualifying stay in the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstack.functions import genre_list_tokens, ts_literal
from reelstack.operators.changes import merge_counts, table_changes
from reelstack.operators.upsert import new, old, one_row_per_key, upsert
from reelstack.plans import silver

IMDB_INCREMENTAL_SCHEMA = (
    "tconst string, title string, originaltitle string, genres string, release_year bigint, runtime bigint, "
    "imdb_rating decimal(3,1), numvotes bigint, last_updated timestamp_ntz")
METADATA_INCREMENTAL_SCHEMA = (
    "movie_id bigint, title string, budget bigint, revenue bigint, popularity double, vote_average double, "
    "vote_count bigint, genres string, production_companies string, runtime bigint, release_date date, "
    "release_year bigint, original_language string, status string, imdb_id string, last_updated timestamp_ntz")
RATINGS_INCREMENTAL_SCHEMA = (
    "movie_id bigint, title string, genres string, avg_rating double, rating_count bigint, unique_users bigint, "
    "last_updated timestamp_ntz")
# The stored ratings table also keeps the exact sum and the number of non-null ratings that its mean comes from, so that new
# ratings can be folded in.
RUNNING_TOTALS = ("rating_sum", "rated")
RATINGS_TABLE_SCHEMA = RATINGS_INCREMENTAL_SCHEMA + ", rating_sum decimal(38,1), rated bigint"
POPULARITY_SCHEMA = (
    "tconst string, title string, genres string, release_year bigint, imdb_rating decimal(3,1), numvotes bigint, "
    "movielens_avg_rating double, movielens_rating_count bigint, tmdb_popularity double, "
    "tmdb_vote_average double, last_updated timestamp_ntz")
FINANCIAL_SCHEMA = (
    "movie_id bigint, title string, budget bigint, revenue bigint, profit bigint, roi double, profit_margin double, "
    "release_year bigint, genres string, production_companies string, last_updated timestamp_ntz")
GENRE_YEAR_SCHEMA = (
    "genre string, release_year bigint, total_movies bigint, avg_roi double, avg_revenue double, "
    "avg_budget double, avg_profit double, total_revenue bigint, last_updated timestamp_ntz")

# Survivor rules for repeated source keys (greatest wins, nulls lowest).
IMDB_SURVIVOR = ("numvotes", "imdb_rating", "title", "originaltitle")
METADATA_SURVIVOR = ("vote_count", "budget", "revenue", "title")


def _cols(names):
    return [F.col(n) for n in names]


def _listing_order():
    """A movie listed twice keeps the listing with the smallest title (nulls last)."""
    return [F.col("title").isNull(), F.col("title"), F.col("genres")]


def _typed(df: DataFrame, schema: str) -> DataFrame:
    """Cast to the columns of a table schema, filling absent ones with nulls."""
    st = StructType.fromDDL(schema)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in st.fields])


# --- IMDb movies ------------------------------------------------------------------------

def imdb_source(basics: DataFrame, title_ratings: DataFrame, min_votes: int = 100) -> DataFrame:
    return _typed(silver.imdb_movies(basics, title_ratings, min_votes), IMDB_INCREMENTAL_SCHEMA).drop("last_updated")


def refresh_imdb_movies(target: DataFrame, basics: DataFrame, title_ratings: DataFrame, now,
                        flags: bool = False) -> DataFrame:
    """Upsert every qualifying IMDb movie; a matched row keeps its originaltitle."""
    source = imdb_source(basics, title_ratings)
    update = ["title", "genres", "release_year", "runtime", "imdb_rating", "numvotes"]
    return upsert(target, source, ["tconst"], update=update, now=now, order_by=_cols(IMDB_SURVIVOR), flags=flags)


def cdc_imdb(target: DataFrame, inserted_basics: DataFrame, title_ratings: DataFrame, now,
             survivor: bool = True, flags: bool = False) -> DataFrame:
    """Fold newly inserted title rows, joined to the current ratings, into the movie table.

    Unlike the full refresh, originaltitle is updated on a match.  With
    ``survivor=False`` a repeated key is an error rather than resolved.
    """
    source = imdb_source(inserted_basics, title_ratings)
    return upsert(target, source, ["tconst"], now=now, order_by=_cols(IMDB_SURVIVOR) if survivor else None, flags=flags)


# --- catalogue metadata -----------------------------------------------------------------

def metadata_source(metadata: DataFrame) -> DataFrame:
    return _typed(silver.clean_movies_metadata(metadata), METADATA_INCREMENTAL_SCHEMA).drop("last_updated")


def refresh_catalog_metadata(target: DataFrame, metadata: DataFrame, now, flags: bool = False) -> DataFrame:
    """Upsert the cleaned catalogue metadata on movie_id, overwriting every column."""
    return upsert(target, metadata_source(metadata), ["movie_id"], now=now, order_by=_cols(METADATA_SURVIVOR),
                  flags=flags)


# --- ratings aggregates -------------------------------------------------------------------

def ratings_source(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie: exact mean of non-null ratings, all joined rows, distinct users."""
    groups = silver.movie_rating_groups(movies, ratings).select(
        "movie_id", "title", "genres",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rated")).alias("avg_rating"),
        F.col("joined_rows").alias("rating_count"),
        "unique_users", "rating_sum", "rated",
    )
    return one_row_per_key(groups, ["movie_id"], _listing_order(), pick="min")


def refresh_ratings_aggregate(target: DataFrame, movies: DataFrame, ratings: DataFrame, now,
                              flags: bool = False) -> DataFrame:
    """Recompute every movie's measures (no minimum count); matched rows keep title and genres."""
    return upsert(target, ratings_source(movies, ratings), ["movie_id"],
                  update=["avg_rating", "rating_count", "unique_users", *RUNNING_TOTALS], now=now, unique=True, flags=flags)


def ratings_batch(movies: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """One batch of new ratings per movie: exact sum, non-null count (>= 1), distinct users."""
    groups = silver.movie_rating_groups(movies, new_ratings).where(F.col("rated") >= 1).select(
        "movie_id", "title", "genres", "rating_sum", "rated", "unique_users")
    return one_row_per_key(groups, ["movie_id"], _listing_order(), pick="min")


def cdc_ratings(target: DataFrame, movies: DataFrame, new_ratings: DataFrame, now, flags: bool = False) -> DataFrame:
    """Fold a batch of new ratings into running per-movie measures.

    The mean is kept exact through ``rating_sum``: new mean = (s1 + s2) / (n1 + n2),
    so it never depends on how arrivals were batched.  Distinct users add across
    batches (an overcount the table keeps by design).  Title and genres are set
    on insert only.  Every arrival counts, whatever its timestamp.
    """
    batch = ratings_batch(movies, new_ratings)
    total_sum = old("rating_sum") + new("rating_sum")
    total_n = old("rated") + new("rated")
    update = {
        "rating_sum": total_sum,
        "rated": total_n,
        "rating_count": old("rating_count") + new("rated"),
        "avg_rating": F.try_divide(total_sum.cast("double"), total_n),
        "unique_users": old("unique_users") + new("unique_users"),
    }
    insert = {
        "rating_count": new("rated"),
        "avg_rating": F.try_divide(new("rating_sum").cast("double"), new("rated")),
    }
    return upsert(target, batch, ["movie_id"], update=update, insert=insert, now=now, unique=True, flags=flags)


# --- gold tables ------------------------------------------------------------------------------

def popularity_source(imdb_table: DataFrame, ml_table: DataFrame, metadata_table: DataFrame, now) -> DataFrame:
    """Each keyed IMDb movie with ratings-site measures (exact title match, most ratings,
    then lowest movie_id) and catalogue popularity (imdb_id match, lowest movie_id).

    Both lookup sides are first reduced to one row per join key, so the left joins
    never fan out.
    """
    ml = (one_row_per_key(ml_table.where(F.col("title").isNotNull()).select(
              "title", F.col("rating_count"), (-F.col("movie_id")).alias("neg_id"), "avg_rating"),
          ["title"], [F.col("rating_count"), F.col("neg_id")])
          .select(F.col("title").alias("_ml_title"), F.col("avg_rating").alias("movielens_avg_rating"),
                  F.col("rating_count").alias("movielens_rating_count")))
    sm = (one_row_per_key(metadata_table.where(F.col("imdb_id").isNotNull()).select(
              "imdb_id", "movie_id", "popularity", "vote_average"),
          ["imdb_id"], [F.col("movie_id")], pick="min")
          .select(F.col("imdb_id").alias("_sm_id"), F.col("popularity").alias("tmdb_popularity"),
                  F.col("vote_average").alias("tmdb_vote_average")))
    im = imdb_table.select("tconst", "title", "genres", "release_year", "imdb_rating", "numvotes")
    joined = (im.join(ml, im["title"] == ml["_ml_title"], "left")
              .join(sm, im["tconst"] == sm["_sm_id"], "left"))
    return _typed(joined.withColumn("last_updated", ts_literal(now)), POPULARITY_SCHEMA)


def merge_movie_popularity(target, imdb_table, ml_table, metadata_table, now, flags: bool = False) -> DataFrame:
    source = popularity_source(imdb_table, ml_table, metadata_table, now).drop("last_updated")
    return upsert(target, source, ["tconst"], now=now, unique=True, flags=flags)


def financial_source(metadata_table: DataFrame) -> DataFrame:
    """Unrounded profit, roi and margin of movies with positive budget and revenue."""
    profit = F.col("revenue") - F.col("budget")
    return metadata_table.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "movie_id", "title", "budget", "revenue", profit.alias("profit"),
        ((profit * 100).cast("double") / F.col("budget")).alias("roi"),
        ((profit * 100).cast("double") / F.col("revenue")).alias("profit_margin"),
        "release_year", "genres", "production_companies",
    )


def merge_financial_performance(target, metadata_table, now, flags: bool = False) -> DataFrame:
    return upsert(target, financial_source(metadata_table), ["movie_id"], now=now, unique=True, flags=flags)


def genre_year_source(financial_table: DataFrame) -> DataFrame:
    """Per (genre token, release year) of the financial table: count, exact means, revenue total."""
    rows = (financial_table.where(F.col("release_year").isNotNull())
            .select(F.explode(genre_list_tokens("genres")).alias("genre"), "release_year", "roi", "revenue",
                    "budget", "profit")
            .where(F.col("genre") != ""))

    def mean_of(c):
        return F.try_divide(F.sum(F.col(c).cast("decimal(38,0)")).cast("double"), F.count(c))

    return rows.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.avg("roi").alias("avg_roi"),
        mean_of("revenue").alias("avg_revenue"),
        mean_of("budget").alias("avg_budget"),
        mean_of("profit").alias("avg_profit"),
        F.sum("revenue").alias("total_revenue"),
    )


def merge_genre_year_financials(target, financial_table, now, flags: bool = False) -> DataFrame:
    return upsert(target, genre_year_source(financial_table), ["genre", "release_year"], now=now, unique=True, flags=flags)


# --- change sets and audits ---------------------------------------------------------------------

def title_ratings_changes(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Net changes between two ratings dumps, tagged INSERT or DELETE, updates marked."""
    return table_changes(old_snapshot.select("tconst", "averagerating", "numvotes"),
                         new_snapshot.select("tconst", "averagerating", "numvotes"), ["tconst"])


IMDB_COMPARED = ["title", "originaltitle", "genres", "release_year", "runtime", "imdb_rating", "numvotes"]


def merge_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows inserted, updated and deleted between two versions of the keyed IMDb movie table."""
    return merge_counts(before, after, ["tconst"], IMDB_COMPARED)


# Reference SQL for the keyed tables built from empty at the default clock.
_NOW_SQL = "TIMESTAMP '2025-07-01 00:00:00'"

REFRESH_IMDB_MOVIES_SQL = f"""
SELECT tconst, title, originaltitle, genres, release_year, runtime, CAST(imdb_rating AS DECIMAL(3,1)) AS imdb_rating,
       numvotes, {_NOW_SQL} AS last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numvotes DESC NULLS LAST, imdb_rating DESC NULLS LAST,
         title DESC NULLS LAST, originaltitle DESC NULLS LAST, genres DESC NULLS LAST,
         release_year DESC NULLS LAST, runtime DESC NULLS LAST) AS rn
  FROM ({silver.IMDB_MOVIES_SQL})) WHERE rn = 1
"""

REFRESH_CATALOG_METADATA_SQL = f"""
SELECT movie_id, title, budget, revenue, popularity, vote_average, vote_count, genres, production_companies,
       runtime, release_date, CAST(release_year AS BIGINT) AS release_year, original_language, status, imdb_id,
       {_NOW_SQL} AS last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY vote_count DESC NULLS LAST, budget DESC NULLS LAST,
         revenue DESC NULLS LAST, title DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST,
         genres DESC NULLS LAST, production_companies DESC NULLS LAST, runtime DESC NULLS LAST,
         release_date DESC NULLS LAST, original_language DESC NULLS LAST, status DESC NULLS LAST,
         imdb_id DESC NULLS LAST) AS rn
  FROM ({silver.CLEAN_MOVIES_METADATA_SQL})) WHERE rn = 1
"""

REFRESH_RATINGS_AGGREGATE_SQL = f"""
SELECT movie_id, title, genres, avg_rating, rating_count, unique_users, {_NOW_SQL} AS last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title ASC NULLS LAST, genres ASC NULLS FIRST) AS rn
  FROM (SELECT m.movie_id, m.title, m.genres,
               CAST(sum(CAST(r.rating AS DECIMAL(38,1))) AS DOUBLE) / nullif(count(r.rating), 0) AS avg_rating,
               count(*) AS rating_count, count(DISTINCT r.user_id) AS unique_users
        FROM movies m JOIN ratings r ON m.movie_id = r.movie_id GROUP BY m.movie_id, m.title, m.genres))
WHERE rn = 1
"""

MERGE_FINANCIAL_PERFORMANCE_SQL = f"""
SELECT movie_id, title, budget, revenue, revenue - budget AS profit,
       CAST((revenue - budget) * 100 AS DOUBLE) / budget AS roi,
       CAST((revenue - budget) * 100 AS DOUBLE) / revenue AS profit_margin,
       release_year, genres, production_companies, last_updated
FROM ({REFRESH_CATALOG_METADATA_SQL}) WHERE budget > 0 AND revenue > 0
"""

MERGE_GENRE_YEAR_FINANCIALS_SQL = f"""
SELECT genre, release_year, count(*) AS total_movies, avg(roi) AS avg_roi,
       CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_revenue,
       CAST(sum(budget) AS DOUBLE) / count(budget) AS avg_budget,
       CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit,
       CAST(sum(revenue) AS BIGINT) AS total_revenue, {_NOW_SQL} AS last_updated
FROM (SELECT trim(unnest(string_split(regexp_replace(regexp_replace(genres, '[\\[\\]{{}}''"]', '', 'g'),
                                                     'id: [0-9]+, name: ', '', 'g'), ','))) AS genre, *
      FROM ({MERGE_FINANCIAL_PERFORMANCE_SQL}) WHERE release_year IS NOT NULL)
WHERE genre <> '' GROUP BY genre, release_year
"""

TITLE_RATINGS_CHANGES_SQL = """
WITH o AS (SELECT tconst, averagerating, numvotes FROM title_ratings),
     n AS (SELECT tconst, averagerating, numvotes FROM title_ratings_next),
     ch AS (SELECT *, 'INSERT' AS action FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
            UNION ALL SELECT *, 'DELETE' FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n))
SELECT tconst, averagerating, numvotes, action,
       count(DISTINCT action) OVER (PARTITION BY tconst) = 2 AS is_update
FROM ch
"""
