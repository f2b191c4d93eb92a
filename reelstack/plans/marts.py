"""Gold marts: analytic aggregates over the silver views.

Rounded means are computed from exact sums (see `reelstack.functions.numbers`).
Aggregations use Spark's partial (map-side) aggregation; distinct counts are
planned by Spark as a two-level aggregation keyed by (group, value), which
spreads a hot group across tasks.  Where nearly every rating brings a new pair,
users are dealt into tasks of bounded size first (see `_per_group_of_users`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstack.functions import epoch_date, genre_names, ratio_rounded, rounded_mean, split_tokens, whole_number
from reelstack.operators.keys import descending_rank
from reelstack.plans import silver
from reelstack.plans import sqltext as q

# Decimals kept when a double measure (vote_average) is summed exactly.
DOUBLE_UNITS = 6
#: Ratings whose users one task counts, about.
RATINGS_AT_ONCE = 500_000


# --- IMDb movies ---------------------------------------------------------------

def top_movies_by_votes(imdb: DataFrame, n: int = 100) -> DataFrame:
    """The `n` qualifying IMDb movies with most votes (ties by the other columns)."""
    return imdb.select("title", "numvotes", "imdb_rating", "release_year", "genres").orderBy(
        F.col("numvotes").desc_nulls_last(), F.col("title").asc_nulls_last(),
        F.col("imdb_rating").asc_nulls_last(), F.col("release_year").asc_nulls_last(),
        F.col("genres").asc_nulls_last(),
    ).limit(n)


TOP_MOVIES_BY_VOTES_SQL = f"""
SELECT title, numvotes, imdb_rating, release_year, genres FROM ({silver.IMDB_MOVIES_SQL})
ORDER BY numvotes DESC NULLS LAST, title ASC NULLS LAST, imdb_rating ASC NULLS LAST,
         release_year ASC NULLS LAST, genres ASC NULLS LAST
LIMIT 100
"""


def top_movies_by_rating(imdb: DataFrame, n: int = 100) -> DataFrame:
    """The `n` qualifying IMDb movies with the highest rating; a null rating ranks first."""
    return imdb.select("title", "imdb_rating", "numvotes", "release_year", "genres").orderBy(
        F.col("imdb_rating").desc_nulls_first(), F.col("numvotes").desc_nulls_last(),
        F.col("title").asc_nulls_last(), F.col("release_year").asc_nulls_last(),
        F.col("genres").asc_nulls_last(),
    ).limit(n)


TOP_MOVIES_BY_RATING_SQL = f"""
SELECT title, imdb_rating, numvotes, release_year, genres FROM ({silver.IMDB_MOVIES_SQL})
ORDER BY imdb_rating DESC NULLS FIRST, numvotes DESC NULLS LAST, title ASC NULLS LAST,
         release_year ASC NULLS LAST, genres ASC NULLS LAST
LIMIT 100
"""


def most_popular_by_year(imdb: DataFrame) -> DataFrame:
    """Per release year, the most-voted movie (ties: smallest title, then highest rating).

    Planned as a per-year top-1 (WindowGroupLimit), so each task keeps one row per year.
    """
    w = Window.partitionBy("release_year").orderBy(
        F.col("numvotes").desc_nulls_last(), F.col("title").asc_nulls_last(),
        F.col("imdb_rating").desc_nulls_last())
    return (
        imdb.select("title", "release_year", "numvotes", "imdb_rating", F.row_number().over(w).alias("rn"))
        .where(F.col("rn") == 1)
    )


MOST_POPULAR_BY_YEAR_SQL = f"""
SELECT title, release_year, numvotes, imdb_rating, CAST(rn AS INTEGER) AS rn FROM (
  SELECT title, release_year, numvotes, imdb_rating,
         row_number() OVER (PARTITION BY release_year ORDER BY numvotes DESC NULLS LAST,
                            title ASC NULLS LAST, imdb_rating DESC NULLS LAST) AS rn
  FROM ({silver.IMDB_MOVIES_SQL})) WHERE rn = 1
"""


def imdb_movies_by_genre(imdb: DataFrame) -> DataFrame:
    """Projection of the IMDb movies for genre browsing."""
    return imdb.select("title", "imdb_rating", "numvotes", "release_year", "genres")


# --- Catalogue genres and finances ------------------------------------------------

def catalogue_genre_rows(clean: DataFrame) -> DataFrame:
    """One row per (clean metadata row, named object of its genre array)."""
    return (
        clean.select(F.explode(genre_names("genres")).alias("genre"), "*")
        .where(F.col("genre").isNotNull())
    )


def genre_performance(clean: DataFrame) -> DataFrame:
    """Per catalogue genre: counts, exact rounded means, total votes and popularity rank.

    avg_profit is the difference of the two exact means, rounded once.  The rank is
    1 + the number of genres with more votes, computed without a global window.
    """
    rows = catalogue_genre_rows(clean)
    rev = F.col("revenue").cast("decimal(38,0)")
    bud = F.col("budget").cast("decimal(38,0)")
    per_genre = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("total_movies"),
        rounded_mean("vote_average", 2, DOUBLE_UNITS).alias("avg_rating"),
        rounded_mean("revenue", 0).alias("avg_revenue"),
        rounded_mean("budget", 0).alias("avg_budget"),
        ratio_rounded(F.sum(rev) * F.count(bud) - F.sum(bud) * F.count(rev),
                      F.count(rev) * F.count(bud), 0).alias("avg_profit"),
        rounded_mean("runtime", 1).alias("avg_runtime"),
        F.sum("vote_count").alias("total_votes"),
    )
    ranked = descending_rank(per_genre, "total_votes", "genre_popularity_rank")
    return ranked.select(*per_genre.columns, "genre_popularity_rank")


CATALOGUE_GENRE_ROWS_SQL = f"""
SELECT g.genre, c.* FROM ({silver.CLEAN_MOVIES_METADATA_SQL}) c,
     LATERAL (SELECT unnest({q.genre_names('c.genres')}) AS genre) g
WHERE g.genre IS NOT NULL
"""

GENRE_PERFORMANCE_SQL = f"""
SELECT genre, count(*) AS total_movies,
       {q.mean('vote_average', 2, DOUBLE_UNITS)} AS avg_rating,
       {q.mean('revenue', 0)} AS avg_revenue,
       {q.mean('budget', 0)} AS avg_budget,
       {q.ratio('sum(revenue::HUGEINT) * count(budget) - sum(budget::HUGEINT) * count(revenue)',
                'count(revenue) * count(budget)', 0)} AS avg_profit,
       {q.mean('runtime', 1)} AS avg_runtime,
       CAST(sum(vote_count) AS BIGINT) AS total_votes,
       CAST(rank() OVER (ORDER BY sum(vote_count) DESC NULLS LAST) AS INTEGER) AS genre_popularity_rank
FROM ({CATALOGUE_GENRE_ROWS_SQL}) GROUP BY genre
"""


def genre_by_year(clean: DataFrame) -> DataFrame:
    """Per (catalogue genre, release year): movie count, rounded mean rating and revenue."""
    return (
        catalogue_genre_rows(clean).where(F.col("release_year").isNotNull())
        .groupBy("genre", "release_year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            rounded_mean("vote_average", 2, DOUBLE_UNITS).alias("avg_rating"),
            rounded_mean("revenue", 0).alias("avg_revenue"),
        )
    )


GENRE_BY_YEAR_SQL = f"""
SELECT genre, release_year, count(*) AS movie_count,
       {q.mean('vote_average', 2, DOUBLE_UNITS)} AS avg_rating, {q.mean('revenue', 0)} AS avg_revenue
FROM ({CATALOGUE_GENRE_ROWS_SQL}) WHERE release_year IS NOT NULL GROUP BY genre, release_year
"""


def movie_financials(clean: DataFrame) -> DataFrame:
    """Movies with positive budget and revenue: profit and three exact-rounded ratios."""
    profit = F.col("revenue") - F.col("budget")
    return clean.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "movie_id", "title", "budget", "revenue",
        profit.alias("profit"),
        ratio_rounded(profit.cast("decimal(38,0)") * 100, F.col("budget"), 2).alias("roi"),
        ratio_rounded(F.col("revenue").cast("decimal(38,0)"), F.col("budget"), 2).alias("revenue_to_budget_ratio"),
        ratio_rounded(profit.cast("decimal(38,0)") * 100, F.col("revenue"), 2).alias("profit_margin"),
        "release_year", "genres", "production_companies",
    )


MOVIE_FINANCIALS_SQL = f"""
SELECT movie_id, title, budget, revenue, revenue - budget AS profit,
       {q.ratio('(revenue - budget) * 100', 'budget', 2)} AS roi,
       {q.ratio('revenue', 'budget', 2)} AS revenue_to_budget_ratio,
       {q.ratio('(revenue - budget) * 100', 'revenue', 2)} AS profit_margin,
       release_year, genres, production_companies
FROM ({silver.CLEAN_MOVIES_METADATA_SQL}) WHERE budget > 0 AND revenue > 0
"""


# --- Streaming catalogue ------------------------------------------------------------

def netflix_content_summary(catalog: DataFrame) -> DataFrame:
    """One row: all titles, movies and TV shows (the two counts null on an empty catalogue)."""
    return catalog.agg(
        F.count(F.lit(1)).alias("total_titles"),
        F.sum(F.when(F.col("type") == "Movie", 1).otherwise(0)).cast("bigint").alias("movies_count"),
        F.sum(F.when(F.col("type") == "TV Show", 1).otherwise(0)).cast("bigint").alias("tv_shows_count"),
    )


NETFLIX_CONTENT_SUMMARY_SQL = f"""
SELECT count(*) AS total_titles,
       CAST(sum(CASE WHEN type = 'Movie' THEN 1 ELSE 0 END) AS BIGINT) AS movies_count,
       CAST(sum(CASE WHEN type = 'TV Show' THEN 1 ELSE 0 END) AS BIGINT) AS tv_shows_count
FROM ({silver.NETFLIX_CATALOG_SQL})
"""


def netflix_added_by_year(catalog: DataFrame) -> DataFrame:
    """Titles added per year, split into movies and TV shows."""
    return catalog.where(F.col("added_year").isNotNull()).groupBy("added_year").agg(
        F.count(F.lit(1)).alias("titles_added"),
        F.count_if(F.col("type") == "Movie").alias("movies_added"),
        F.count_if(F.col("type") == "TV Show").alias("tv_shows_added"),
    )


NETFLIX_ADDED_BY_YEAR_SQL = f"""
SELECT added_year, count(*) AS titles_added, count_if(type = 'Movie') AS movies_added,
       count_if(type = 'TV Show') AS tv_shows_added
FROM ({silver.NETFLIX_CATALOG_SQL}) WHERE added_year IS NOT NULL GROUP BY added_year
"""


def _token_counts(catalog: DataFrame, column: str, out: str) -> DataFrame:
    return (
        catalog.where(F.col(column).isNotNull())
        .select(F.explode(split_tokens(column, ",")).alias(out))
        .groupBy(out).agg(F.count(F.lit(1)).alias("title_count"))
    )


def netflix_by_country(catalog: DataFrame) -> DataFrame:
    """Title count per trimmed country token; the empty token of a trailing comma is a group."""
    return _token_counts(catalog, "country", "country")


def netflix_by_genre(catalog: DataFrame) -> DataFrame:
    """Title count per trimmed listed-category token."""
    return _token_counts(catalog, "genre", "genre")


NETFLIX_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS title_count FROM (
  SELECT trim(unnest(string_split(country, ','))) AS country FROM ({silver.NETFLIX_CATALOG_SQL})
  WHERE country IS NOT NULL) GROUP BY country
"""

NETFLIX_BY_GENRE_SQL = f"""
SELECT genre, count(*) AS title_count FROM (
  SELECT trim(unnest(string_split(genre, ','))) AS genre FROM ({silver.NETFLIX_CATALOG_SQL})
  WHERE genre IS NOT NULL) GROUP BY genre
"""


def netflix_maturity_ratings(catalog: DataFrame) -> DataFrame:
    """Title count per maturity rating value (misplaced values are groups too)."""
    return (
        catalog.where(F.col("maturity_rating").isNotNull())
        .groupBy(F.col("maturity_rating").alias("rating"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


NETFLIX_MATURITY_RATINGS_SQL = f"""
SELECT maturity_rating AS rating, count(*) AS count FROM ({silver.NETFLIX_CATALOG_SQL})
WHERE maturity_rating IS NOT NULL GROUP BY maturity_rating
"""


# --- Ratings-site users and tags -----------------------------------------------------

def user_rating_distribution(user_ratings: DataFrame) -> DataFrame:
    """Number of dated, matched ratings per rating value (null is a group)."""
    return user_ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))


def rating_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The same counts as `user_rating_distribution`, computed without carrying every
    rating through the skewed join: ratings with a positive timestamp are counted per
    (movie_id, rating) map-side, and each count is multiplied by how many times the
    movie is listed (the join's fan-out)."""
    per_value = (ratings.where((F.col("rating_timestamp") > 0) & F.col("movie_id").isNotNull())
                 .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n")))
    copies = movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_k"))
    return (per_value.join(copies, "movie_id")
            .groupBy("rating").agg(F.sum(F.col("_n") * F.col("_k")).alias("rating_count")))


USER_RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS rating_count FROM ({silver.MOVIELENS_USER_RATINGS_SQL}) GROUP BY rating
"""


def user_activity(user_ratings: DataFrame) -> DataFrame:
    """Per user: ratings given, rounded mean rating, first and last rating dates."""
    return user_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        rounded_mean("rating", 2, 1).alias("avg_rating"),
        F.min("rating_date").alias("first_rating"),
        F.max("rating_date").alias("last_rating"),
    )


USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS rating_count, {q.mean('rating', 2, 1)} AS avg_rating,
       min(rating_date) AS first_rating, max(rating_date) AS last_rating
FROM ({silver.MOVIELENS_USER_RATINGS_SQL}) GROUP BY user_id
"""


def _per_group_of_users(user_ratings: DataFrame, group: Column, name: str, ratings: str, users: str, n_ratings: int) -> DataFrame:
    """Per value of `group`: ratings, distinct users and rounded mean rating.

    All ratings of a user are brought to one task, and the number of tasks grows with `n_ratings`, about how many there are.
    So the pairs of group and user that a task must remember stay few, however large the table.
    """
    exact = F.col("rating").cast("decimal(38,1)")
    per_user = (user_ratings.repartition(1 + n_ratings // RATINGS_AT_ONCE, "user_id").select(group.alias(name), "user_id", "rating")
                .groupBy(name, "user_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(exact).alias("_sum"), F.count(exact).alias("_rated")))
    return per_user.groupBy(name).agg(F.sum("_n").alias(ratings), F.count("user_id").alias(users),
                                      ratio_rounded(F.sum("_sum"), F.sum("_rated"), 2).alias("avg_rating"))


def ratings_by_year(user_ratings: DataFrame, n_ratings: int) -> DataFrame:
    """Per calendar year: ratings, distinct active users and rounded mean rating."""
    dated = user_ratings.where(F.col("rating_year").isNotNull()).select("rating_year", "user_id", "rating")
    return _per_group_of_users(dated, F.col("rating_year"), "year", "total_ratings", "active_users", n_ratings)


RATINGS_BY_YEAR_SQL = f"""
SELECT rating_year AS year, count(*) AS total_ratings, count(DISTINCT user_id) AS active_users,
       {q.mean('rating', 2, 1)} AS avg_rating
FROM ({silver.MOVIELENS_USER_RATINGS_SQL}) WHERE rating_year IS NOT NULL GROUP BY rating_year
"""


def user_retention(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """How many of the users who began rating in a year still rated in each later year.

    Counts dated ratings of listed movies.  Each user is reduced to their years first, so no cohort is ever gathered.
    """
    listed = ratings.where(F.col("rating_timestamp") > 0).join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    years = listed.groupBy("user_id").agg(F.collect_set(F.year(epoch_date("rating_timestamp"))).alias("years"))
    begun = F.array_min("years")
    active = (years.select(begun.alias("cohort_year"), F.explode("years").alias("_year"))
              .groupBy("cohort_year", (F.col("_year") - F.col("cohort_year")).alias("years_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    whole = F.max(F.when(F.col("years_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_year"))
    return active.select("cohort_year", "years_since", whole.alias("cohort_users"), "active_users",
                         (100 * F.col("active_users") / whole).alias("retention_pct"))


USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(year(to_timestamp(rating_timestamp)) AS INTEGER) AS y FROM ratings
                WHERE rating_timestamp > 0 AND movie_id IN (SELECT movie_id FROM movies)),
cohorts AS (SELECT user_id, min(y) AS cohort_year FROM active GROUP BY user_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_users FROM cohorts GROUP BY cohort_year)
SELECT c.cohort_year, a.y - c.cohort_year AS years_since, s.cohort_users, count(*) AS active_users,
       100.0 * count(*) / s.cohort_users AS retention_pct
FROM active a JOIN cohorts c ON a.user_id = c.user_id JOIN sizes s ON s.cohort_year = c.cohort_year
GROUP BY c.cohort_year, a.y - c.cohort_year, s.cohort_users
"""


def movies_by_tag(tagged: DataFrame) -> DataFrame:
    """Per (tag, title) exactly as written: applications and distinct users."""
    return tagged.groupBy("tag", "title").agg(
        F.count(F.lit(1)).alias("tag_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


MOVIES_BY_TAG_SQL = f"""
SELECT tag, title, count(*) AS tag_count, count(DISTINCT user_id) AS unique_users
FROM ({silver.MOVIELENS_TAGS_SQL}) GROUP BY tag, title
"""


def engagement_by_genre(user_ratings: DataFrame, n_ratings: int) -> DataFrame:
    """Per pipe-separated ratings-site genre: ratings, distinct users, rounded mean."""
    listed = user_ratings.where(F.col("genres").isNotNull()).select("genres", "user_id", "rating")
    return _per_group_of_users(listed, F.explode(split_tokens("genres", "|")), "genre", "rating_count", "unique_users", n_ratings)


ENGAGEMENT_BY_GENRE_SQL = f"""
SELECT genre, count(*) AS rating_count, count(DISTINCT user_id) AS unique_users,
       {q.mean('rating', 2, 1)} AS avg_rating
FROM (SELECT trim(unnest(string_split(genres, '|'))) AS genre, user_id, rating
      FROM ({silver.MOVIELENS_USER_RATINGS_SQL}) WHERE genres IS NOT NULL)
GROUP BY genre
"""


def movielens_genre_list(movie_ratings: DataFrame) -> DataFrame:
    """Distinct trimmed genres of the well-rated ratings-site movies."""
    return (
        movie_ratings.where(F.col("genres").isNotNull())
        .select(F.explode(split_tokens("genres", "|")).alias("genre"))
        .distinct()
    )


MOVIELENS_GENRE_LIST_SQL = f"""
SELECT DISTINCT trim(unnest(string_split(genres, '|'))) AS genre
FROM ({silver.MOVIELENS_MOVIE_RATINGS_SQL}) WHERE genres IS NOT NULL
"""


def movielens_top_rated(movie_ratings: DataFrame) -> DataFrame:
    """Ratings-site movies with the mean rounded exactly to 2 decimals (no sort or limit).

    Expects `movie_ratings` from ``movielens_movie_ratings(..., keep_sums=True)``.
    """
    return movie_ratings.select(
        "movie_id", "title",
        ratio_rounded(F.col("rating_sum"), F.col("rating_count"), 2).alias("avg_rating"),
        "rating_count", "genres",
    )


# --- People ---------------------------------------------------------------------------

def _people(cast_crew: DataFrame, categories, min_movies: int) -> DataFrame:
    return (
        cast_crew.where(F.col("category").isin(*categories))
        .groupBy("primaryname")
        .agg(
            F.count_distinct("tconst").alias("movie_count"),
            rounded_mean("imdb_rating", 2, 1).alias("avg_rating"),
            F.sum("numvotes").alias("total_votes"),
        )
        .where(F.col("movie_count") >= min_movies)
    )


def actor_performance(cast_crew: DataFrame, min_movies: int = 5) -> DataFrame:
    """Per actor or actress name (namesakes merge): distinct movies, mean rating, votes."""
    return _people(cast_crew, ("actor", "actress"), min_movies)


def director_performance(cast_crew: DataFrame, min_movies: int = 3) -> DataFrame:
    """Per director name (namesakes merge): distinct movies, mean rating, votes."""
    return _people(cast_crew, ("director",), min_movies)


def _people_sql(categories: str, min_movies: int) -> str:
    return f"""
SELECT primaryname, count(DISTINCT tconst) AS movie_count, {q.mean('imdb_rating', 2, 1)} AS avg_rating,
       CAST(sum(numvotes) AS BIGINT) AS total_votes
FROM ({silver.IMDB_CAST_CREW_SQL}) WHERE category IN ({categories})
GROUP BY primaryname HAVING count(DISTINCT tconst) >= {min_movies}
"""


ACTOR_PERFORMANCE_SQL = _people_sql("'actor', 'actress'", 5)
DIRECTOR_PERFORMANCE_SQL = _people_sql("'director'", 3)


def actor_director_combos(cast_crew: DataFrame, min_movies: int = 2) -> DataFrame:
    """Actor and director name pairs sharing at least `min_movies` titles.

    Each side is first collapsed to one row per (title, name) carrying its row
    count and exact rating sum, so repeated credits never multiply into extra join
    rows; the join then pairs the distinct names of one title, which the credit
    slots of a title bound.  Pair weights restore the every-pair mean exactly.
    """
    actors = (
        cast_crew.where(F.col("category").isin("actor", "actress"))
        .groupBy("tconst", F.col("primaryname").alias("actor"))
        .agg(F.sum(F.col("imdb_rating").cast("decimal(38,1)")).alias("a_sum"),
             F.count("imdb_rating").alias("a_rated"))
    )
    directors = (
        cast_crew.where(F.col("category") == "director")
        .groupBy("tconst", F.col("primaryname").alias("director"))
        .agg(F.count(F.lit(1)).alias("d_rows"))
    )
    pairs = actors.join(directors, "tconst")
    return (
        pairs.groupBy("actor", "director")
        .agg(
            F.count(F.lit(1)).alias("movies_together"),
            ratio_rounded(F.sum(F.col("a_sum") * F.col("d_rows")), F.sum(F.col("a_rated") * F.col("d_rows")),
                          2).alias("avg_rating"),
        )
        .where(F.col("movies_together") >= min_movies)
    )


ACTOR_DIRECTOR_COMBOS_SQL = f"""
WITH cc AS ({silver.IMDB_CAST_CREW_SQL})
SELECT a.primaryname AS actor, d.primaryname AS director, count(DISTINCT a.tconst) AS movies_together,
       {q.mean('a.imdb_rating', 2, 1)} AS avg_rating
FROM cc a JOIN cc d ON a.tconst = d.tconst
WHERE a.category IN ('actor', 'actress') AND d.category = 'director'
GROUP BY a.primaryname, d.primaryname HAVING count(DISTINCT a.tconst) >= 2
"""


def imdb_movielens_comparison(imdb: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """IMDb and ratings-site movies whose titles match ignoring case; every pair."""
    i = imdb.select(F.col("title"), "imdb_rating", F.lower("title").alias("_k"))
    m = movie_ratings.select(F.col("avg_rating").alias("movielens_rating"), F.lower("title").alias("_k"))
    return i.join(m, "_k").select("title", "imdb_rating", "movielens_rating")


IMDB_MOVIELENS_COMPARISON_SQL = f"""
SELECT i.title, i.imdb_rating, m.avg_rating AS movielens_rating
FROM ({silver.IMDB_MOVIES_SQL}) i JOIN ({silver.MOVIELENS_MOVIE_RATINGS_SQL}) m ON lower(i.title) = lower(m.title)
"""


# --- Raw-data health ----------------------------------------------------------------------

def _health_row(df: DataFrame, name: str, key_null, secondary_null) -> DataFrame:
    return df.agg(
        F.lit(name).alias("source_table"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(key_null, 1).otherwise(0)).cast("bigint").alias("null_key_field"),
        F.sum(F.when(secondary_null, 1).otherwise(0)).cast("bigint").alias("null_secondary_field"),
    )


def source_health(basics: DataFrame, title_ratings: DataFrame, metadata: DataFrame,
                  ratings: DataFrame, netflix: DataFrame, credits: DataFrame) -> DataFrame:
    """Row count and two null counts for each of six raw tables (one scan each)."""
    parts = [
        _health_row(basics, "TITLE_BASICS", F.col("primarytitle").isNull(), F.col("startyear").isNull()),
        _health_row(title_ratings, "TITLE_RATINGS", F.col("tconst").isNull(), F.col("averagerating").isNull()),
        _health_row(metadata, "MOVIES_METADATA", F.col("title").isNull(), whole_number("id").isNull()),
        _health_row(ratings, "MOVIELENS_RATINGS", F.col("user_id").isNull(), F.col("rating").isNull()),
        _health_row(netflix, "NETFLIX", F.col("title").isNull(), F.col("type").isNull()),
        _health_row(credits, "CREDITS", F.col("id").isNull(), F.col("cast_col").isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _health_sql(table: str, name: str, key: str, secondary: str) -> str:
    return (f"SELECT '{name}' AS source_table, count(*) AS row_count, "
            f"CAST(sum(CASE WHEN {key} THEN 1 ELSE 0 END) AS BIGINT) AS null_key_field, "
            f"CAST(sum(CASE WHEN {secondary} THEN 1 ELSE 0 END) AS BIGINT) AS null_secondary_field FROM {table}")


SOURCE_HEALTH_SQL = "\nUNION ALL\n".join([
    _health_sql("title_basics", "TITLE_BASICS", "primarytitle IS NULL", "startyear IS NULL"),
    _health_sql("title_ratings", "TITLE_RATINGS", "tconst IS NULL", "averagerating IS NULL"),
    _health_sql("movies_metadata", "MOVIES_METADATA", "title IS NULL", f"{q.num('id')} IS NULL"),
    _health_sql("ratings", "MOVIELENS_RATINGS", "user_id IS NULL", "rating IS NULL"),
    _health_sql("netflix_titles", "NETFLIX", "title IS NULL", "type IS NULL"),
    _health_sql("credits", "CREDITS", "id IS NULL", "cast_col IS NULL"),
])


def source_duplicates(title_ratings: DataFrame, metadata: DataFrame, netflix: DataFrame) -> DataFrame:
    """Rows minus distinct non-null keys in three raw sources (null keys count as duplicates)."""
    def dup(df, name, key):
        return df.agg(F.lit(name).alias("source"),
                      (F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_count"))
    return (dup(title_ratings, "TITLE_RATINGS", "tconst")
            .unionByName(dup(metadata, "MOVIES_METADATA", "id"))
            .unionByName(dup(netflix, "NETFLIX", "show_id")))


SOURCE_DUPLICATES_SQL = """
SELECT 'TITLE_RATINGS' AS source, count(*) - count(DISTINCT tconst) AS duplicate_count FROM title_ratings
UNION ALL SELECT 'MOVIES_METADATA', count(*) - count(DISTINCT id) FROM movies_metadata
UNION ALL SELECT 'NETFLIX', count(*) - count(DISTINCT show_id) FROM netflix_titles
"""
