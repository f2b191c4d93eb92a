"""Dashboard queries: the shaping the dashboard did in pandas, kept in Spark.

Every top-k has a total order (ties broken on further columns), so results are
the same under any partitioning.  Small one-row headlines are single aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.functions import ratio_rounded, rounded_mean
from reelstack.operators.keys import exact_median_units
from reelstack.plans import marts
from reelstack.plans import sqltext as q

DEFAULT_TREND_GENRES = ("Drama", "Comedy", "Action")


# --- Catalogue genres -------------------------------------------------------------------

def genre_stats(by_year: DataFrame) -> DataFrame:
    """Per genre over its yearly rows: movie total, plain (unweighted) means of the yearly
    mean rating and revenue, and ``total_votes``, which sums movie counts as the
    dashboard labels it."""
    return by_year.groupBy("genre").agg(
        F.sum("movie_count").alias("total_movies"),
        rounded_mean("avg_rating", 2, 2).alias("avg_rating"),
        rounded_mean("avg_revenue", 0, 0).alias("avg_revenue"),
        F.sum("movie_count").alias("total_votes"),
    ).orderBy(F.col("avg_rating").desc_nulls_last(), F.col("genre"))


GENRE_STATS_SQL = f"""
SELECT genre, CAST(sum(movie_count) AS BIGINT) AS total_movies, {q.mean('avg_rating', 2, 2)} AS avg_rating,
       {q.mean('avg_revenue', 0, 0)} AS avg_revenue, CAST(sum(movie_count) AS BIGINT) AS total_votes
FROM ({marts.GENRE_BY_YEAR_SQL}) GROUP BY genre
"""


def genre_leaders(stats: DataFrame) -> DataFrame:
    """One row: number of genres, highest-rated genre and the genre with most movies.

    Ties go to the smallest name; null measures rank lowest.
    """
    def best(measure):
        key = F.struct(F.col(measure).isNull().alias("n"), (-F.col(measure)).alias("v"), F.col("genre").alias("g"))
        return F.min(key)["g"]
    return stats.agg(
        F.count(F.lit(1)).alias("genre_count"),
        best("avg_rating").alias("top_rated_genre"),
        best("total_movies").alias("most_movies_genre"),
    )


GENRE_LEADERS_SQL = f"""
WITH s AS ({GENRE_STATS_SQL})
SELECT (SELECT count(*) FROM s) AS genre_count,
       (SELECT genre FROM s ORDER BY avg_rating DESC NULLS LAST, genre COLLATE "C" LIMIT 1) AS top_rated_genre,
       (SELECT genre FROM s ORDER BY total_movies DESC NULLS LAST, genre COLLATE "C" LIMIT 1) AS most_movies_genre
"""


def genre_trend(by_year: DataFrame, genres=DEFAULT_TREND_GENRES, lo: int = 1980, hi: int = 2023) -> DataFrame:
    """Year x genre matrix of movie counts for the chosen genres, gaps filled with 0."""
    genres = list(genres)
    rows = by_year.where(F.col("release_year").between(lo, hi) & F.col("genre").isin(*genres))
    wide = rows.groupBy("release_year").pivot("genre", genres).agg(F.sum("movie_count"))
    return wide.fillna(0, subset=genres).select("release_year", *[F.col(g).cast("bigint") for g in genres])


GENRE_TREND_SQL = f"""
SELECT release_year,
       CAST(coalesce(sum(movie_count) FILTER (WHERE genre = 'Drama'), 0) AS BIGINT) AS Drama,
       CAST(coalesce(sum(movie_count) FILTER (WHERE genre = 'Comedy'), 0) AS BIGINT) AS Comedy,
       CAST(coalesce(sum(movie_count) FILTER (WHERE genre = 'Action'), 0) AS BIGINT) AS Action
FROM ({marts.GENRE_BY_YEAR_SQL})
WHERE release_year BETWEEN 1980 AND 2023 AND genre IN ('Drama', 'Comedy', 'Action')
GROUP BY release_year
"""


def genre_options(by_year: DataFrame) -> DataFrame:
    """Distinct catalogue genres, ascending, for the genre picker."""
    return by_year.select("genre").distinct().orderBy("genre")


def top_genres(stats: DataFrame, by: str = "avg_rating", n: int = 15) -> DataFrame:
    """Top `n` genres by a genre_stats measure, with revenue in millions and votes in thousands."""
    return stats.select(
        "genre", "total_movies", "avg_rating", "avg_revenue", "total_votes",
        (F.col("avg_revenue") / 1e6).alias("avg_revenue_millions"),
        (F.col("total_votes") / 1e3).alias("total_votes_thousands"),
    ).orderBy(F.col(by).desc_nulls_last(), F.col("genre")).limit(n)


# --- Finances -----------------------------------------------------------------------------

def financial_summary(financials: DataFrame) -> DataFrame:
    """One row: movies, exact rounded mean revenue and profit, exact median roi (rounded).

    The median is found from per-value counts with distributed running positions
    (`exact_median_units`), never by gathering all values into one task.
    """
    roi_cents = F.round(F.col("roi") * 100).cast("bigint")
    median2 = exact_median_units(financials.select(roi_cents.alias("roi_cents")), "roi_cents")
    return financials.agg(
        F.count(F.lit(1)).alias("movie_count"),
        rounded_mean("revenue", 0).alias("avg_revenue"),
        rounded_mean("profit", 0).alias("avg_profit"),
    ).select("*", ratio_rounded(median2.scalar(), F.lit(200), 0).alias("median_roi"))


FINANCIAL_SUMMARY_SQL = f"""
SELECT count(*) AS movie_count, {q.mean('revenue', 0)} AS avg_revenue, {q.mean('profit', 0)} AS avg_profit,
       {q.ratio('2 * median(CAST(round(roi * 100) AS BIGINT))', '200', 0)} AS median_roi
FROM ({marts.MOVIE_FINANCIALS_SQL})
"""


def top_financials(financials: DataFrame, by: str = "revenue", n: int = 10, min_budget: int = 0) -> DataFrame:
    """Top `n` movies by revenue, profit or roi among budgets of at least `min_budget`."""
    return (financials.where(F.col("budget") >= min_budget)
            .orderBy(F.col(by).desc_nulls_last(), F.col("movie_id"), F.col("title").asc_nulls_last())
            .limit(n))


def top_roi_movies(financials: DataFrame, n: int = 10, min_budget: int = 1_000_000) -> DataFrame:
    """The `n` movies with the highest roi among budgets of at least `min_budget`."""
    return top_financials(financials, "roi", n, min_budget).select("title", "budget", "revenue", "roi",
                                                                   "release_year")


TOP_ROI_MOVIES_SQL = f"""
SELECT title, budget, revenue, roi, release_year FROM ({marts.MOVIE_FINANCIALS_SQL})
WHERE budget >= 1000000 ORDER BY roi DESC NULLS LAST, movie_id, title NULLS LAST LIMIT 10
"""


def budget_revenue_pairs(financials: DataFrame, n: int = 500) -> DataFrame:
    """The `n` highest-revenue movies as budget and revenue in millions."""
    return top_financials(financials, "revenue", n).select(
        "title", (F.col("budget") / 1e6).alias("budget_millions"), (F.col("revenue") / 1e6).alias("revenue_millions"))


def revenue_trend(financials: DataFrame, lo: int = 1980, hi: int = 2023) -> DataFrame:
    """Exact rounded mean revenue per release year in [lo, hi], ascending."""
    return (
        financials.where(F.col("release_year").between(lo, hi))
        .groupBy("release_year")
        .agg(rounded_mean("revenue", 0).alias("avg_revenue"))
        .select("release_year", "avg_revenue", (F.col("avg_revenue") / 1e6).alias("avg_revenue_millions"))
        .orderBy("release_year")
    )


REVENUE_TREND_SQL = f"""
SELECT release_year, avg_revenue, avg_revenue / 1000000.0 AS avg_revenue_millions FROM (
  SELECT release_year, {q.mean('revenue', 0)} AS avg_revenue FROM ({marts.MOVIE_FINANCIALS_SQL})
  WHERE release_year BETWEEN 1980 AND 2023 GROUP BY release_year)
"""


# --- Streaming catalogue --------------------------------------------------------------------

def catalog_mix(summary: DataFrame) -> DataFrame:
    """Two rows (Movies, TV Shows) with their counts and the movie share in percent."""
    share = F.try_divide(F.col("movies_count").cast("double") * 100, F.col("total_titles"))
    return summary.select(
        F.inline(F.array(
            F.struct(F.lit("Movies").alias("content_type"), F.col("movies_count").alias("count"),
                     share.alias("movie_share_pct")),
            F.struct(F.lit("TV Shows").alias("content_type"), F.col("tv_shows_count").alias("count"),
                     share.alias("movie_share_pct")),
        ))
    )


CATALOG_MIX_SQL = f"""
WITH s AS ({marts.NETFLIX_CONTENT_SUMMARY_SQL})
SELECT 'Movies' AS content_type, movies_count AS count,
       CAST(movies_count AS DOUBLE) * 100 / nullif(total_titles, 0) AS movie_share_pct FROM s
UNION ALL
SELECT 'TV Shows', tv_shows_count, CAST(movies_count AS DOUBLE) * 100 / nullif(total_titles, 0) FROM s
"""


def catalog_growth(added: DataFrame, since: int = 2010) -> DataFrame:
    """Titles added per year from `since`, ascending."""
    return added.where(F.col("added_year") >= since).orderBy("added_year")


def catalog_top(counts: DataFrame, label: str, measure: str, n: int) -> DataFrame:
    """Top `n` groups of a catalogue count mart (countries, genres or maturity ratings)."""
    return counts.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last()).limit(n)


# --- Ratings-site users and movies ---------------------------------------------------------

def rating_summary(activity: DataFrame) -> DataFrame:
    """One row: total ratings, users, and the count-weighted mean of the rounded per-user means."""
    weighted = F.col("rating_count") * F.col("avg_rating").cast("decimal(38,2)")
    return activity.agg(
        F.sum("rating_count").alias("total_ratings"),
        F.count(F.lit(1)).alias("unique_users"),
        ratio_rounded(F.sum(weighted), F.sum(F.when(F.col("avg_rating").isNotNull(), F.col("rating_count"))),
                      2).alias("avg_rating"),
    )


RATING_SUMMARY_SQL = f"""
SELECT CAST(sum(rating_count) AS BIGINT) AS total_ratings, count(*) AS unique_users,
       {q.ratio('sum(rating_count * CAST(avg_rating AS DECIMAL(38,2)))',
                'sum(CASE WHEN avg_rating IS NOT NULL THEN rating_count END)', 2, 2)} AS avg_rating
FROM ({marts.USER_ACTIVITY_SQL})
"""

_RANKED_COLS = ("title", "avg_rating", "rating_count", "genres")


def _rounded(movie_ratings: DataFrame) -> DataFrame:
    return marts.movielens_top_rated(movie_ratings)


def most_rated_movies(movie_ratings: DataFrame, n: int = 10) -> DataFrame:
    """The `n` well-rated ratings-site movies with most ratings (mean rounded exactly)."""
    return (_rounded(movie_ratings)
            .orderBy(F.col("rating_count").desc(), F.col("title").asc_nulls_last(), F.col("movie_id"))
            .limit(n).select(*_RANKED_COLS))


_TOP_RATED_SQL = f"""
SELECT m.movie_id, m.title, {q.mean('r.rating', 2, 1)} AS avg_rating, count(r.rating) AS rating_count, m.genres
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title, m.genres HAVING count(r.rating) >= 50
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT title, avg_rating, rating_count, genres FROM ({_TOP_RATED_SQL})
ORDER BY rating_count DESC, title NULLS LAST, movie_id LIMIT 10
"""


def most_active_users(activity: DataFrame, n: int = 10) -> DataFrame:
    """The `n` users with most dated, matched ratings."""
    return activity.orderBy(F.col("rating_count").desc(), F.col("user_id")).limit(n)


MOST_ACTIVE_USERS_SQL = f"""
SELECT * FROM ({marts.USER_ACTIVITY_SQL}) ORDER BY rating_count DESC, user_id LIMIT 10
"""


def low_rated_popular(movie_ratings: DataFrame, n: int = 10) -> DataFrame:
    """Most-rated movies whose rounded mean is below 2.5 with more than 100 ratings."""
    return (_rounded(movie_ratings)
            .where((F.col("avg_rating") < 2.5) & (F.col("rating_count") > 100))
            .orderBy(F.col("rating_count").desc(), F.col("title").asc_nulls_last(), F.col("movie_id"))
            .limit(n).select(*_RANKED_COLS))


LOW_RATED_POPULAR_SQL = f"""
SELECT title, avg_rating, rating_count, genres FROM ({_TOP_RATED_SQL})
WHERE avg_rating < 2.5 AND rating_count > 100
ORDER BY rating_count DESC, title NULLS LAST, movie_id LIMIT 10
"""


def recommend_by_genre(movie_ratings: DataFrame, genre: str = "Drama", n: int = 10) -> DataFrame:
    """Top `n` movies whose genres contain `genre` (literal, case-sensitive) with >= 100 ratings."""
    return (_rounded(movie_ratings)
            .where(F.col("genres").contains(F.lit(genre)) & (F.col("rating_count") >= 100))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("rating_count").desc(),
                     F.col("title").asc_nulls_last(), F.col("movie_id"))
            .limit(n).select(*_RANKED_COLS))


RECOMMEND_BY_GENRE_SQL = f"""
SELECT title, avg_rating, rating_count, genres FROM ({_TOP_RATED_SQL})
WHERE contains(genres, 'Drama') AND rating_count >= 100
ORDER BY avg_rating DESC NULLS LAST, rating_count DESC, title NULLS LAST, movie_id LIMIT 10
"""


def best_and_hidden_movies(movie_ratings: DataFrame, n: int = 15) -> DataFrame:
    """Two lists: 'best' (rounded mean >= 4.0, >= 500 ratings, by count) and 'hidden'
    (rounded mean >= 4.0, 50 to 200 ratings, by mean)."""
    r = _rounded(movie_ratings).where(F.col("avg_rating") >= 4.0)
    best = (r.where(F.col("rating_count") >= 500)
            .orderBy(F.col("rating_count").desc(), F.col("title").asc_nulls_last(), F.col("movie_id")).limit(n))
    hidden = (r.where(F.col("rating_count").between(50, 200))
              .orderBy(F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("title").asc_nulls_last(),
                       F.col("movie_id")).limit(n))
    return (best.select(F.lit("best").alias("list"), *_RANKED_COLS)
            .unionByName(hidden.select(F.lit("hidden").alias("list"), *_RANKED_COLS)))


BEST_AND_HIDDEN_MOVIES_SQL = f"""
(SELECT 'best' AS list, title, avg_rating, rating_count, genres FROM ({_TOP_RATED_SQL})
 WHERE avg_rating >= 4.0 AND rating_count >= 500 ORDER BY rating_count DESC, title NULLS LAST, movie_id LIMIT 15)
UNION ALL
(SELECT 'hidden', title, avg_rating, rating_count, genres FROM ({_TOP_RATED_SQL})
 WHERE avg_rating >= 4.0 AND rating_count BETWEEN 50 AND 200
 ORDER BY avg_rating DESC, rating_count DESC, title NULLS LAST, movie_id LIMIT 15)
"""


def yearly_activity(by_year: DataFrame, since: int = 2000) -> DataFrame:
    """Per year from `since`: mean rating, ratings and active users (also in thousands)."""
    return by_year.where(F.col("year") >= since).select(
        "year", "avg_rating", "total_ratings", "active_users",
        (F.col("total_ratings") / 1e3).alias("total_ratings_thousands"),
    ).orderBy("year")


def top_tags(by_tag: DataFrame, n: int = 20) -> DataFrame:
    """The `n` tags applied most often, summed over titles (tags exactly as written)."""
    return (by_tag.groupBy("tag").agg(F.sum("tag_count").alias("total_count"))
            .orderBy(F.col("total_count").desc(), F.col("tag").asc_nulls_last()).limit(n))


TOP_TAGS_SQL = f"""
SELECT tag, CAST(sum(tag_count) AS BIGINT) AS total_count FROM ({marts.MOVIES_BY_TAG_SQL})
GROUP BY tag ORDER BY total_count DESC, tag COLLATE "C" NULLS LAST LIMIT 20
"""


def top_for_tag(by_tag: DataFrame, tag: str, n: int = 10) -> DataFrame:
    """Titles carrying exactly `tag`, by how often it was applied."""
    return (by_tag.where(F.col("tag") == F.lit(tag))
            .orderBy(F.col("tag_count").desc(), F.col("title").asc_nulls_last()).limit(n))


def most_tagged_titles(by_tag: DataFrame, n: int = 15) -> DataFrame:
    """The `n` titles with most tag applications; unique_users sums per-tag distinct users."""
    return (by_tag.groupBy("title")
            .agg(F.sum("tag_count").alias("total_tags"), F.sum("unique_users").alias("unique_users"))
            .orderBy(F.col("total_tags").desc(), F.col("title").asc_nulls_last()).limit(n))


MOST_TAGGED_TITLES_SQL = f"""
SELECT title, CAST(sum(tag_count) AS BIGINT) AS total_tags, CAST(sum(unique_users) AS BIGINT) AS unique_users
FROM ({marts.MOVIES_BY_TAG_SQL}) GROUP BY title ORDER BY total_tags DESC, title COLLATE "C" NULLS LAST LIMIT 15
"""


def top_engagement_genres(engagement: DataFrame, n: int = 15) -> DataFrame:
    """Genres by rating count, also in thousands."""
    return engagement.select("*", (F.col("rating_count") / 1e3).alias("rating_count_thousands")).orderBy(
        F.col("rating_count").desc(), F.col("genre").asc_nulls_last()).limit(n)


# --- People -------------------------------------------------------------------------------------

def people_counts(actors: DataFrame, directors: DataFrame) -> DataFrame:
    """One row: qualifying actors and qualifying directors (one aggregate over both)."""
    both = actors.select(F.lit("a").alias("_kind")).unionByName(directors.select(F.lit("d").alias("_kind")))
    return both.agg(F.count_if(F.col("_kind") == "a").alias("actors"),
                    F.count_if(F.col("_kind") == "d").alias("directors"))


PEOPLE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({marts.ACTOR_PERFORMANCE_SQL})) AS actors,
       (SELECT count(*) FROM ({marts.DIRECTOR_PERFORMANCE_SQL})) AS directors
"""


def top_people(people: DataFrame, by: str = "avg_rating", n: int = 15) -> DataFrame:
    """Top `n` actors or directors by mean rating or total votes."""
    return people.orderBy(F.col(by).desc_nulls_last(), F.col("primaryname").asc_nulls_last()).limit(n)


def top_pairs(combos: DataFrame, n: int = 15) -> DataFrame:
    """Actor and director pairs with most shared movies."""
    return combos.orderBy(F.col("movies_together").desc(), F.col("actor").asc_nulls_last(),
                          F.col("director").asc_nulls_last()).limit(n)


# --- Raw-data health ------------------------------------------------------------------------------

def health_score(health: DataFrame) -> DataFrame:
    """One row: total rows, total null cells and 100 * (rows - nulls) / rows (0 with no rows)."""
    nulls = F.coalesce(F.col("null_key_field"), F.lit(0)) + F.coalesce(F.col("null_secondary_field"), F.lit(0))
    agg = health.agg(F.sum("row_count").alias("total_rows"), F.sum(nulls).alias("total_nulls"))
    score = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(
        F.try_divide((F.col("total_rows") - F.col("total_nulls")).cast("double") * 100, F.col("total_rows")))
    return agg.select("total_rows", "total_nulls", score.alias("health_score"))


HEALTH_SCORE_SQL = f"""
SELECT CAST(sum(row_count) AS BIGINT) AS total_rows,
       CAST(sum(coalesce(null_key_field, 0) + coalesce(null_secondary_field, 0)) AS BIGINT) AS total_nulls,
       CASE WHEN sum(row_count) = 0 THEN 0.0 ELSE
            CAST(sum(row_count) - sum(coalesce(null_key_field, 0) + coalesce(null_secondary_field, 0)) AS DOUBLE)
            * 100 / sum(row_count) END AS health_score
FROM ({marts.SOURCE_HEALTH_SQL})
"""


def null_issues(health: DataFrame) -> DataFrame:
    """The two null counts of each raw table as rows labelled Key field and Secondary field."""
    return health.select(
        "source_table",
        F.inline(F.array(
            F.struct(F.lit("Key field").alias("issue"), F.col("null_key_field").alias("null_count")),
            F.struct(F.lit("Secondary field").alias("issue"), F.col("null_secondary_field").alias("null_count")),
        )),
    )


def most_popular_in_years(popular: DataFrame, lo: int = 2000, hi: int = 2023) -> DataFrame:
    """Yearly most-voted movies for years in [lo, hi], newest first."""
    return popular.where(F.col("release_year").between(lo, hi)).orderBy(F.col("release_year").desc())


def top_in_genre(by_genre: DataFrame, genre: str, n: int = 10) -> DataFrame:
    """IMDb movies whose genres contain `genre` (literal substring), by votes."""
    return (by_genre.where(F.col("genres").contains(F.lit(genre)))
            .orderBy(F.col("numvotes").desc_nulls_last(), F.col("title").asc_nulls_last(),
                     F.col("imdb_rating").desc_nulls_last()).limit(n))


def comparison_sample(comparison: DataFrame, n: int = 200) -> DataFrame:
    """A repeatable sample of `n` rating pairs: the `n` with the smallest hashes."""
    return comparison.orderBy(F.xxhash64(*comparison.columns), F.col("title").asc_nulls_last(), F.col("imdb_rating").asc_nulls_last(),
                              F.col("movielens_rating").asc_nulls_last()).limit(n)


def top_for_most_applied_tag(by_tag: DataFrame, n: int = 10) -> DataFrame:
    """Titles carrying the most-applied tag, by how often it was applied (the tag is
    chosen in Spark, as the first row of `top_tags`)."""
    leader = top_tags(by_tag, 1).select("tag")
    return (by_tag.join(leader, "tag")
            .orderBy(F.col("tag_count").desc(), F.col("title").asc_nulls_last()).limit(n))


def top_titles(top: DataFrame, by: str, n: int = 10) -> DataFrame:
    """The first `n` rows of a top-movies mart by `by` (rating or votes), in a total order."""
    other = "numvotes" if by == "imdb_rating" else "imdb_rating"
    return top.orderBy(F.col(by).desc_nulls_first() if by == "imdb_rating" else F.col(by).desc_nulls_last(),
                       F.col(other).desc_nulls_last(), F.col("title").asc_nulls_last(),
                       F.col("release_year").asc_nulls_last(), F.col("genres").asc_nulls_last()).limit(n)
