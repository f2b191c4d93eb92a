"""Silver layer: typed, filtered views over the raw tables.

None of these removes duplicate rows; repeated raw rows stay repeated, and joins
keep every matching pair.  Filters sit on the raw columns so Catalyst pushes them
into the Parquet scans, and only the columns a view outputs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.functions import epoch_date, month_day_year_date, text_double, whole_number
from reelstack.functions.text import literal_array
from reelstack.operators.skew import salted_join
from reelstack.plans import sqltext as q

CAST_CREW_CATEGORIES = ("actor", "actress", "director")


def clean_movies_metadata(metadata: DataFrame) -> DataFrame:
    """Catalogue metadata typed: rows with a numeric id and a title.

    Numbers are parsed tolerantly (bad values become null), ``release_date`` must
    be ``yyyy-MM-dd`` (a bare year is null) and the list columns stay as text.
    """
    movie_id = whole_number("id")
    release_date = F.try_to_date(F.col("release_date"), "yyyy-MM-dd")
    return (
        metadata
        .where(movie_id.isNotNull() & F.col("title").isNotNull())
        .select(
            movie_id.alias("movie_id"),
            F.col("title"),
            whole_number("budget").alias("budget"),
            whole_number("revenue").alias("revenue"),
            text_double("popularity").alias("popularity"),
            text_double("vote_average").alias("vote_average"),
            whole_number("vote_count").alias("vote_count"),
            F.col("genres"),
            F.col("production_companies"),
            whole_number("runtime").alias("runtime"),
            release_date.alias("release_date"),
            F.year(release_date).alias("release_year"),
            F.col("original_language"),
            F.col("status"),
            F.col("imdb_id"),
        )
    )


CLEAN_MOVIES_METADATA_SQL = f"""
SELECT {q.num('id')} AS movie_id, title,
       {q.num('budget')} AS budget, {q.num('revenue')} AS revenue,
       TRY_CAST(popularity AS DOUBLE) AS popularity, TRY_CAST(vote_average AS DOUBLE) AS vote_average,
       {q.num('vote_count')} AS vote_count, genres, production_companies, {q.num('runtime')} AS runtime,
       CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
       CAST(year(CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS release_year,
       original_language, status, imdb_id
FROM movies_metadata
WHERE {q.num('id')} IS NOT NULL AND title IS NOT NULL
"""


def imdb_movies(basics: DataFrame, title_ratings: DataFrame, min_votes: int = 100) -> DataFrame:
    """Feature movies with a start year and at least `min_votes` votes, joined to ratings."""
    titles = basics.where((F.col("titletype") == "movie") & F.col("startyear").isNotNull())
    votes = title_ratings.where(F.col("numvotes") >= min_votes)
    return (
        titles.join(votes, "tconst")
        .select(
            "tconst",
            F.col("primarytitle").alias("title"),
            "originaltitle",
            "genres",
            F.col("startyear").alias("release_year"),
            F.col("runtimeminutes").alias("runtime"),
            F.col("averagerating").alias("imdb_rating"),
            "numvotes",
        )
    )


IMDB_MOVIES_SQL = """
SELECT b.tconst, b.primarytitle AS title, b.originaltitle, b.genres, b.startyear AS release_year,
       b.runtimeminutes AS runtime, CAST(r.averagerating AS DECIMAL(38,1)) AS imdb_rating, r.numvotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
WHERE b.titletype = 'movie' AND b.startyear IS NOT NULL AND r.numvotes >= 100
"""


def movie_rating_groups(movies: DataFrame, ratings: DataFrame, count_users: bool = True) -> DataFrame:
    """Per (movie_id, title, genres) listing: exact rating sums and counts, unfiltered.

    Output: movie_id, title, genres, rating_sum (decimal), rated (non-null ratings),
    joined_rows (all joined rating rows), and unique_users if `count_users`.

    Ratings are aggregated before the join, per movie_id with map-side partial
    aggregation.  Only where users are counted are they grouped per (movie_id, user_id)
    first, which shuffles on a key that spreads even the hottest movie over many tasks.  Only one row per movie meets the
    listing table, so the skewed movie never forms a large join partition.  A
    movie listed k times identically counts its ratings k times, as a join would.
    """
    rated = ratings.where(F.col("movie_id").isNotNull())
    measures = [
        F.sum(F.col("rating").cast("decimal(38,1)")).alias("s"),
        F.count("rating").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    ]
    if count_users:
        per_movie = rated.groupBy("movie_id", "user_id").agg(*measures).groupBy("movie_id").agg(
            F.sum("s").alias("s"),
            F.sum("n").alias("n"),
            F.sum("rows").alias("rows"),
            F.count("user_id").alias("unique_users"),
        )
    else:
        per_movie = rated.groupBy("movie_id").agg(*measures)
    listings = movies.groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("copies"))
    return listings.join(per_movie, "movie_id").select(
        "movie_id", "title", "genres",
        (F.col("s") * F.col("copies")).alias("rating_sum"),
        (F.col("n") * F.col("copies")).alias("rated"),
        (F.col("rows") * F.col("copies")).alias("joined_rows"),
        *(["unique_users"] if count_users else []),
    )


def movielens_movie_ratings(movies: DataFrame, ratings: DataFrame, min_count: int = 50,
                            keep_sums: bool = False, count_users: bool = True) -> DataFrame:
    """Per ratings-site movie listing: unrounded mean, count of non-null ratings and,
    if `count_users`, distinct raters, for listings with at least `min_count` ratings.

    With `keep_sums`, the exact ``rating_sum`` is kept so callers can round the
    mean exactly.
    """
    groups = movie_rating_groups(movies, ratings, count_users).where(F.col("rated") >= min_count)
    cols = [
        "movie_id", "title", "genres",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rated")).alias("avg_rating"),
        F.col("rated").alias("rating_count"),
    ]
    if count_users:
        cols.append("unique_users")
    if keep_sums:
        cols.append("rating_sum")
    return groups.select(*cols)


MOVIELENS_MOVIE_RATINGS_SQL = """
SELECT m.movie_id, m.title, m.genres,
       CAST(sum(CAST(r.rating AS DECIMAL(38,1))) AS DOUBLE) / count(r.rating) AS avg_rating,
       count(r.rating) AS rating_count, count(DISTINCT r.user_id) AS unique_users
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title, m.genres
HAVING count(r.rating) >= 50
"""


def netflix_catalog(netflix: DataFrame) -> DataFrame:
    """Streaming catalogue with a title: dates parsed, release year typed, columns renamed."""
    added = month_day_year_date("date_added")
    return netflix.where(F.col("title").isNotNull()).select(
        "show_id", "type", "title", "director",
        F.col("cast").alias("cast_members"),
        "country",
        added.alias("date_added"),
        F.year(added).alias("added_year"),
        F.trim(F.col("release_year")).try_cast("bigint").alias("release_year"),
        F.col("rating").alias("maturity_rating"),
        "duration",
        F.col("listed_in").alias("genre"),
        "description",
    )


NETFLIX_CATALOG_SQL = """
SELECT show_id, type, title, director, "cast" AS cast_members, country,
       CAST(try_strptime(trim(date_added), '%B %-d, %Y') AS DATE) AS date_added,
       CAST(year(CAST(try_strptime(trim(date_added), '%B %-d, %Y') AS DATE)) AS INTEGER) AS added_year,
       CASE WHEN regexp_matches(trim(release_year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(release_year) AS BIGINT) END
           AS release_year,
       rating AS maturity_rating, duration, listed_in AS genre, description
FROM netflix_titles WHERE title IS NOT NULL
"""


def movielens_user_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rating with a positive timestamp, dated (UTC) and joined to its movie.

    The join key is skewed (one movie can hold a large share of all ratings), so the
    join salts the hot movies: their ratings spread over many tasks and their few
    movie rows are repeated per salt (see `salted_join`).
    """
    rated = ratings.where(F.col("rating_timestamp") > 0)
    day = epoch_date("rating_timestamp")
    joined = salted_join(rated, movies.select("movie_id", "title", "genres"), "movie_id",
                         salt_from=["user_id", "rating_timestamp", "rating"])
    return joined.select(
        "user_id", "movie_id", "rating",
        day.alias("rating_date"),
        F.year(day).alias("rating_year"),
        F.month(day).alias("rating_month"),
        "title", "genres",
    )


MOVIELENS_USER_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, CAST(to_timestamp(r.rating_timestamp) AS DATE) AS rating_date,
       CAST(year(to_timestamp(r.rating_timestamp)) AS INTEGER) AS rating_year,
       CAST(month(to_timestamp(r.rating_timestamp)) AS INTEGER) AS rating_month, m.title, m.genres
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating_timestamp > 0
"""


def movielens_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tags with text (case and spaces kept), dated (UTC), joined to their movie."""
    return (
        tags.where(F.col("tag").isNotNull())
        .join(movies.select("movie_id", "title", "genres"), "movie_id")
        .select("user_id", "movie_id", "tag", epoch_date("tag_timestamp").alias("tag_date"), "title", "genres")
    )


MOVIELENS_TAGS_SQL = """
SELECT t.user_id, t.movie_id, t.tag, CAST(to_timestamp(t.tag_timestamp) AS DATE) AS tag_date, m.title, m.genres
FROM tags t JOIN movies m ON t.movie_id = m.movie_id
WHERE t.tag IS NOT NULL
"""


def imdb_cast_crew(principals: DataFrame, names: DataFrame, basics: DataFrame,
                   title_ratings: DataFrame, min_votes: int = 1000) -> DataFrame:
    """Actor, actress and director credits of feature movies with at least `min_votes` votes.

    The two title tables are filtered and joined first (the smallest result), then
    the credits, then person names (salting people with very many credits).
    Repeated rows on any side multiply.
    """
    titles = (
        basics.where(F.col("titletype") == "movie")
        .select("tconst", "primarytitle", "startyear")
        .join(title_ratings.where(F.col("numvotes") >= min_votes).select("tconst", "averagerating", "numvotes"),
              "tconst")
    )
    credits = principals.where(F.col("category").isin(*CAST_CREW_CATEGORIES)).select(
        "tconst", "nconst", "category", "job", "characters")
    # A few people are credited very often, so hot people are salted in the name join.
    credited = credits.join(titles, "tconst")
    return (
        salted_join(credited, names.select("nconst", "primaryname"), "nconst",
                    salt_from=["tconst", "category", "characters"])
        .select(
            "tconst", "nconst", "category", "job", "characters", "primaryname",
            F.col("primarytitle").alias("title"),
            F.col("startyear").alias("release_year"),
            F.col("averagerating").alias("imdb_rating"),
            "numvotes",
        )
    )


IMDB_CAST_CREW_SQL = """
SELECT p.tconst, p.nconst, p.category, p.job, p.characters, n.primaryname, b.primarytitle AS title,
       b.startyear AS release_year, CAST(r.averagerating AS DECIMAL(38,1)) AS imdb_rating, r.numvotes
FROM title_principals p
JOIN name_basics n ON p.nconst = n.nconst
JOIN title_basics b ON p.tconst = b.tconst
JOIN title_ratings r ON p.tconst = r.tconst
WHERE b.titletype = 'movie' AND r.numvotes >= 1000 AND p.category IN ('actor', 'actress', 'director')
"""


CREDIT_SCHEMA = "struct<" + ", ".join(f"`{key}`: string" for key in (
    "credit_id", "id", "name", "character", "order", "department", "job")) + ">"


def catalog_cast_crew(credits: DataFrame) -> DataFrame:
    """One row per person and film in the catalogue's cast and crew texts.

    Text that is not one complete list gives no rows, and does not affect the other column.  Repeated rows give
    repeated credits.
    """
    lists = F.array(*[F.struct(F.lit(kind).alias("credit_type"), literal_array(column, CREDIT_SCHEMA).alias("people"))
                      for kind, column in (("cast", "cast_col"), ("crew", "crew"))])
    return (credits.select(F.col("id").alias("movie_id"), F.explode(lists).alias("_list"))
            .select("movie_id", "_list.credit_type", F.explode("_list.people").alias("_p"))
            .where("_p is not null")
            .select("movie_id", "credit_type", "_p.credit_id", F.col("_p.id").try_cast("bigint").alias("person_id"), "_p.name",
                    "_p.character", F.col("_p.order").try_cast("bigint").alias("cast_order"), "_p.department", "_p.job"))
