"""Access to the landed (bronze) tables and their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstack.session import configure

# Raw tables of the pipeline, by the names they are stored under.
RAW_TABLES = (
    "title_basics", "title_ratings", "title_ratings_next", "title_principals",
    "name_basics", "movies_metadata", "credits", "movies", "ratings", "tags",
    "netflix_titles", "run_log", "usage", "error_events",
)

# Declared bronze column types, in file order.  Title dumps and the ratings-site
# tables are typed at load; catalogue metadata and the streaming catalogue land
# as text and are typed in silver.
BRONZE_SCHEMAS = {
    "title_basics": "tconst string, titletype string, primarytitle string, originaltitle string, "
                    "isadult bigint, startyear bigint, endyear string, runtimeminutes bigint, genres string",
    "title_ratings": "tconst string, averagerating decimal(38,1), numvotes bigint",
    "title_ratings_next": "tconst string, averagerating decimal(38,1), numvotes bigint",
    "title_principals": "tconst string, ordering bigint, nconst string, category string, job string, "
                        "characters string",
    "name_basics": "nconst string, primaryname string, primaryprofession string, knownfortitles string",
    "movies_metadata": "adult string, belongs_to_collection string, budget string, genres string, "
                       "homepage string, id string, imdb_id string, original_language string, "
                       "original_title string, overview string, popularity string, poster_path string, "
                       "production_companies string, production_countries string, release_date string, "
                       "revenue string, runtime string, spoken_languages string, status string, "
                       "tagline string, title string, video string, vote_average string, vote_count string",
    "credits": "cast_col string, crew string, id bigint",
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating decimal(2,1), rating_timestamp bigint",
    "tags": "user_id bigint, movie_id bigint, tag string, tag_timestamp bigint",
    "netflix_titles": "show_id string, type string, title string, director string, cast string, "
                      "country string, date_added string, release_year string, rating string, "
                      "duration string, listed_in string, description string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder named after it) under `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handle on the raw tables under one root folder.

    ``Tables(spark, root).ratings`` reads ``<root>/ratings.parquet`` on first use.
    Reads are lazy DataFrames, so filters and column choices of later steps reach
    the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def title_basics(self) -> DataFrame:
        return self["title_basics"]

    @cached_property
    def title_ratings(self) -> DataFrame:
        return self["title_ratings"]

    @cached_property
    def title_ratings_next(self) -> DataFrame:
        return self["title_ratings_next"]

    @cached_property
    def title_principals(self) -> DataFrame:
        return self["title_principals"]

    @cached_property
    def name_basics(self) -> DataFrame:
        return self["name_basics"]

    @cached_property
    def movies_metadata(self) -> DataFrame:
        return self["movies_metadata"]

    @cached_property
    def credits(self) -> DataFrame:
        return self["credits"]

    @cached_property
    def movies(self) -> DataFrame:
        return self["movies"]

    @cached_property
    def ratings(self) -> DataFrame:
        return self["ratings"]

    @cached_property
    def tags(self) -> DataFrame:
        return self["tags"]

    @cached_property
    def netflix_titles(self) -> DataFrame:
        return self["netflix_titles"]

    @cached_property
    def run_log(self) -> DataFrame:
        return self["run_log"]
