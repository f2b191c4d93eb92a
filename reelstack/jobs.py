"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables
and returns the job's result as a DataFrame.

These wire the layer functions of `reelstack.plans` to the stored tables.  They
read only what each result needs; Catalyst prunes columns and pushes filters
into the scans.  Jobs that maintain tables (upserts, queues, logs) write them
under a fresh folder in the shared checkpoint location and return the written
result.
"""

from __future__ import annotations

import datetime as _dt
import time as _time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstack.functions import ts_literal
from reelstack.operators.upsert import DuplicateKeyError, upsert
from reelstack.plans import (catalog, deadletter, errors, history, incremental, insights, linking, marts, monitoring, profiling,
                             quality, recommend, silver, star, trending)
from reelstack.session import DEFAULT_NOW
from reelstack.sources.landing import LANDING_ROUTES, route_files
from reelstack.storage import TableStore
from reelstack.streaming.cdc import inserted_rows, stream_upsert
from reelstack.tables import BRONZE_SCHEMAS, Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- silver ---------------------------------------------------------------------------

def clean_movies_metadata(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_movies_metadata(_t(spark, root).movies_metadata)


def imdb_movies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return silver.imdb_movies(t.title_basics, t.title_ratings)


def movielens_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return silver.movielens_movie_ratings(t.movies, t.ratings)


def netflix_catalog(spark: SparkSession, root: str) -> DataFrame:
    return silver.netflix_catalog(_t(spark, root).netflix_titles)


def movielens_user_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return silver.movielens_user_ratings(t.ratings, t.movies)


def movielens_tags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return silver.movielens_tags(t.tags, t.movies)


def imdb_cast_crew(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return silver.imdb_cast_crew(t.title_principals, t.name_basics, t.title_basics, t.title_ratings)


# --- gold marts ---------------------------------------------------------------------------

def top_movies_by_votes(spark, root):
    return marts.top_movies_by_votes(imdb_movies(spark, root))


def top_movies_by_rating(spark, root):
    return marts.top_movies_by_rating(imdb_movies(spark, root))


def most_popular_by_year(spark, root):
    return marts.most_popular_by_year(imdb_movies(spark, root))


def imdb_movies_by_genre(spark, root):
    return marts.imdb_movies_by_genre(imdb_movies(spark, root))


def genre_performance(spark, root):
    return marts.genre_performance(clean_movies_metadata(spark, root))


def genre_by_year(spark, root):
    return marts.genre_by_year(clean_movies_metadata(spark, root))


def movie_financials(spark, root):
    return marts.movie_financials(clean_movies_metadata(spark, root))


def netflix_content_summary(spark, root):
    return marts.netflix_content_summary(netflix_catalog(spark, root))


def netflix_added_by_year(spark, root):
    return marts.netflix_added_by_year(netflix_catalog(spark, root))


def netflix_by_country(spark, root):
    return marts.netflix_by_country(netflix_catalog(spark, root))


def netflix_by_genre(spark, root):
    return marts.netflix_by_genre(netflix_catalog(spark, root))


def netflix_maturity_ratings(spark, root):
    return marts.netflix_maturity_ratings(netflix_catalog(spark, root))


def user_rating_distribution(spark, root):
    t = _t(spark, root)
    return marts.rating_distribution(t.ratings, t.movies)


def user_activity(spark, root):
    return marts.user_activity(movielens_user_ratings(spark, root))


def ratings_by_year(spark, root):
    return marts.ratings_by_year(movielens_user_ratings(spark, root), _t(spark, root).ratings.count())


def movies_by_tag(spark, root):
    return marts.movies_by_tag(movielens_tags(spark, root))


def engagement_by_genre(spark, root):
    return marts.engagement_by_genre(movielens_user_ratings(spark, root), _t(spark, root).ratings.count())


def movielens_genre_list(spark, root):
    return marts.movielens_genre_list(_rated_with_sums(spark, root))


def _rated_with_sums(spark, root):
    t = _t(spark, root)
    return silver.movielens_movie_ratings(t.movies, t.ratings, keep_sums=True, count_users=False)


def movielens_top_rated(spark, root):
    return marts.movielens_top_rated(_rated_with_sums(spark, root))


def actor_performance(spark, root):
    return marts.actor_performance(imdb_cast_crew(spark, root))


def director_performance(spark, root):
    return marts.director_performance(imdb_cast_crew(spark, root))


def actor_director_combos(spark, root):
    return marts.actor_director_combos(imdb_cast_crew(spark, root))


def imdb_movielens_comparison(spark, root):
    return marts.imdb_movielens_comparison(imdb_movies(spark, root), _rated_with_sums(spark, root))


def source_health(spark, root):
    t = _t(spark, root)
    return marts.source_health(t.title_basics, t.title_ratings, t.movies_metadata, t.ratings, t.netflix_titles,
                               t.credits)


def source_duplicates(spark, root):
    t = _t(spark, root)
    return marts.source_duplicates(t.title_ratings, t.movies_metadata, t.netflix_titles)


# --- star schema ------------------------------------------------------------------------------

def _dimension(spark, store, name, rows):
    """Overwrite a stored dimension; facts take their keys from what is stored."""
    return _store(spark, store).commit(name, rows)


def dim_movies(spark, root, store=None):
    return _dimension(spark, store, "dim_movies", star.dim_movies(clean_movies_metadata(spark, root),
                                                                  imdb_movies(spark, root)))


def dim_genres(spark, root, store=None):
    return _dimension(spark, store, "dim_genres", star.dim_genres(clean_movies_metadata(spark, root),
                                                                  imdb_movies(spark, root)))


def dim_actors(spark, root, store=None):
    return _dimension(spark, store, "dim_actors", star.dim_actors(imdb_cast_crew(spark, root)))


def dim_directors(spark, root, store=None):
    return _dimension(spark, store, "dim_directors", star.dim_directors(imdb_cast_crew(spark, root)))


def dim_countries(spark, root, store=None):
    return _dimension(spark, store, "dim_countries", star.dim_countries(netflix_catalog(spark, root)))


def _stored(store, name, build):
    return store.read(name) if store.exists(name) else build()


def fact_ratings(spark, root):
    return star.fact_ratings(movielens_user_ratings(spark, root))


def fact_movie_financials(spark, root, store=None):
    store = _store(spark, store)
    return star.fact_movie_financials(_stored(store, "dim_movies", lambda: dim_movies(spark, root, store)))


def fact_netflix_catalog(spark, root):
    return star.fact_netflix_catalog(netflix_catalog(spark, root))


def fact_cast_performance(spark, root):
    return star.fact_cast_performance(imdb_cast_crew(spark, root))


def bridge_movie_genre(spark, root, store=None):
    store = _store(spark, store)
    return star.bridge_movie_genre(_stored(store, "dim_movies", lambda: dim_movies(spark, root, store)),
                                   _stored(store, "dim_genres", lambda: dim_genres(spark, root, store)))


# --- dashboard ---------------------------------------------------------------------------------

def genre_stats(spark, root):
    return insights.genre_stats(genre_by_year(spark, root))


def genre_leaders(spark, root):
    return insights.genre_leaders(genre_stats(spark, root))


def genre_trend(spark, root):
    return insights.genre_trend(genre_by_year(spark, root))


def genre_options(spark, root):
    return insights.genre_options(genre_by_year(spark, root))


def top_genres(spark, root):
    return insights.top_genres(genre_stats(spark, root))


def financial_summary(spark, root):
    return insights.financial_summary(movie_financials(spark, root))


def top_roi_movies(spark, root):
    return insights.top_roi_movies(movie_financials(spark, root))


def top_revenue_movies(spark, root):
    return insights.top_financials(movie_financials(spark, root), "revenue", 10)


def top_profit_movies(spark, root):
    return insights.top_financials(movie_financials(spark, root), "profit", 10)


def budget_revenue_pairs(spark, root):
    return insights.budget_revenue_pairs(movie_financials(spark, root))


def revenue_trend(spark, root):
    return insights.revenue_trend(movie_financials(spark, root))


def catalog_mix(spark, root):
    return insights.catalog_mix(netflix_content_summary(spark, root))


def catalog_growth(spark, root):
    return insights.catalog_growth(netflix_added_by_year(spark, root))


def top_countries(spark, root):
    return insights.catalog_top(netflix_by_country(spark, root), "country", "title_count", 15)


def top_catalog_genres(spark, root):
    return insights.catalog_top(netflix_by_genre(spark, root), "genre", "title_count", 15)


def top_maturity_ratings(spark, root):
    return insights.catalog_top(netflix_maturity_ratings(spark, root), "rating", "count", 10)


def rating_summary(spark, root):
    return insights.rating_summary(user_activity(spark, root))


def most_rated_movies(spark, root):
    return insights.most_rated_movies(_rated_with_sums(spark, root))


def most_active_users(spark, root):
    return insights.most_active_users(user_activity(spark, root))


def yearly_activity(spark, root):
    return insights.yearly_activity(ratings_by_year(spark, root))


def low_rated_popular(spark, root):
    return insights.low_rated_popular(_rated_with_sums(spark, root))


def recommend_by_genre(spark, root):
    return insights.recommend_by_genre(_rated_with_sums(spark, root))


def best_and_hidden_movies(spark, root):
    return insights.best_and_hidden_movies(_rated_with_sums(spark, root))


def top_tags(spark, root):
    return insights.top_tags(movies_by_tag(spark, root))


def most_tagged_titles(spark, root):
    return insights.most_tagged_titles(movies_by_tag(spark, root))


def top_engagement_genres(spark, root):
    return insights.top_engagement_genres(engagement_by_genre(spark, root))


def people_counts(spark, root):
    crew = imdb_cast_crew(spark, root)
    return insights.people_counts(marts.actor_performance(crew), marts.director_performance(crew))


def top_actors(spark, root):
    return insights.top_people(actor_performance(spark, root), "avg_rating")


def top_directors(spark, root):
    return insights.top_people(director_performance(spark, root), "avg_rating")


def top_directors_by_votes(spark, root):
    return insights.top_people(director_performance(spark, root), "total_votes")


def top_pairs(spark, root):
    return insights.top_pairs(actor_director_combos(spark, root))


def health_score(spark, root):
    return insights.health_score(source_health(spark, root))


def null_issues(spark, root):
    return insights.null_issues(source_health(spark, root))


def top_titles_by_rating(spark, root):
    return insights.top_titles(top_movies_by_rating(spark, root), "imdb_rating")


def top_titles_by_votes(spark, root):
    return insights.top_titles(top_movies_by_votes(spark, root), "numvotes")


def top_for_tag(spark, root):
    return insights.top_for_most_applied_tag(movies_by_tag(spark, root))


def landing_routes(spark, landing):
    """Which bronze table each file of a landing folder is routed to."""
    return route_files(spark, landing)


def take_error_events(store: TableStore, events):
    """Fold reports and resolutions into the stored error log; returns the log."""
    return errors.error_log(store.update("error_log", errors.ERROR_LOG_SCHEMA,
                                         lambda log: errors.fold_error_events(log, events)))


def error_log(spark, root, store=None):
    """The error log after the given error events."""
    return take_error_events(_store(spark, store), _t(spark, root)["error_events"])


def log_error(spark, task_name, error_code, error_message, severity, source_schema, now=DEFAULT_NOW, store=None):
    """Report one error; returns the log, whose error_id `resolve_error` takes."""
    return take_error_events(_store(spark, store), errors.report_event(spark, task_name, error_code, error_message, severity,
                                                                       source_schema, now))


def resolve_error(store: TableStore, error_id: int, resolved_by: str, now=DEFAULT_NOW):
    """Mark an error as resolved; returns the log."""
    return take_error_events(store, errors.resolve_event(store.spark, error_id, resolved_by, now))


def failure_incidents(spark, root):
    return errors.failure_incidents(_t(spark, root).run_log)


def usage_by_resource(spark, root, since=None):
    return errors.usage_by_resource(_t(spark, root)["usage"], since)


def user_retention(spark, root):
    t = _t(spark, root)
    return marts.user_retention(t.ratings, t.movies)


def catalog_cast_crew(spark, root):
    return silver.catalog_cast_crew(_t(spark, root).credits)


def link_movie_sources(spark, root):
    t = _t(spark, root)
    return linking.link_movie_sources(t.title_basics, t.title_ratings, t.movies_metadata, t.movies, t.netflix_titles)


def unified_movies(spark, root, store=None):
    """One row for each film that the links name, stored as `unified_movies`."""
    store, t = _store(spark, store), _t(spark, root)
    links = store.commit("movie_source_links", link_movie_sources(spark, root))
    catalogue = _stored(store, "movies_metadata_incremental", lambda: refresh_catalog_metadata(spark, root, store=store))
    return store.commit("unified_movies", linking.unified_movies(links, t.title_basics, t.title_ratings, catalogue, t.ratings, t.tags,
                                                                 t.netflix_titles))


def profile_tables(spark, root):
    """Every column of the ten raw tables, each table measured by itself."""
    t = _t(spark, root)
    return reduce(DataFrame.unionByName, concurrently(*[
        lambda name=name: profiling.profile_table(t[name], name) for name in BRONZE_SCHEMAS if name != "title_ratings_next"]))


def recommend_for_users(spark, root, now=DEFAULT_NOW, store=None):
    """Ten movies for every user; how well the model predicts held-out ratings goes to the store's `rating_model_errors`."""
    store, t = _store(spark, store), _t(spark, root)
    counted = recommend.counted_ratings(t.ratings, t.movies).checkpoint()
    measured = recommend.measure_error(counted)
    store.append("rating_model_errors", spark.createDataFrame([(_moment(now), *measured)], recommend.ERRORS_SCHEMA))
    return recommend.recommend(recommend.fit_ratings(counted), t.ratings)


def title_ratings_history(spark, root, t1=DEFAULT_NOW - _dt.timedelta(days=1), t2=DEFAULT_NOW, store=None):
    """The history after two days' ratings dumps."""
    store, t = _store(spark, store), _t(spark, root)
    for dump, at in ((t.title_ratings, t1), (t.title_ratings_next, t2)):
        written = store.update("title_ratings_history", history.TITLE_RATINGS_HISTORY_SCHEMA,
                               lambda rows: history.deliver_title_ratings(rows, dump, at))
    return written


def most_popular_in_years(spark, root):
    return insights.most_popular_in_years(most_popular_by_year(spark, root))


def top_in_genre(spark, root):
    return insights.top_in_genre(imdb_movies_by_genre(spark, root), "Drama")


def comparison_sample(spark, root):
    return insights.comparison_sample(imdb_movielens_comparison(spark, root))


# --- incremental tables ------------------------------------------------------------------------

RUN_LOG = "pipeline_execution_log"


def _store(spark, store):
    return store or TableStore(spark)


def _moment(now) -> _dt.datetime:
    return now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))


def _log_runs(store: TableStore, rows: list) -> None:
    """Append run-log rows as one file."""
    if rows:
        store.append(RUN_LOG, reduce(DataFrame.unionByName, rows).coalesce(1))


def merge_into(store: TableStore, name: str, schema: str, change, task: str, source_schema: str, now,
               layer: str = "SILVER", task_type: str = "BATCH", pending: list | None = None,
               writer: str | None = None, batch: int | None = None):
    """Make ``change(current rows)`` the table's next version and log the run with its counts.

    `change` flags its rows in ``__action``.  Inserts and updates are counted while the version is written, so
    logging costs no extra pass over the data.  With `pending`, the run-log row is collected there for the caller to
    append (used when steps run concurrently).  A stream's batch that is in the table already changes and logs nothing.
    """
    began, counted = _time.time(), []

    def observed(current):
        obs = Observation(f"merge_{name}_{uuid.uuid4().hex}")
        counted[:] = [obs]
        return change(current).observe(obs, F.count_if(F.col("__action") == "INSERT").alias("inserted"),
                                       F.count_if(F.col("__action") == "UPDATE").alias("updated")).drop("__action")

    written = store.update(name, schema, observed, writer, batch)
    if counted:
        counts = counted[0].get
        row = _merge_row(store, name, task, source_schema, layer, task_type, now, began, counts.get("inserted", 0),
                         counts.get("updated", 0))
        _log_runs(store, [row]) if pending is None else pending.append(row)
    return written


def _merge_row(store, name, task, source_schema, layer, task_type, now, began, inserted, updated):
    start = _moment(now)
    return monitoring.execution_row(store.spark, task, task_type, source_schema, f"{layer}.{name.upper()}", "SUCCESS", start,
                                    start + _dt.timedelta(seconds=int(_time.time() - began)), inserted, updated)


def put_changes(store: TableStore, name: str, schema: str, keys, change, task: str, now, part_rows: int):
    """Write only the gold rows that ``change(current rows)`` gives, log the run with their counts, and return them."""
    began = _time.time()
    rows = store.put_rows(name, schema, keys, change, part_rows)
    counts = rows.agg(F.count_if(F.col("change") == "insert"), F.count_if(F.col("change") == "update")).first()
    _log_runs(store, [_merge_row(store, name, task, "SILVER", "GOLD", "BATCH", now, began, *counts)])
    return rows


def merge_titles(store, basics, title_ratings, now, pending=None):
    return merge_into(store, "imdb_movies_incremental", incremental.IMDB_INCREMENTAL_SCHEMA,
                      lambda target: incremental.refresh_imdb_movies(target, basics, title_ratings, now, flags=True),
                      "refresh_imdb_movies", "BRONZE_IMDB", now, pending=pending)


def merge_metadata(store, metadata, now, pending=None):
    return merge_into(store, "movies_metadata_incremental", incremental.METADATA_INCREMENTAL_SCHEMA,
                      lambda target: incremental.refresh_catalog_metadata(target, metadata, now, flags=True),
                      "refresh_catalog_metadata", "BRONZE_CATALOGUE", now, pending=pending)


def merge_ratings(store, movies, ratings, now, pending=None):
    return merge_into(store, "movielens_ratings_incremental", incremental.RATINGS_TABLE_SCHEMA,
                      lambda target: incremental.refresh_ratings_aggregate(target, movies, ratings, now, flags=True),
                      "refresh_ratings_aggregate", "BRONZE_MOVIELENS", now, pending=pending)


def merge_popularity(store, titles, rated, metadata, now, pending=None):
    return merge_into(store, "movie_popularity", incremental.POPULARITY_SCHEMA,
                      lambda target: incremental.merge_movie_popularity(target, titles, rated, metadata, now, flags=True),
                      "merge_movie_popularity", "SILVER", now, "GOLD", pending=pending)


def merge_financials(store, metadata, now, pending=None):
    return merge_into(store, "financial_performance", incremental.FINANCIAL_SCHEMA,
                      lambda target: incremental.merge_financial_performance(target, metadata, now, flags=True),
                      "merge_financial_performance", "SILVER", now, "GOLD", pending=pending)


def merge_genre_years(store, financials, now, pending=None):
    return merge_into(store, "genre_year_financials", incremental.GENRE_YEAR_SCHEMA,
                      lambda target: incremental.merge_genre_year_financials(target, financials, now, flags=True),
                      "merge_genre_year_financials", "GOLD", now, "GOLD", pending=pending)


def refresh_imdb_movies(spark, root, now=DEFAULT_NOW, store=None, pending=None):
    t = _t(spark, root)
    return merge_titles(_store(spark, store), t.title_basics, t.title_ratings, now, pending)


def refresh_catalog_metadata(spark, root, now=DEFAULT_NOW, store=None, pending=None):
    return merge_metadata(_store(spark, store), _t(spark, root).movies_metadata, now, pending)


def refresh_ratings_aggregate(spark, root, now=DEFAULT_NOW, store=None, pending=None):
    t = _t(spark, root)
    merged = merge_ratings(_store(spark, store), t.movies, t.ratings, now, pending)
    return merged.drop(*incremental.RUNNING_TOTALS)


def merge_movie_popularity(spark, root, now=DEFAULT_NOW, store=None):
    store = _store(spark, store)
    inputs = [_stored(store, name, lambda: refresh(spark, root, now, store)) for name, refresh in (
        ("imdb_movies_incremental", refresh_imdb_movies), ("movielens_ratings_incremental", refresh_ratings_aggregate),
        ("movies_metadata_incremental", refresh_catalog_metadata))]
    return merge_popularity(store, *inputs, now)


def merge_financial_performance(spark, root, now=DEFAULT_NOW, store=None):
    store = _store(spark, store)
    metadata = _stored(store, "movies_metadata_incremental", lambda: refresh_catalog_metadata(spark, root, now, store))
    return merge_financials(store, metadata, now)


def merge_genre_year_financials(spark, root, now=DEFAULT_NOW, store=None):
    store = _store(spark, store)
    financials = _stored(store, "financial_performance", lambda: merge_financial_performance(spark, root, now, store))
    return merge_genre_years(store, financials, now)


def title_ratings_changes(spark, root):
    t = _t(spark, root)
    return incremental.title_ratings_changes(t.title_ratings, t.title_ratings_next)


def merge_audit(spark, root, t1=DEFAULT_NOW, t2=DEFAULT_NOW + _dt.timedelta(hours=1), store=None):
    """Refresh the keyed IMDb table from yesterday's ratings, then from today's, and count
    what the second merge inserted, updated and deleted (appended to the audit trail)."""
    store = _store(spark, store)
    t = _t(spark, root)
    before = merge_titles(store, t.title_basics, t.title_ratings, t1)
    after = merge_titles(store, t.title_basics, t.title_ratings_next, t2)
    audit = incremental.merge_audit(before, after)
    store.append("audit_trail", audit.select(F.lit("MERGE").alias("action"), F.lit("TABLE").alias("object_type"),
                                             F.lit("SILVER.IMDB_MOVIES_INCREMENTAL").alias("object_name"),
                                             "*", ts_literal(t2).alias("executed_at")))
    return audit


def safe_merge_imdb(spark, root, now=DEFAULT_NOW, store=None):
    """The change-driven IMDb merge with repeated keys treated as an error: on failure the
    target stays as it was and one CDC dead-letter row is queued and returned."""
    store = _store(spark, store)
    t = _t(spark, root)
    name = "imdb_movies_incremental"
    failures = spark.createDataFrame([], deadletter.CDC_SCHEMA)
    try:
        source = incremental.imdb_source(t.title_basics, t.title_ratings)
        merge_into(store, name, incremental.IMDB_INCREMENTAL_SCHEMA,
                   lambda target: upsert(target, source, ["tconst"], now=now, flags=True,
                                         update=["title", "genres", "release_year", "runtime", "imdb_rating", "numvotes"]),
                   "safe_merge_imdb", "BRONZE_IMDB", now, task_type="CDC")
    except Exception as err:  # any failure leaves the earlier version current
        code = "DUPLICATE_KEY" if isinstance(err, DuplicateKeyError) else type(err).__name__.upper()
        message = str(err) or type(err).__name__
        failures = deadletter.cdc_failure_row(spark, "STREAM_TITLE_BASICS", "SILVER.IMDB_MOVIES_INCREMENTAL",
                                              "MERGE", code, message, now)
        enqueue(store, "CDC", failures.select(*deadletter.CDC_SCHEMA_COLUMNS))
        log_error(spark, "safe_merge_imdb", code, message, "CRITICAL", "BRONZE_IMDB", now, store)
    return failures.select("stream_name", "target_table", "cdc_action", "error_code", "error_message",
                           "failure_timestamp", "retry_count", "max_retries", "reprocessed")


# --- quality checks ------------------------------------------------------------------------------

def _raw(spark, root):
    t = _t(spark, root)
    return {name: t[name] for name in quality.CHECKED_TABLES}


def check_completeness(spark, root):
    return quality.check_completeness(_raw(spark, root))


def check_keys(spark, root):
    return quality.check_keys(_raw(spark, root))


def check_references(spark, root):
    return quality.check_references(_raw(spark, root))


def check_ranges(spark, root, now=DEFAULT_NOW):
    return quality.check_ranges(_raw(spark, root), now)


def _stored_tables(spark, root, store):
    """name -> (table, schema, source system) of the raw tables and of those that `store` maintains."""
    t = _t(spark, root)
    tables = {name: (t[name], schema, system) for name, (schema, system) in catalog.RAW_LAYOUT.items()}
    if store:
        for schema, name in (full.lower().split(".") for full in catalog.MAINTAINED | catalog.OTHERS):
            if store.exists(name):
                tables[name] = (store.read(name), schema.upper(), "PIPELINE")
        for schema, name in (full.lower().split(".") for full in catalog.LOGS):
            if (log := store.appended(name)) is not None:
                tables[name] = (log, schema.upper(), "PIPELINE")
    return tables


def table_stats(spark, root, store=None):
    return catalog.table_stats(_stored_tables(spark, root, store))


def check_freshness(spark, root, now=DEFAULT_NOW, store=None):
    """Grades the raw tables and, with a store, the analytics tables."""
    tables = {name: of for name, of in _stored_tables(spark, root, store).items() if of[1].startswith(("BRONZE", "GOLD"))}
    return quality.check_freshness(catalog.table_stats(tables), now)


def run_quality_tests(spark, root, now=DEFAULT_NOW, store=None):
    """Run the checks, expire logged results older than 7 days, log this run, return its rows."""
    store = _store(spark, store)
    fresh = quality.stamp_results(quality.all_checks(_raw(spark, root), now), now)
    # A run repeated for the same moment replaces its earlier results.
    written = store.update("test_results", quality.LOGGED_SCHEMA, lambda log: quality.expire_results(
        log.where(F.col("executed_at") != ts_literal(now)), now).unionByName(fresh))
    this_run = written.where(F.col("executed_at") == ts_literal(now))
    return quality.run_summary(this_run)


# --- dead-letter queues --------------------------------------------------------------------------

QUEUE_TABLES = {
    "INGESTION": ("dlq_ingestion_failures", deadletter.INGESTION_SCHEMA),
    "TRANSFORMATION": ("dlq_transformation_failures", deadletter.TRANSFORMATION_SCHEMA),
    "CDC": ("dlq_cdc_failures", deadletter.CDC_SCHEMA),
    "DATA_QUALITY": ("dlq_dq_rejects", deadletter.DQ_SCHEMA),
}


def read_queue(store: TableStore, queue: str):
    """The current rows of a dead-letter queue (a versioned table, so flags can be rewritten)."""
    name, schema = QUEUE_TABLES[queue]
    return store.read(name, schema)


def enqueue(store: TableStore, queue: str, candidates):
    """Add candidates not queued yet as the queue's next version; returns how many were added
    (observed while the version is written)."""
    name, schema = QUEUE_TABLES[queue]
    counted = []

    def added(current):
        # Columns a candidate does not carry (e.g. resolution stamps) start as nulls.
        conformed = candidates.select(*[
            (F.col(f.name) if f.name in candidates.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in current.schema.fields])
        obs = Observation(f"enqueue_{name}_{uuid.uuid4().hex}")
        counted[:] = [obs]
        return current.unionByName(deadletter.new_rows(conformed, current).observe(obs, F.count(F.lit(1)).alias("n")))

    store.update(name, schema, added)
    return int(counted[0].get.get("n", 0))


def rewrite_queue(store: TableStore, queue: str, change):
    """Replace a queue by ``change(its rows)`` (flags changed); returns the written queue."""
    return store.update(*QUEUE_TABLES[queue], change)


def reprocess_ingestion_queue(store: TableStore, target_table: str, now=DEFAULT_NOW):
    """Mark the table's pending ingestion rows reprocessed (attempt + 1) and rewrite the queue."""
    return rewrite_queue(store, "INGESTION", lambda rows: deadletter.reprocess_ingestion(rows, target_table, now))


def reprocess_cdc_queue(store: TableStore, now=DEFAULT_NOW):
    """Advance CDC retries and rewrite the queue."""
    return rewrite_queue(store, "CDC", lambda rows: deadletter.reprocess_cdc(rows, now))


TRANSFORMATION_ROW = ["dlq_id", "source_table", "target_table", "transformation_step", "failure_reason",
                      "rejected_record", "primary_key_value", "failure_timestamp", "reprocessed"]
DQ_ROW = ["dlq_id", "source_table", "test_name", "test_category", "failure_reason", "rejected_record",
          "primary_key_value", "failure_timestamp", "resolved"]


def quarantine_metadata_rows(spark, root, now=DEFAULT_NOW, store=None):
    """Queue the catalogue rows cleaning drops; returns them (the queue also keeps resolution columns)."""
    store = _store(spark, store)
    rows = deadletter.quarantine_metadata(_t(spark, root).movies_metadata, now)
    enqueue(store, "TRANSFORMATION", rows)
    return rows.select(*TRANSFORMATION_ROW)


def quarantine_title_rows(spark, root, now=DEFAULT_NOW, store=None):
    store = _store(spark, store)
    rows = deadletter.quarantine_imdb(_t(spark, root).title_basics, now)
    enqueue(store, "TRANSFORMATION", rows)
    return rows.select(*TRANSFORMATION_ROW)


def quarantine_orphan_ratings(spark, root, now=DEFAULT_NOW, store=None):
    store = _store(spark, store)
    t = _t(spark, root)
    rows = deadletter.quarantine_orphans(t.ratings, t.movies, now)
    enqueue(store, "DATA_QUALITY", rows)
    return rows.select(*DQ_ROW)


def quarantine_rating_outliers(spark, root, now=DEFAULT_NOW, store=None):
    store = _store(spark, store)
    rows = deadletter.quarantine_out_of_range(_t(spark, root).title_ratings, now)
    enqueue(store, "DATA_QUALITY", rows)
    return rows.select(*DQ_ROW)


def process_dead_letters(spark, root, now=DEFAULT_NOW, store=None):
    """One sweep: quarantine metadata, title, orphan-rating and out-of-range rows, then
    advance CDC retries.  Returns rows added per queue (0 on a repeated sweep)."""
    store = _store(spark, store)
    t = _t(spark, root)
    transformation = (deadletter.quarantine_metadata(t.movies_metadata, now)
                      .unionByName(deadletter.quarantine_imdb(t.title_basics, now)))
    dq = (deadletter.quarantine_orphans(t.ratings, t.movies, now)
          .unionByName(deadletter.quarantine_out_of_range(t.title_ratings, now)))
    added_t = enqueue(store, "TRANSFORMATION", transformation)
    added_q = enqueue(store, "DATA_QUALITY", dq)
    reprocess_cdc_queue(store, now)
    return spark.createDataFrame([("TRANSFORMATION", added_t), ("DATA_QUALITY", added_q)],
                                 "queue string, rows_added bigint")


# --- monitoring over the run log -------------------------------------------------------------------

def alert_task_failure(spark, root, now=DEFAULT_NOW):
    return monitoring.alert_task_failure(_t(spark, root).run_log, now)


def alert_usage_spike(spark, root, now=DEFAULT_NOW):
    return monitoring.alert_usage_spike(_t(spark, root).run_log, now)


def close_runs(spark, root, now=DEFAULT_NOW, store: TableStore | None = None):
    """Store the run log with the root task's open runs closed; returns its runs and their times."""
    closed = _store(spark, store).commit("run_log", monitoring.close_runs(_t(spark, root).run_log, now))
    return closed.select("execution_id", "task_name", "status", "execution_start", "execution_end", "duration_seconds")


def sla_status(spark, root, now=DEFAULT_NOW):
    return monitoring.sla_status(_t(spark, root).run_log, now)


def usage_today(spark, root, now=_dt.datetime(2025, 6, 30, 23, 30, 0)):
    return monitoring.usage_today(_t(spark, root).run_log, now)


def recent_runs(spark, root):
    return monitoring.recent_runs(_t(spark, root).run_log)


# --- catalog --------------------------------------------------------------------------------------

def layer_totals(spark, root, store=None):
    return catalog.layer_totals(table_stats(spark, root, store))


def lineage_metrics(spark, root, store=None):
    return catalog.lineage_metrics(catalog.lineage_edges(spark), table_stats(spark, root, store))


def data_dictionary(spark, root, store=None):
    tables = {name: (df, schema) for name, (df, schema, _) in _stored_tables(spark, root, store).items()}
    known = catalog.registry_rows({f"{schema}.{name.upper()}": df.columns for name, (df, schema) in tables.items()})
    return catalog.data_dictionary(catalog.column_rows(spark, tables), spark.createDataFrame(known, catalog.REGISTRY_SCHEMA))


def project_overview(spark, root, store=None):
    return catalog.project_overview(catalog.lineage_edges(spark), table_stats(spark, root, store), len(LANDING_ROUTES),
                                    len(catalog.STREAMS))


def validate_contracts(spark, root):
    t = _t(spark, root)
    return catalog.validate_contracts(t.title_basics, t.title_ratings, t.ratings, t.movies_metadata)


# --- change-driven streams ------------------------------------------------------------------------

def _stream_of(spark, root, table):
    return inserted_rows(spark, root, BRONZE_SCHEMAS[table], glob=f"{table}.parquet")


def _logged_fold(store, name, schema, task, source_schema, now):
    """Commits a stream's batches with a run-log row each."""
    return lambda change, writer, batch: merge_into(store, name, schema, change, task, source_schema, now, task_type="CDC",
                                                    writer=writer, batch=batch)


def cdc_imdb_stream(spark, root, now=DEFAULT_NOW, store=None, checkpoint=None):
    """Fold inserted title rows (a fresh start delivers all) into the keyed IMDb movie table."""
    store = _store(spark, store)
    ratings = _t(spark, root).title_ratings
    name, schema = "imdb_movies_incremental", incremental.IMDB_INCREMENTAL_SCHEMA
    stream_upsert(_stream_of(spark, root, "title_basics"), store, name, schema,
                  lambda target, batch: incremental.cdc_imdb(target, batch, ratings, now, flags=True),
                  checkpoint or f"{store.root}/_streams/cdc_imdb",
                  commit=_logged_fold(store, name, schema, "cdc_imdb_stream", "BRONZE_IMDB", now))
    return store.read(name, schema)


def cdc_metadata_stream(spark, root, now=DEFAULT_NOW, store=None, checkpoint=None):
    """Fold inserted catalogue rows into the keyed metadata table."""
    store = _store(spark, store)
    name, schema = "movies_metadata_incremental", incremental.METADATA_INCREMENTAL_SCHEMA
    stream_upsert(_stream_of(spark, root, "movies_metadata"), store, name, schema,
                  lambda target, batch: incremental.refresh_catalog_metadata(target, batch, now, flags=True),
                  checkpoint or f"{store.root}/_streams/cdc_metadata",
                  commit=_logged_fold(store, name, schema, "cdc_metadata_stream", "BRONZE_CATALOGUE", now))
    return store.read(name, schema)


def fold_ratings(stream, movies, store, now=DEFAULT_NOW, checkpoint=None):
    """Fold each batch of new ratings into the ratings table that full refreshes keep too."""
    name, schema = "movielens_ratings_incremental", incremental.RATINGS_TABLE_SCHEMA
    stream_upsert(stream, store, name, schema,
                  lambda target, batch: incremental.cdc_ratings(target, movies, batch, now, flags=True),
                  checkpoint or f"{store.root}/_streams/cdc_ratings",
                  commit=_logged_fold(store, name, schema, "cdc_ratings_stream", "BRONZE_MOVIELENS", now))
    return store.read(name, schema)


def cdc_ratings_stream(spark, root, now=DEFAULT_NOW, store=None, checkpoint=None):
    """Fold each batch of new ratings into running per-movie measures."""
    rated = fold_ratings(_stream_of(spark, root, "ratings"), _t(spark, root).movies, _store(spark, store), now, checkpoint)
    return rated.drop(*incremental.RUNNING_TOTALS)


def trending_movies(spark, root, store=None, checkpoint=None):
    """Count the stream of ratings by month and movie, each batch once, and rank every month's rises."""
    store, movies = _store(spark, store), _t(spark, root).movies
    name, schema = "movie_ratings_by_month", trending.MONTHLY_SCHEMA
    stream_upsert(_stream_of(spark, root, "ratings"), store, name, schema,
                  lambda counts, batch: trending.add_ratings(counts, batch, movies), checkpoint or f"{store.root}/_streams/{name}",
                  commit=lambda change, writer, batch: store.put_rows(name, schema, trending.MONTHLY_KEYS, change, writer=writer,
                                                                      batch=batch))
    return trending.trending_movies(store.read(name, schema))


# --- one full refresh run ----------------------------------------------------------------------------

def concurrently(*steps):
    """Run independent steps at once (each submits its own Spark jobs) and return their results."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class RunInProgress(RuntimeError):
    """Another run is open on the same store."""


OPEN_RUN_SCHEMA = "execution_id bigint, execution_start timestamp_ntz, began_at timestamp_ntz"
#: A run that has not ended after this time was killed; the next run closes it.
RUN_LIMIT = _dt.timedelta(hours=6)


@contextmanager
def root_run(store: TableStore, now):
    """Run the block as the store's only run, logged RUNNING at start and SUCCESS or FAILED, with its duration, at the end.

    The open run is the one row of a versioned table, so of two runs that start at once only one gets in.
    """
    run_id, start, began, killed = monitoring.new_id(), _moment(now), _time.time(), []

    def row(status, end=None, error=None, id=run_id, start=start):
        return monitoring.execution_row(store.spark, monitoring.ROOT_TASK, "BATCH", "ALL", "ALL", status, start, end,
                                        error_message=error, execution_id=id)

    def enter(open_runs):
        killed[:] = open_runs.collect()
        clock = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        if any(clock - r["began_at"] < RUN_LIMIT for r in killed):
            raise RunInProgress("a refresh run is still open")
        return store.spark.createDataFrame([(run_id, start, clock)], OPEN_RUN_SCHEMA)

    store.update("open_run", OPEN_RUN_SCHEMA, enter)
    _log_runs(store, [row("FAILED", start, "the run was killed", r["execution_id"], r["execution_start"]) for r in killed]
              + [row("RUNNING")])
    status, error = "SUCCESS", None
    try:
        yield
    except BaseException as err:
        status, error = "FAILED", str(err) or type(err).__name__
        raise
    finally:
        _log_runs(store, [row(status, start + _dt.timedelta(seconds=int(_time.time() - began)), error)])
        store.update("open_run", OPEN_RUN_SCHEMA, lambda open_runs: open_runs.where(F.col("execution_id") != run_id))


def refresh_all(spark, root, now=DEFAULT_NOW, store=None):
    """One refresh run: silver keyed tables, the movie dimension, popularity, financial and
    genre-year tables, then the quality checks.  Refuses to start while another run is open.

    Returns (table_name, row_count) for every table it wrote.
    """
    store = _store(spark, store)
    with root_run(store, now):
        written = _refresh(spark, root, now, store)
    return reduce(DataFrame.unionByName, [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                                          for name, df in written.items()])


def _refresh(spark, root, now, store):
    """All steps of a refresh run; returns the tables they wrote, by name."""
    # Steps run as soon as their inputs are written; independent steps run concurrently.
    pending: list = []
    im, sm, ml, dim = concurrently(
        lambda: refresh_imdb_movies(spark, root, now, store, pending),
        lambda: refresh_catalog_metadata(spark, root, now, store, pending),
        lambda: refresh_ratings_aggregate(spark, root, now, store, pending),
        lambda: dim_movies(spark, root, store))
    pop, fin = concurrently(
        lambda: merge_popularity(store, im, ml, sm, now, pending),
        lambda: merge_financials(store, sm, now, pending))
    gyf = merge_genre_years(store, fin, now, pending)
    run_quality_tests(spark, root, now, store)
    _log_runs(store, pending)
    results = store.read("test_results", quality.LOGGED_SCHEMA)

    return {"imdb_movies_incremental": im, "movies_metadata_incremental": sm,
            "movielens_ratings_incremental": ml, "dim_movies": dim, "movie_popularity": pop,
            "financial_performance": fin, "genre_year_financials": gyf, "test_results": results}
