"""Data-quality checks over the raw tables.

Every check yields result rows (test_name, test_category, table_name, column_name,
expected_value, actual_value, status, error_detail).  Each table is scanned once
for all of its checks: one aggregate computes every measure, and the result rows
are produced from that single row.  Referential checks count orphans from
per-key counts, so a large child table is combined map-side before it meets the
parent's keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstack.functions import ratio_rounded, ts_literal
from reelstack.functions.numbers import is_numeral

RESULT_COLUMNS = ["test_name", "test_category", "table_name", "column_name", "expected_value", "actual_value",
                  "status", "error_detail"]
RESULT_SCHEMA = ("test_name string, test_category string, table_name string, column_name string, "
                 "expected_value string, actual_value string, status string, error_detail string")
LOGGED_SCHEMA = "test_id string, " + RESULT_SCHEMA + ", executed_at timestamp_ntz"

# The raw tables checked for completeness, by their stored names.
CHECKED_TABLES = ("title_basics", "title_ratings", "title_principals", "name_basics", "movies_metadata",
                  "credits", "movies", "ratings", "tags", "netflix_titles")


def _row(test_name, category, table, column, expected, actual: Column, status: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(test_name).alias("test_name"), F.lit(category).alias("test_category"),
        F.lit(table).alias("table_name"), F.lit(column).cast("string").alias("column_name"),
        F.lit(expected).alias("expected_value"), actual.cast("string").alias("actual_value"),
        status.alias("status"), detail.cast("string").alias("error_detail"))


def _rows(profile: DataFrame, *rows: Column) -> DataFrame:
    return profile.select(F.inline(F.array(*rows))).select(*RESULT_COLUMNS)


def _text(c) -> Column:
    return F.col(c).cast("string")


# --- per-table measures (one scan each) --------------------------------------------------

def key_counts(df: DataFrame, key: str, measure: str | None = None) -> DataFrame:
    """One row per key value: its row count (``_n``) and, optionally, the min and max of
    `measure`.  Partial aggregation combines rows map-side, so a hot key costs little,
    and every check on the table is derived from this single aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if measure:
        aggs += [F.min(measure).alias("_lo"), F.max(measure).alias("_hi")]
    return df.groupBy(key).agg(*aggs)


def profile_keys(keys: DataFrame, key: str) -> DataFrame:
    """One row from per-key counts: rows, null keys, duplicates (rows minus distinct
    non-null keys) and, when present, the measure's min and max."""
    aggs = [F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_key"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(key)).alias("dup_key")]
    if "_lo" in keys.columns:
        aggs += [F.min("_lo").alias("lo"), F.max("_hi").alias("hi")]
    return keys.agg(*aggs)


def profile_title_basics(basics: DataFrame) -> DataFrame:
    return profile_keys(key_counts(basics, "tconst", "startyear"), "tconst")


def profile_movies(movies: DataFrame) -> DataFrame:
    return profile_keys(key_counts(movies, "movie_id"), "movie_id")


def profile_metadata(metadata: DataFrame) -> DataFrame:
    return metadata.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNotNull() & ~is_numeral("id")).alias("bad_ids"))


def profile_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("lo"), F.max(column).alias("hi"))


def profile_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


# --- check families ---------------------------------------------------------------------------
# Each family is a struct expression over a profile row; `prefix` selects the measures of one
# table when a profile row holds two tables' measures.

def count_check(table: str, prefix: str = "") -> Column:
    """COMPLETENESS: the table has rows."""
    rows = F.col(f"{prefix}rows")
    return _row("row_count_not_empty", "COMPLETENESS", table.upper(), None, "> 0", rows,
                F.when(rows > 0, "PASS").otherwise("FAIL"),
                F.when(rows <= 0, F.lit("Table is empty - data may not be loading")))


def null_key_check(table: str, column: str, prefix: str = "") -> Column:
    """COMPLETENESS: no null key."""
    n = F.col(f"{prefix}null_key")
    return _row("null_check_primary_key", "COMPLETENESS", table, column, "0", n,
                F.when(n == 0, "PASS").otherwise("FAIL"),
                F.when(n > 0, F.concat(F.lit("Found "), n.cast("string"), F.lit(f" null {column} values"))))


def castable_check(warn_at: int = 10, prefix: str = "") -> Column:
    """SCHEMA: non-null catalogue ids that are not numeric."""
    n = F.col(f"{prefix}bad_ids")
    return _row("type_cast_check", "SCHEMA", "MOVIES_METADATA", "ID", "0 non-castable", n,
                F.when(n < warn_at, "PASS").otherwise("WARN"),
                F.concat(F.lit("Found "), n.cast("string"), F.lit(" IDs that cannot cast to NUMBER")))


def unique_check(table: str, column: str, prefix: str = "") -> Column:
    """UNIQUENESS: rows equal distinct non-null keys (a null key counts as a duplicate)."""
    d = F.col(f"{prefix}dup_key")
    return _row("uniqueness_check", "UNIQUENESS", table, column, "0 duplicates", d,
                F.when(d == 0, "PASS").otherwise("FAIL"),
                F.when(d > 0, F.concat(F.lit("Found "), d.cast("string"), F.lit(f" duplicate {column} entries"))))


def reference_check(table: str, column: str, fail_at: int, detail: str, prefix: str = "") -> Column:
    """REFERENTIAL: 0 orphans PASS, fewer than `fail_at` WARN, else FAIL."""
    n = F.col(f"{prefix}orphans")
    return _row("referential_integrity", "REFERENTIAL", table, column, "0 orphans", n,
                F.when(n == 0, "PASS").when(n < fail_at, "WARN").otherwise("FAIL"),
                F.concat(F.lit("Found "), n.cast("string"), F.lit(detail)))


def range_check(table: str, column: str, lo, hi, expected: str, below: str, detail, prefix: str = "") -> Column:
    """RANGE: min and max within inclusive bounds; `below` is the status otherwise.
    `detail` is a function of the (min, max) columns."""
    mn, mx = F.col(f"{prefix}lo"), F.col(f"{prefix}hi")
    inside = (mn >= F.lit(lo)) & (mx <= F.lit(hi))
    actual = F.concat(mn.cast("string"), F.lit(" - "), mx.cast("string"))
    return _row("range_check", "RANGE", table, column, expected, actual,
                F.when(inside, "PASS").otherwise(below), detail(mn, mx, inside))


def _imdb_range(prefix: str = "") -> Column:
    return range_check("TITLE_RATINGS", "AVERAGERATING", 1.0, 10.0, "1.0 - 10.0", "FAIL",
                       lambda mn, mx, inside: F.when(~inside, F.lit("Ratings outside expected range")), prefix)


def _ml_range(prefix: str = "") -> Column:
    return range_check("RATINGS", "RATING", 0.5, 5.0, "0.5 - 5.0", "FAIL",
                       lambda mn, mx, inside: F.when(~inside, F.lit("Ratings outside expected 0.5-5.0 range")),
                       prefix)


def _year_range(year: int, prefix: str = "") -> Column:
    return range_check("TITLE_BASICS", "STARTYEAR", 1880, year + 5, f"1880 - {year}", "WARN",
                       lambda mn, mx, inside: F.concat(F.lit("Year range: "), mn.cast("string"), F.lit(" to "),
                                                       mx.cast("string")), prefix)


def row_count_rows(profile: DataFrame, table: str) -> DataFrame:
    return _rows(profile, count_check(table))


def null_key_rows(profile: DataFrame, table: str, column: str) -> DataFrame:
    return _rows(profile, null_key_check(table, column))


def castable_rows(profile: DataFrame, warn_at: int = 10) -> DataFrame:
    return _rows(profile, castable_check(warn_at))


def unique_rows(profile: DataFrame, table: str, column: str) -> DataFrame:
    return _rows(profile, unique_check(table, column))


def orphan_count(child_keys: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """One row ``orphans``: child rows whose key has no parent row (null keys included).

    Both sides are per-key counts (`key_counts`), so a hot key is one row in the
    anti join, not millions.
    """
    parents = parent_keys.select(key).where(F.col(key).isNotNull())
    return child_keys.join(parents, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans"))


def reference_rows(orphans: DataFrame, table: str, column: str, fail_at: int, detail: str) -> DataFrame:
    return _rows(orphans, reference_check(table, column, fail_at, detail))


# --- the check groups -----------------------------------------------------------------------

class Profiles:
    """The per-table aggregates the separate check groups read, each built once on first use.
    (`all_checks` instead derives every check from one projection per profile.)"""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def basics_keys(self):
        return self._get("basics_keys", lambda: key_counts(self.tables["title_basics"], "tconst", "startyear"))

    @property
    def movies_keys(self):
        return self._get("movies_keys", lambda: key_counts(self.tables["movies"], "movie_id"))

    @property
    def ratings_keys(self):
        return self._get("ratings_keys", lambda: key_counts(self.tables["ratings"], "movie_id", "rating"))

    @property
    def principals_keys(self):
        return self._get("principals_keys", lambda: key_counts(self.tables["title_principals"], "tconst"))

    @property
    def basics(self):
        return self._get("basics", lambda: profile_keys(self.basics_keys, "tconst"))

    @property
    def movies(self):
        return self._get("movies", lambda: profile_keys(self.movies_keys, "movie_id"))

    @property
    def ratings(self):
        return self._get("ratings", lambda: profile_keys(self.ratings_keys, "movie_id"))

    @property
    def principals(self):
        return self._get("principals", lambda: profile_keys(self.principals_keys, "tconst"))

    @property
    def metadata(self):
        return self._get("metadata", lambda: profile_metadata(self.tables["movies_metadata"]))

    @property
    def title_ratings(self):
        return self._get("title_ratings", lambda: profile_range(self.tables["title_ratings"], "averagerating"))

    def rows(self, name: str) -> DataFrame:
        known = {"title_basics": "basics", "movies": "movies", "ratings": "ratings",
                 "title_principals": "principals", "movies_metadata": "metadata", "title_ratings": "title_ratings"}
        if name in known:
            return getattr(self, known[name])
        return self._get(f"rows_{name}", lambda: profile_rows(self.tables[name]))


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_completeness(tables: dict[str, DataFrame], profiles: Profiles | None = None) -> DataFrame:
    """Every raw table non-empty, and no null key in title dumps and the movie list."""
    p = profiles or Profiles(tables)
    return _union([row_count_rows(p.rows(name), name) for name in CHECKED_TABLES]
                  + [null_key_rows(p.basics, "TITLE_BASICS", "TCONST"), null_key_rows(p.movies, "MOVIES", "MOVIE_ID")])


def check_keys(tables: dict[str, DataFrame], profiles: Profiles | None = None) -> DataFrame:
    """Non-numeric catalogue ids; duplicate keys in title dumps and the movie list."""
    p = profiles or Profiles(tables)
    return _union([castable_rows(p.metadata), unique_rows(p.basics, "TITLE_BASICS", "TCONST"),
                   unique_rows(p.movies, "MOVIES", "MOVIE_ID")])


def check_references(tables: dict[str, DataFrame], profiles: Profiles | None = None) -> DataFrame:
    """Ratings whose movie is missing (limit 100) and credits whose title is missing (limit 1000)."""
    p = profiles or Profiles(tables)
    return _union([
        reference_rows(orphan_count(p.ratings_keys, p.movies_keys, "movie_id"), "RATINGS → MOVIES", "MOVIE_ID",
                       100, " ratings referencing non-existent MOVIE_IDs"),
        reference_rows(orphan_count(p.principals_keys, p.basics_keys, "tconst"), "TITLE_PRINCIPALS → TITLE_BASICS",
                       "TCONST", 1000, " principals referencing non-existent titles")])


def check_ranges(tables: dict[str, DataFrame], now, profiles: Profiles | None = None) -> DataFrame:
    """IMDb ratings 1.0-10.0 and ratings-site ratings 0.5-5.0 (FAIL), start years 1880 to
    the year of `now` + 5 (WARN).  With no values the status is FAIL or WARN, detail null."""
    p = profiles or Profiles(tables)
    year = (now if isinstance(now, (_dt.date, _dt.datetime)) else _dt.datetime.fromisoformat(str(now))).year
    return _union([_rows(p.title_ratings, _imdb_range()), _rows(p.ratings, _ml_range()),
                   _rows(p.basics, _year_range(year))])


def check_freshness(stats: DataFrame, now) -> DataFrame:
    """FRESHNESS per table from its last change time: <= 7 days PASS, <= 30 WARN, else FAIL."""
    days = F.datediff(F.to_date(ts_literal(now)), F.to_date("last_altered"))
    return stats.select(
        F.lit("freshness_check").alias("test_name"), F.lit("FRESHNESS").alias("test_category"),
        F.upper("table_name").alias("table_name"), F.lit(None).cast("string").alias("column_name"),
        F.lit("<= 7 days").alias("expected_value"), days.cast("string").alias("actual_value"),
        F.when(days <= 7, "PASS").when(days <= 30, "WARN").otherwise("FAIL").alias("status"),
        F.when(days > 7, F.concat(F.lit("Last change "), days.cast("string"), F.lit(" days ago")))
        .alias("error_detail"))


def _paired_profile(parent_keys: DataFrame, child_keys: DataFrame, key: str, p: str, c: str) -> DataFrame:
    """One row of measures for a parent table and a child table that references it, from
    a full outer join of their per-key counts (both already partitioned by the key, so
    the join adds no shuffle).  Null keys never match, so they stay unmatched rows."""
    par = parent_keys.select(*[F.col(x).alias(f"{p}{x}") for x in parent_keys.columns])
    chi = child_keys.select(*[F.col(x).alias(f"{c}{x}") for x in child_keys.columns])
    j = par.join(chi, par[f"{p}{key}"] == chi[f"{c}{key}"], "full_outer")
    has_p, has_c = F.col(f"{p}_n").isNotNull(), F.col(f"{c}_n").isNotNull()
    aggs = [
        F.coalesce(F.sum(f"{p}_n"), F.lit(0)).alias(f"{p}rows"),
        F.coalesce(F.sum(F.when(has_p & F.col(f"{p}{key}").isNull(), F.col(f"{p}_n"))), F.lit(0)).alias(f"{p}null_key"),
        (F.coalesce(F.sum(f"{p}_n"), F.lit(0)) - F.count_if(has_p & F.col(f"{p}{key}").isNotNull()))
        .alias(f"{p}dup_key"),
        F.coalesce(F.sum(f"{c}_n"), F.lit(0)).alias(f"{c}rows"),
        F.coalesce(F.sum(F.when(has_c & ~has_p, F.col(f"{c}_n"))), F.lit(0)).alias(f"{c}orphans"),
    ]
    for side in (p, c):
        if f"{side}_lo" in j.columns:
            aggs += [F.min(f"{side}_lo").alias(f"{side}lo"), F.max(f"{side}_hi").alias(f"{side}hi")]
    return j.agg(*aggs)


def all_checks(tables: dict[str, DataFrame], now) -> DataFrame:
    """Completeness, key, referential and range checks, each table scanned exactly once.

    Title dumps and credits share one profile row, as do the movie list and the
    ratings (a full outer join of their per-key counts); the other tables get one
    aggregate each.  Every profile feeds a single projection that emits all of its
    check rows, so no aggregate is computed twice.
    """
    year = (now if isinstance(now, (_dt.date, _dt.datetime)) else _dt.datetime.fromisoformat(str(now))).year
    titles = _paired_profile(key_counts(tables["title_basics"], "tconst", "startyear"),
                             key_counts(tables["title_principals"], "tconst"), "tconst", "b_", "p_")
    movies = _paired_profile(key_counts(tables["movies"], "movie_id"),
                             key_counts(tables["ratings"], "movie_id", "rating"), "movie_id", "m_", "r_")
    parts = [
        _rows(titles, count_check("title_basics", "b_"), null_key_check("TITLE_BASICS", "TCONST", "b_"),
              unique_check("TITLE_BASICS", "TCONST", "b_"), _year_range(year, "b_"),
              count_check("title_principals", "p_"),
              reference_check("TITLE_PRINCIPALS → TITLE_BASICS", "TCONST", 1000,
                              " principals referencing non-existent titles", "p_")),
        _rows(movies, count_check("movies", "m_"), null_key_check("MOVIES", "MOVIE_ID", "m_"),
              unique_check("MOVIES", "MOVIE_ID", "m_"), count_check("ratings", "r_"),
              reference_check("RATINGS → MOVIES", "MOVIE_ID", 100, " ratings referencing non-existent MOVIE_IDs",
                              "r_"), _ml_range("r_")),
        _rows(profile_metadata(tables["movies_metadata"]), count_check("movies_metadata"), castable_check()),
        _rows(profile_range(tables["title_ratings"], "averagerating"), count_check("title_ratings"), _imdb_range()),
    ]
    parts += [_rows(profile_rows(tables[name]), count_check(name))
              for name in ("name_basics", "credits", "tags", "netflix_titles")]
    return _union(parts)


def stamp_results(results: DataFrame, now) -> DataFrame:
    """Results as logged rows: executed_at `now` and a stable id per (check, table, time)."""
    executed = ts_literal(now)
    return results.select(
        F.sha2(F.concat_ws("|", "test_name", "table_name", F.coalesce("column_name", F.lit("")),
                           executed.cast("string")), 256).alias("test_id"),
        *RESULT_COLUMNS, executed.alias("executed_at"))


def expire_results(log: DataFrame, now, days: int = 7) -> DataFrame:
    """The results log without rows executed more than `days` days before `now`."""
    limit = (now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))) - _dt.timedelta(days=days)
    return log.where(F.col("executed_at") >= ts_literal(limit))


def run_summary(results: DataFrame) -> DataFrame:
    """This run's results: test_name, table_name, status, detail ('OK' when none), by status descending."""
    return results.select("test_name", "table_name", "status",
                          F.coalesce("error_detail", F.lit("OK")).alias("detail")).orderBy(
        F.col("status").desc(), F.col("test_name"), F.col("table_name"))


def dq_summary(log: DataFrame, now) -> DataFrame:
    """Per category over the last 24 hours: tests, passed, failed, warnings, pass rate (1 dp)."""
    since = (now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))) - _dt.timedelta(hours=24)
    return (log.where(F.col("executed_at") >= ts_literal(since))
            .groupBy("test_category").agg(
                F.count(F.lit(1)).alias("total_tests"),
                F.count_if(F.col("status") == "PASS").alias("passed"),
                F.count_if(F.col("status") == "FAIL").alias("failed"),
                F.count_if(F.col("status") == "WARN").alias("warnings"))
            .withColumn("pass_rate", ratio_rounded(F.col("passed") * 100, F.col("total_tests"), 1)))


def dq_recent_failures(log: DataFrame, now) -> DataFrame:
    """FAIL results of the last 24 hours, newest first."""
    since = (now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))) - _dt.timedelta(hours=24)
    return (log.where((F.col("status") == "FAIL") & (F.col("executed_at") >= ts_literal(since)))
            .select("test_name", "table_name", "column_name", "error_detail", "executed_at")
            .orderBy(F.col("executed_at").desc(), "test_name", "table_name"))


def _count_row_sql(table: str) -> str:
    return (f"SELECT 'row_count_not_empty' AS test_name, 'COMPLETENESS' AS test_category, '{table.upper()}' AS "
            f"table_name, CAST(NULL AS VARCHAR) AS column_name, '> 0' AS expected_value, "
            f"CAST(count(*) AS VARCHAR) AS actual_value, CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END AS status,"
            f" CASE WHEN count(*) = 0 THEN 'Table is empty - data may not be loading' END AS error_detail "
            f"FROM {table}")


def _null_key_sql(table: str, column: str, label: str) -> str:
    n = f"count(*) FILTER (WHERE {column} IS NULL)"
    return (f"SELECT 'null_check_primary_key', 'COMPLETENESS', '{table.upper()}', '{label}', '0', "
            f"CAST({n} AS VARCHAR), CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END, "
            f"CASE WHEN {n} > 0 THEN 'Found ' || {n} || ' null {label} values' END FROM {table}")


CHECK_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    [_count_row_sql(t) for t in CHECKED_TABLES]
    + [_null_key_sql("title_basics", "tconst", "TCONST"), _null_key_sql("movies", "movie_id", "MOVIE_ID")])


def _unique_sql(table: str, column: str, label: str) -> str:
    d = f"(count(*) - count(DISTINCT {column}))"
    return (f"SELECT 'uniqueness_check', 'UNIQUENESS', '{table.upper()}', '{label}', '0 duplicates', "
            f"CAST({d} AS VARCHAR), CASE WHEN {d} = 0 THEN 'PASS' ELSE 'FAIL' END, "
            f"CASE WHEN {d} > 0 THEN 'Found ' || {d} || ' duplicate {label} entries' END FROM {table}")


_BAD_IDS = ("count(*) FILTER (WHERE id IS NOT NULL AND NOT coalesce(regexp_matches(id, "
            "'^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$'), false))")

CHECK_KEYS_SQL = f"""
SELECT 'type_cast_check' AS test_name, 'SCHEMA' AS test_category, 'MOVIES_METADATA' AS table_name, 'ID' AS column_name,
       '0 non-castable' AS expected_value, CAST({_BAD_IDS} AS VARCHAR) AS actual_value,
       CASE WHEN {_BAD_IDS} < 10 THEN 'PASS' ELSE 'WARN' END AS status,
       'Found ' || {_BAD_IDS} || ' IDs that cannot cast to NUMBER' AS error_detail
FROM movies_metadata
UNION ALL {_unique_sql("title_basics", "tconst", "TCONST")}
UNION ALL {_unique_sql("movies", "movie_id", "MOVIE_ID")}
"""


def _orphans_sql(child: str, parent: str, key: str, table: str, column: str, limit: int, detail: str) -> str:
    n = f"(SELECT count(*) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key}))"
    return (f"SELECT 'referential_integrity' AS test_name, 'REFERENTIAL' AS test_category, '{table}' AS table_name, "
            f"'{column}' AS column_name, '0 orphans' AS expected_value, CAST({n} AS VARCHAR) AS actual_value, "
            f"CASE WHEN {n} = 0 THEN 'PASS' WHEN {n} < {limit} THEN 'WARN' ELSE 'FAIL' END AS status, "
            f"'Found ' || {n} || '{detail}' AS error_detail")


CHECK_REFERENCES_SQL = (
    _orphans_sql("ratings", "movies", "movie_id", "RATINGS → MOVIES", "MOVIE_ID", 100,
                 " ratings referencing non-existent MOVIE_IDs")
    + "\nUNION ALL\n"
    + _orphans_sql("title_principals", "title_basics", "tconst", "TITLE_PRINCIPALS → TITLE_BASICS", "TCONST", 1000,
                   " principals referencing non-existent titles"))

CHECK_RANGES_SQL = """
SELECT 'range_check' AS test_name, 'RANGE' AS test_category, 'TITLE_RATINGS' AS table_name,
       'AVERAGERATING' AS column_name, '1.0 - 10.0' AS expected_value,
       CAST(min(averagerating) AS VARCHAR) || ' - ' || CAST(max(averagerating) AS VARCHAR) AS actual_value,
       CASE WHEN min(averagerating) >= 1 AND max(averagerating) <= 10 THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN NOT (min(averagerating) >= 1 AND max(averagerating) <= 10) THEN 'Ratings outside expected range' END
           AS error_detail
FROM title_ratings
UNION ALL
SELECT 'range_check', 'RANGE', 'RATINGS', 'RATING', '0.5 - 5.0',
       CAST(min(rating) AS VARCHAR) || ' - ' || CAST(max(rating) AS VARCHAR),
       CASE WHEN min(rating) >= 0.5 AND max(rating) <= 5 THEN 'PASS' ELSE 'FAIL' END,
       CASE WHEN NOT (min(rating) >= 0.5 AND max(rating) <= 5) THEN 'Ratings outside expected 0.5-5.0 range' END
FROM ratings
UNION ALL
SELECT 'range_check', 'RANGE', 'TITLE_BASICS', 'STARTYEAR', '1880 - 2025',
       CAST(min(startyear) AS VARCHAR) || ' - ' || CAST(max(startyear) AS VARCHAR),
       CASE WHEN min(startyear) >= 1880 AND max(startyear) <= 2030 THEN 'PASS' ELSE 'WARN' END,
       'Year range: ' || CAST(min(startyear) AS VARCHAR) || ' to ' || CAST(max(startyear) AS VARCHAR)
FROM title_basics
"""
