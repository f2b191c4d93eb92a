"""Small hand-built inputs for each threshold, null rule and tie rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstack.functions import genre_names, hour_boundaries, ratio_rounded, split_tokens, ts_literal, whole_number
from reelstack.operators.keys import dense_sequence, exact_median_units
from reelstack.plans import deadletter, incremental, insights, marts, monitoring, quality, silver, star
from reelstack.tables import BRONZE_SCHEMAS

NOW = dt.datetime(2025, 7, 1, 0, 0, 0)


def metadata_rows(spark, rows):
    """Catalogue rows from (id, title, budget, revenue, genres, runtime, release_date); other columns null."""
    cols = [c.split(" ")[0] for c in BRONZE_SCHEMAS["movies_metadata"].split(", ")]
    out = []
    for r in rows:
        d = dict(zip(["id", "title", "budget", "revenue", "genres", "runtime", "release_date"], r))
        out.append(tuple(d.get(c) for c in cols))
    return spark.createDataFrame(out, BRONZE_SCHEMAS["movies_metadata"])


def test_whole_number_parsing(spark):
    df = spark.createDataFrame([(" 12",), ("81.0",), ("81.5",), ("-2.5",), ("1e5",), ("1997-08-20",), ("/a.jpg",),
                                (None,), ("",)], "s string")
    got = [r[0] for r in df.select(whole_number("s")).collect()]
    assert got == [12, 81, 82, -3, None, None, None, None, None]


def test_clean_metadata_keeps_numeric_id_with_title(spark):
    raw = metadata_rows(spark, [("1", "A", "0", "0", None, "81.0", "1995"), ("1997-08-20", "B", None, None, None,
                                None, None), ("2", None, None, None, None, None, None),
                                (None, "C", None, None, None, None, None), ("3", "D", "/a.jpg", "5", None, None,
                                "2001-02-03")])
    clean = silver.clean_movies_metadata(raw).orderBy("movie_id").collect()
    assert [(r.movie_id, r.title) for r in clean] == [(1, "A"), (3, "D")]
    assert clean[0].runtime == 81 and clean[0].release_date is None and clean[0].release_year is None
    assert clean[1].budget is None and clean[1].release_date == dt.date(2001, 2, 3)
    reasons = sorted(r.failure_reason for r in deadletter.quarantine_metadata(raw, NOW).collect())
    assert reasons == ["NULL title", "Non-numeric ID: 1997-08-20", "Unknown failure"]


def test_genre_names_tolerates_quotes_and_rejects_malformed(spark):
    df = spark.createDataFrame([("[{'id': 1, 'name': 'A'}]",), ('[{"id": 2, "name": "B"}]',), ("[]",), (None,),
                                ("[{'id': 1}]",), ("[{'id': 18, 'name': 'Dr",), ("{'id': 1, 'name': 'A'}",)],
                               "g string")
    got = [r[0] for r in df.select(genre_names("g")).collect()]
    assert got == [["A"], ["B"], [], None, [None], None, None]


def test_rank_ties(spark):
    raw = metadata_rows(spark, [(str(i), f"t{i}", "1", "1", f"[{{'id': {i}, 'name': '{g}'}}]", "90", None)
                                for i, g in enumerate(["X", "Y", "Z"])])
    raw = raw.withColumn("vote_count", F.when(F.col("id") == "2", "5").otherwise("10"))
    ranks = {r.genre: r.genre_popularity_rank
             for r in marts.genre_performance(silver.clean_movies_metadata(raw)).collect()}
    assert ranks == {"X": 1, "Y": 1, "Z": 3}


def test_financial_ratios_round_exactly(spark):
    raw = metadata_rows(spark, [("1", "A", "100", "250", None, None, None), ("2", "B", "0", "250", None, None, None),
                                ("3", "C", "3", "1", None, None, None)])
    rows = {r.movie_id: r for r in marts.movie_financials(silver.clean_movies_metadata(raw)).collect()}
    assert set(rows) == {1, 3}
    assert (rows[1].profit, rows[1].roi, rows[1].revenue_to_budget_ratio, rows[1].profit_margin) == (150, 150.0, 2.5,
                                                                                                       60.0)
    assert rows[3].roi == -66.67 and rows[3].profit_margin == -200.0


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 40), (-1, 40), (5, 2), (-5, 2), (1, 3)], "n long, d long")
    assert [r[0] for r in df.select(ratio_rounded("n", "d", 1)).collect()] == [0.0, -0.0, 2.5, -2.5, 0.3]
    assert [r[0] for r in df.select(ratio_rounded("n", "d", 0)).collect()] == [0.0, -0.0, 3.0, -3.0, 0.0]


def test_country_tokens_keep_empty_in_mart_drop_in_dimension(spark):
    cat = spark.createDataFrame([("s1", "Movie", "T", "France, Japan,")],
                                "show_id string, type string, title string, country string")
    counts = {r.country: r.title_count for r in marts.netflix_by_country(cat).collect()}
    assert counts == {"France": 1, "Japan": 1, "": 1}
    dims = [(r.country_sk, r.country) for r in star.dim_countries(cat).orderBy("country_sk").collect()]
    assert dims == [(1, "France"), (2, "Japan")]


def test_duplicates_count_null_keys(spark):
    tr = spark.createDataFrame([("a", None, None), ("a", None, None), (None, None, None)], BRONZE_SCHEMAS["title_ratings"])
    md = metadata_rows(spark, [(" 12", "x", None, None, None, None, None), ("12", "y", None, None, None, None, None)])
    nf = spark.createDataFrame([], BRONZE_SCHEMAS["netflix_titles"])
    got = {r.source: r.duplicate_count for r in marts.source_duplicates(tr, md, nf).collect()}
    assert got == {"TITLE_RATINGS": 2, "MOVIES_METADATA": 0, "NETFLIX": 0}


def test_title_match_ignores_case_only(spark):
    imdb = spark.createDataFrame([("Heat", Decimal("7.0"))], "title string, imdb_rating decimal(38,1)")
    ml = spark.createDataFrame([("HEAT", 4.0), ("Heat (1995)", 3.0)], "title string, avg_rating double")
    got = marts.imdb_movielens_comparison(imdb, ml).collect()
    assert [(r.title, r.movielens_rating) for r in got] == [("Heat", 4.0)]


def test_vote_and_rating_thresholds(spark):
    basics = spark.createDataFrame([("tt1", "movie", "A", "A", 0, 2000, None, 90, "Drama"),
                                    ("tt2", "movie", "B", "B", 0, 2000, None, 90, "Drama"),
                                    ("tt3", "Movie", "C", "C", 0, 2000, None, 90, "Drama")],
                                   BRONZE_SCHEMAS["title_basics"])
    ratings = spark.createDataFrame([("tt1", Decimal("5.0"), 99), ("tt2", Decimal("5.0"), 100),
                                     ("tt3", Decimal("5.0"), 500)], BRONZE_SCHEMAS["title_ratings"])
    assert [r.tconst for r in silver.imdb_movies(basics, ratings).collect()] == ["tt2"]
    movies = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], BRONZE_SCHEMAS["movies"])
    rows = [(u, 1, Decimal("4.0"), 100) for u in range(49)] + [(u, 2, Decimal("4.0"), 100) for u in range(50)]
    r = spark.createDataFrame(rows, BRONZE_SCHEMAS["ratings"])
    assert [x.movie_id for x in silver.movielens_movie_ratings(movies, r).collect()] == [2]


def test_timestamp_zero_drops_rating_keeps_tag(spark):
    movies = spark.createDataFrame([(1, "a", "x")], BRONZE_SCHEMAS["movies"])
    ratings = spark.createDataFrame([(1, 1, Decimal("4.0"), 0), (2, 1, Decimal("3.0"), 86400)],
                                    BRONZE_SCHEMAS["ratings"])
    assert [r.rating_date for r in silver.movielens_user_ratings(ratings, movies).collect()] == [dt.date(1970, 1, 2)]
    tags = spark.createDataFrame([(1, 1, "fun", 0)], BRONZE_SCHEMAS["tags"])
    assert [r.tag_date for r in silver.movielens_tags(tags, movies).collect()] == [dt.date(1970, 1, 1)]


def test_dim_date_defaults(spark):
    d = star.dim_date(spark)
    first = d.orderBy("date_sk").first()
    assert d.count() == 29220
    assert (first.date_sk, first.day_name, first.day_of_week) == (19500101, "Sun", 0)
    assert d.agg(F.max("date_sk")).first()[0] == 20291231


def test_dense_sequence_is_dense_under_any_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("k"), "id").repartition(13)
    got = sorted(r.sk for r in dense_sequence(df, [F.col("k")], "sk", partitions=5).collect())
    assert got == list(range(1, 501))


@pytest.mark.parametrize("values,median2", [([1, 2, 3, 4], 5), ([5, 1, 3], 6), ([7], 14), ([2, 2, 2, 9], 4)])
def test_exact_median(spark, values, median2):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert exact_median_units(df, "v").first()[0] == median2


def test_mean_of_yearly_means_is_unweighted(spark):
    by_year = spark.createDataFrame([("G", 2000, 1, 8.0, 10.0), ("G", 2001, 9, 4.0, 20.0)],
                                    "genre string, release_year int, movie_count bigint, avg_rating double, "
                                    "avg_revenue double")
    row = insights.genre_stats(by_year).first()
    assert (row.avg_rating, row.total_movies, row.avg_revenue) == (6.0, 10, 15.0)


def test_cdc_ratings_folds_batches(spark):
    movies = spark.createDataFrame([(1, "a", "x")], BRONZE_SCHEMAS["movies"])
    target = spark.createDataFrame([], incremental.RATINGS_TABLE_SCHEMA)
    b1 = spark.createDataFrame([(1, 1, Decimal("4.0"), 10), (2, 1, Decimal("3.0"), 10)], BRONZE_SCHEMAS["ratings"])
    b2 = spark.createDataFrame([(1, 1, Decimal("5.0"), 20)], BRONZE_SCHEMAS["ratings"])
    t1 = incremental.cdc_ratings(target, movies, b1, NOW)
    t2 = incremental.cdc_ratings(spark.createDataFrame(t1.collect(), t1.schema), movies, b2, NOW).first()
    assert (t2.avg_rating, t2.rating_count, t2.unique_users) == (4.0, 3, 3)
    full = incremental.ratings_source(movies, b1.unionByName(b2)).first()
    assert (full.avg_rating, full.rating_count, full.unique_users) == (4.0, 3, 2)


def test_reference_check_grades(spark):
    movies = spark.createDataFrame([(1, "a", "x")], BRONZE_SCHEMAS["movies"])
    principals = spark.createDataFrame([], BRONZE_SCHEMAS["title_principals"])
    basics = spark.createDataFrame([], BRONZE_SCHEMAS["title_basics"])
    for orphans, status in [(0, "PASS"), (99, "WARN"), (100, "FAIL")]:
        rows = [(u, 1, Decimal("4.0"), 1) for u in range(5)] + [(u, 9, Decimal("4.0"), 1) for u in range(orphans)]
        ratings = spark.createDataFrame(rows, BRONZE_SCHEMAS["ratings"])
        tables = {"ratings": ratings, "movies": movies, "title_principals": principals, "title_basics": basics}
        got = quality.check_references(tables).collect()[0]
        assert (got.actual_value, got.status) == (str(orphans), status)


def test_castable_check_warns_at_ten(spark):
    for bad, status in [(9, "PASS"), (10, "WARN")]:
        md = metadata_rows(spark, [(f"x{i}", "t", None, None, None, None, None) for i in range(bad)])
        row = quality.castable_rows(quality.profile_metadata(md)).first()
        assert row.status == status and row.error_detail == f"Found {bad} IDs that cannot cast to NUMBER"


def test_empty_range_check_fails_with_null_detail(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMAS["ratings"])
    tr = spark.createDataFrame([("tt1", Decimal("5.0"), 10)], BRONZE_SCHEMAS["title_ratings"])
    basics = spark.createDataFrame([], BRONZE_SCHEMAS["title_basics"])
    tables = {"title_ratings": tr, "ratings": empty, "title_basics": basics,
              "movies": spark.createDataFrame([], BRONZE_SCHEMAS["movies"]),
              "title_principals": spark.createDataFrame([], BRONZE_SCHEMAS["title_principals"]),
              "movies_metadata": spark.createDataFrame([], BRONZE_SCHEMAS["movies_metadata"])}
    rows = {r.table_name: r for r in quality.check_ranges(tables, NOW).collect()}
    assert rows["RATINGS"].status == "FAIL" and rows["RATINGS"].error_detail is None
    assert rows["TITLE_BASICS"].status == "WARN" and rows["TITLE_RATINGS"].status == "PASS"


def test_freshness_grades(spark):
    stats = spark.createDataFrame([(f"t{d}", NOW - dt.timedelta(days=d)) for d in (7, 8, 30, 31)],
                                  "table_name string, last_altered timestamp_ntz")
    by_days = {r.actual_value: r.status for r in quality.check_freshness(stats, NOW).collect()}
    assert by_days == {"7": "PASS", "8": "WARN", "30": "WARN", "31": "FAIL"}


def test_orphan_rating_with_null_movie(spark):
    movies = spark.createDataFrame([(1, "a", "x")], BRONZE_SCHEMAS["movies"])
    ratings = spark.createDataFrame([(5, None, Decimal("4.0"), 1)], BRONZE_SCHEMAS["ratings"])
    row = deadletter.quarantine_orphans(ratings, movies, NOW).first()
    assert row.failure_reason is None and row.primary_key_value is None
    assert row.rejected_record == '{"USER_ID":5,"RATING":4.0,"TIMESTAMP":1}'


def test_cdc_retry_advances(spark):
    q = spark.createDataFrame([("a", 1, 3, False), ("b", 2, 3, False)],
                              "dlq_id string, retry_count bigint, max_retries bigint, reprocessed boolean")
    q = q.withColumn("reprocessed_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.dlq_id: (r.retry_count, r.reprocessed) for r in deadletter.reprocess_cdc(q, NOW).collect()}
    assert got == {"a": (2, False), "b": (3, True)}


def test_hours_old_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 30, 10, 59),)], "t timestamp_ntz")
    assert df.select(hour_boundaries("t", ts_literal(dt.datetime(2025, 7, 1, 11, 1)))).first()[0] == 25


def test_dlq_threshold(spark):
    for pending, fired in [(10, False), (11, True)]:
        s = spark.createDataFrame([(q, pending if q == "CDC" else 10) for q in deadletter.QUEUES],
                                  "dlq_category string, pending bigint")
        assert monitoring.alert_dlq_threshold(s).first().fired is fired


def test_sla_grades(spark):
    rows = [(i, "t", "SUCCESS", NOW - dt.timedelta(hours=i), None, d) for i, d in
            enumerate([None, 300, 301, 600, 601], start=1)]
    log = spark.createDataFrame(rows, "execution_id bigint, task_name string, status string, "
                                      "execution_start timestamp_ntz, execution_end timestamp_ntz, duration_seconds bigint")
    got = [r.sla_status for r in monitoring.sla_status(log, NOW).collect()]
    assert got == ["RUNNING", "WITHIN SLA (5 min)", "WARNING (5-10 min)", "WARNING (5-10 min)",
                   "SLA BREACH (>10 min)"]


def test_split_tokens_is_literal(spark):
    df = spark.createDataFrame([("Drama|Crime",), ("a.b",)], "s string")
    assert df.select(split_tokens("s", "|")).first()[0] == ["Drama", "Crime"]
    assert df.select(split_tokens("s", ".")).collect()[1][0] == ["a", "b"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_all_checks_equal_the_separate_groups(spark, request, which):
    from collections import Counter
    from reelstack import jobs
    root = request.getfixturevalue(which)
    tables = jobs._raw(spark, root)
    together = Counter(tuple(r) for r in quality.all_checks(tables, NOW).collect())
    apart = Counter()
    for df in (quality.check_completeness(tables), quality.check_keys(tables), quality.check_references(tables),
               quality.check_ranges(tables, NOW)):
        apart.update(tuple(r) for r in df.collect())
    assert together == apart


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_distribution_matches_row_level_form(spark, request, which):
    from reelstack.tables import Tables
    t = Tables(spark, request.getfixturevalue(which))
    fast = {r.rating: r.rating_count for r in marts.rating_distribution(t.ratings, t.movies).collect()}
    rows = {r.rating: r.rating_count for r in
            marts.user_rating_distribution(silver.movielens_user_ratings(t.ratings, t.movies)).collect()}
    assert fast == rows
