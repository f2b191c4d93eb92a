"""Plan shape: no Python evaluation, pruned reads, pushed filters, pre-aggregated ratings."""

import pytest

from reelstack import jobs
from tests.conftest import data_dir

PURE_JOBS = [jobs.clean_movies_metadata, jobs.imdb_movies, jobs.movielens_movie_ratings, jobs.imdb_cast_crew,
             jobs.genre_performance, jobs.engagement_by_genre, jobs.actor_director_combos, jobs.user_activity,
             jobs.financial_summary, jobs.check_references, jobs.validate_contracts, jobs.title_ratings_changes]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, str(data_dir() / "sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_ratings_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.movielens_movie_ratings(spark, str(data_dir() / "sf0.01")))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:decimal(2,1)>" in text


def test_title_filters_reach_the_scan(spark):
    text = plan_text(jobs.imdb_movies(spark, str(data_dir() / "sf0.01")))
    assert "EqualTo(titletype,movie)" in text and "IsNotNull(startyear)" in text
    assert "GreaterThanOrEqual(numvotes,100)" in text


def test_ratings_are_aggregated_before_meeting_movies(spark):
    plan = jobs.movielens_movie_ratings(spark, str(data_dir() / "sf0.01"))._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    join_at = text.index("Join Inner")
    assert "Aggregate [movie_id" in text[join_at:]


def test_top_one_per_year_limits_before_the_shuffle(spark):
    plan = jobs.most_popular_by_year(spark, str(data_dir() / "sf0.01"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_quality_checks_scan_each_table_once(spark):
    import re
    from reelstack.plans import quality
    df = quality.all_checks(jobs._raw(spark, str(data_dir() / "sf0.01")), jobs.DEFAULT_NOW)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for table in quality.CHECKED_TABLES:
        scans = re.findall(r"FileScan parquet [^\n]*/" + re.escape(table) + r"\.parquet\]", final)
        assert len(scans) == 1, (table, len(scans))


@pytest.mark.parametrize("job", [jobs.most_rated_movies, jobs.movielens_genre_list, jobs.imdb_movielens_comparison],
                         ids=lambda j: j.__name__)
def test_ratings_are_not_grouped_by_user_where_users_are_not_counted(spark, job):
    assert "ReadSchema: struct<movie_id:bigint,rating:decimal(2,1)>" in plan_text(job(spark, str(data_dir() / "sf0.01")))
