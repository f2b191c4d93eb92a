"""Histories, logs, links and cohorts against their reference SQL."""

import pytest

from reelstack import jobs
from reelstack.plans import errors, history, linking, marts, trending
from tests.reference import assert_same

CASES = [
    (jobs.title_ratings_history, history.TITLE_RATINGS_HISTORY_SQL),
    (jobs.link_movie_sources, linking.LINK_MOVIE_SOURCES_SQL),
    (jobs.error_log, errors.ERROR_LOG_SQL),
    (jobs.failure_incidents, errors.FAILURE_INCIDENTS_SQL),
    (jobs.usage_by_resource, errors.USAGE_BY_RESOURCE_SQL),
    (jobs.user_retention, marts.USER_RETENTION_SQL),
    (jobs.unified_movies, linking.UNIFIED_MOVIES_SQL),
    (jobs.trending_movies, trending.TRENDING_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, sql) > 0
