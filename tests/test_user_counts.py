"""Ratings and distinct users per year and genre."""

import pytest

from reelstack.plans import marts

RATINGS = [(1, 4.0, 2020, "Drama|Comedy"), (1, 3.0, 2020, "Drama"), (2, None, 2020, "Drama"), (2, 5.0, 2021, None), (3, 1.0, None, "Comedy")]
YEARS = {2020: (3, 2, 3.5), 2021: (1, 1, 5.0)}
GENRES = {"Drama": (3, 2, 3.5), "Comedy": (2, 2, 2.5)}


@pytest.mark.parametrize("count, expected", [(marts.ratings_by_year, YEARS), (marts.engagement_by_genre, GENRES)])
def test_users_are_dealt_into_more_tasks_as_ratings_grow(spark, count, expected):
    rows = spark.createDataFrame(RATINGS, "user_id long, rating double, rating_year int, genres string")
    for n_ratings, tasks in ((marts.RATINGS_AT_ONCE, 2), (6 * marts.RATINGS_AT_ONCE, 7)):
        found = count(rows, n_ratings)
        assert f", {tasks}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
