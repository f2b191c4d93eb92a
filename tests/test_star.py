"""Star schema keys: dense, ordered as declared, and shared by facts and the bridge."""

import pytest

from reelstack import jobs
from reelstack.plans import star
from tests.reference import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dim_movies_rows_and_keys(spark, request, which):
    root = request.getfixturevalue(which)
    dim = jobs.dim_movies(spark, root)
    rows = dim.collect()
    assert sorted(r.movie_sk for r in rows) == list(range(1, len(rows) + 1))
    by_key = sorted(rows, key=lambda r: r.movie_sk)
    ids = [r.movie_id for r in by_key]
    assert ids == sorted(ids)
    assert_same(dim.drop("movie_sk"), root, star.DIM_MOVIES_ROWS_SQL)


def test_bridge_and_facts_use_dimension_keys(spark, sf001):
    movies = jobs.dim_movies(spark, sf001)
    genres = jobs.dim_genres(spark, sf001)
    bridge = star.bridge_movie_genre(movies, genres).collect()
    keys = {r.movie_sk: r.movie_id for r in movies.collect()}
    gkeys = {r.genre: r.genre_sk for r in genres.collect()}
    assert bridge and all(keys[r.movie_sk] == r.movie_id and gkeys[r.genre] == r.genre_sk for r in bridge)
    facts = star.fact_movie_financials(movies).collect()
    assert facts and all(keys[r.movie_sk] == r.movie_id for r in facts)
