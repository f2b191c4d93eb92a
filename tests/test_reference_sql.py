"""Each query against its reference SQL, on the regular and the odd tables."""

import pytest

from reelstack import jobs
from reelstack.plans import insights, marts, silver, star
from tests.reference import assert_same

CASES = [
    (jobs.clean_movies_metadata, silver.CLEAN_MOVIES_METADATA_SQL),
    (jobs.imdb_movies, silver.IMDB_MOVIES_SQL),
    (jobs.movielens_movie_ratings, silver.MOVIELENS_MOVIE_RATINGS_SQL),
    (jobs.netflix_catalog, silver.NETFLIX_CATALOG_SQL),
    (jobs.movielens_user_ratings, silver.MOVIELENS_USER_RATINGS_SQL),
    (jobs.movielens_tags, silver.MOVIELENS_TAGS_SQL),
    (jobs.imdb_cast_crew, silver.IMDB_CAST_CREW_SQL),
    (jobs.top_movies_by_votes, marts.TOP_MOVIES_BY_VOTES_SQL),
    (jobs.top_movies_by_rating, marts.TOP_MOVIES_BY_RATING_SQL),
    (jobs.most_popular_by_year, marts.MOST_POPULAR_BY_YEAR_SQL),
    (jobs.genre_performance, marts.GENRE_PERFORMANCE_SQL),
    (jobs.genre_by_year, marts.GENRE_BY_YEAR_SQL),
    (jobs.movie_financials, marts.MOVIE_FINANCIALS_SQL),
    (jobs.netflix_content_summary, marts.NETFLIX_CONTENT_SUMMARY_SQL),
    (jobs.netflix_added_by_year, marts.NETFLIX_ADDED_BY_YEAR_SQL),
    (jobs.netflix_by_country, marts.NETFLIX_BY_COUNTRY_SQL),
    (jobs.netflix_by_genre, marts.NETFLIX_BY_GENRE_SQL),
    (jobs.netflix_maturity_ratings, marts.NETFLIX_MATURITY_RATINGS_SQL),
    (jobs.user_rating_distribution, marts.USER_RATING_DISTRIBUTION_SQL),
    (jobs.user_activity, marts.USER_ACTIVITY_SQL),
    (jobs.ratings_by_year, marts.RATINGS_BY_YEAR_SQL),
    (jobs.movies_by_tag, marts.MOVIES_BY_TAG_SQL),
    (jobs.engagement_by_genre, marts.ENGAGEMENT_BY_GENRE_SQL),
    (jobs.movielens_genre_list, marts.MOVIELENS_GENRE_LIST_SQL),
    (jobs.actor_performance, marts.ACTOR_PERFORMANCE_SQL),
    (jobs.director_performance, marts.DIRECTOR_PERFORMANCE_SQL),
    (jobs.actor_director_combos, marts.ACTOR_DIRECTOR_COMBOS_SQL),
    (jobs.imdb_movielens_comparison, marts.IMDB_MOVIELENS_COMPARISON_SQL),
    (jobs.source_health, marts.SOURCE_HEALTH_SQL),
    (jobs.source_duplicates, marts.SOURCE_DUPLICATES_SQL),
    (jobs.dim_genres, star.DIM_GENRES_SQL),
    (jobs.dim_actors, star.DIM_ACTORS_SQL),
    (jobs.dim_directors, star.DIM_DIRECTORS_SQL),
    (jobs.dim_countries, star.DIM_COUNTRIES_SQL),
    (jobs.genre_stats, insights.GENRE_STATS_SQL),
    (jobs.genre_leaders, insights.GENRE_LEADERS_SQL),
    (jobs.genre_trend, insights.GENRE_TREND_SQL),
    (jobs.financial_summary, insights.FINANCIAL_SUMMARY_SQL),
    (jobs.top_roi_movies, insights.TOP_ROI_MOVIES_SQL),
    (jobs.revenue_trend, insights.REVENUE_TREND_SQL),
    (jobs.catalog_mix, insights.CATALOG_MIX_SQL),
    (jobs.rating_summary, insights.RATING_SUMMARY_SQL),
    (jobs.most_rated_movies, insights.MOST_RATED_MOVIES_SQL),
    (jobs.most_active_users, insights.MOST_ACTIVE_USERS_SQL),
    (jobs.low_rated_popular, insights.LOW_RATED_POPULAR_SQL),
    (jobs.recommend_by_genre, insights.RECOMMEND_BY_GENRE_SQL),
    (jobs.best_and_hidden_movies, insights.BEST_AND_HIDDEN_MOVIES_SQL),
    (jobs.top_tags, insights.TOP_TAGS_SQL),
    (jobs.most_tagged_titles, insights.MOST_TAGGED_TITLES_SQL),
    (jobs.people_counts, insights.PEOPLE_COUNTS_SQL),
    (jobs.health_score, insights.HEALTH_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
