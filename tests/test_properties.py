"""Properties of the merge, change-set and load operators over generated inputs."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from reelstack.operators.upsert import upsert
from reelstack.plans import deadletter, incremental, silver
from reelstack.tables import BRONZE_SCHEMAS

NOW = dt.datetime(2025, 7, 1)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keyed = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 3))),
                 max_size=6)


def _bag(rows):
    return Counter(tuple(r) for r in rows)


unique_keyed = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.one_of(st.none(), st.integers(0, 9)),
                               max_size=4)


@SLOW
@given(target=unique_keyed, source=unique_keyed)
def test_upsert_is_idempotent_and_never_deletes(spark, target, source):
    schema = "k string, v bigint, last_updated timestamp_ntz"
    t = spark.createDataFrame([(k, v, None) for k, v in target.items()], schema)
    s = spark.createDataFrame(list(source.items()), "k string, v bigint")
    once = upsert(t, s, ["k"], now=NOW)
    once_rows = once.collect()
    twice = upsert(spark.createDataFrame(once_rows, once.schema), s, ["k"], now=NOW).collect()
    assert _bag(once_rows) == _bag(twice)
    got = {r.k: r.v for r in once_rows}
    assert set(got) == set(target) | set(source)
    for k, v in source.items():
        assert got[k] == v
    for k in set(target) - set(source):
        assert got[k] == target[k]


ratings_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([1, 2]),
                                  st.sampled_from([Decimal("0.5"), Decimal("3.0"), Decimal("4.5")])),
                        min_size=1, max_size=12)


@SLOW
@given(rows=ratings_rows, cut=st.integers(0, 12))
def test_ratings_fold_does_not_depend_on_batching(spark, rows, cut):
    movies = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], BRONZE_SCHEMAS["movies"])
    data = [(u, m, r, 100) for u, m, r in rows]
    first, second = data[:cut], data[cut:]
    target = spark.createDataFrame([], incremental.RATINGS_TABLE_SCHEMA)
    for batch in (first, second):
        if batch:
            folded = incremental.cdc_ratings(target, movies, spark.createDataFrame(batch, BRONZE_SCHEMAS["ratings"]),
                                             NOW)
            target = spark.createDataFrame(folded.collect(), folded.schema)
    split = {r.movie_id: (r.avg_rating, r.rating_count) for r in target.collect()}
    whole = {r.movie_id: (r.avg_rating, r.rating_count) for r in
             incremental.ratings_source(movies, spark.createDataFrame(data, BRONZE_SCHEMAS["ratings"])).collect()}
    assert split.keys() == whole.keys()
    for k in split:
        assert abs(split[k][0] - whole[k][0]) < 1e-12 and split[k][1] == whole[k][1]


ids = st.lists(st.tuples(st.sampled_from(["1", " 2", "x", "1997-08-20", None, "3.5"]),
                         st.sampled_from(["T", None])), max_size=8)


@SLOW
@given(rows=ids)
def test_cleaning_and_quarantine_partition_the_catalogue(spark, rows):
    cols = [c.split(" ")[0] for c in BRONZE_SCHEMAS["movies_metadata"].split(", ")]
    data = [tuple({"id": i, "title": t}.get(c) for c in cols) for i, t in rows]
    raw = spark.createDataFrame(data, BRONZE_SCHEMAS["movies_metadata"])
    kept = silver.clean_movies_metadata(raw).count()
    dropped = deadletter.quarantine_metadata(raw, NOW)
    assert kept + dropped.count() == len(rows)
    assert dropped.select("dlq_id").distinct().count() == dropped.count()


def test_null_keys_never_match(spark):
    schema = "k string, v bigint, last_updated timestamp_ntz"
    t = spark.createDataFrame([(None, 1, None), ("a", 2, None)], schema)
    s = spark.createDataFrame([(None, 5), ("a", 6), ("b", 7)], "k string, v bigint")
    got = sorted((r.k or "", r.v) for r in upsert(t, s, ["k"], now=NOW, unique=True).collect())
    assert got == [("", 1), ("", 5), ("a", 6), ("b", 7)]


def test_expand_copies_numbers_every_copy(spark):
    from reelstack.operators.copies import expand_copies
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1)], "k string, n bigint")
    got = sorted((r.k, r.i) for r in expand_copies(df, "n", "i", chunk=3).collect())
    assert got == [("a", i) for i in range(1, 8)] + [("c", 1)]


def test_salted_join_produces_every_pair_once(spark):
    from reelstack.operators.skew import salted_join
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, i) for i in range(5)] + [(None, 7), (3, 1)],
                                "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k bigint, s string")
    got = Counter((r.k, r.v, r.s) for r in salted_join(big, small, "k", ["v"], share=0.1, salts=8).collect())
    want = Counter((r.k, r.v, r.s) for r in big.join(small, "k").collect())
    assert got == want
