"""Column profiles against the same figures from DuckDB."""

import duckdb
import pytest

from reelstack import jobs
from reelstack.plans.profiling import profile_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match(spark, request, which):
    root = request.getfixturevalue(which)
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.profile_tables(spark, root).collect()}
    assert len({table for table, _ in found}) == 10
    for (table, column), (rows, nulls, distinct, low, high) in found.items():
        expected = duckdb.sql(f"""SELECT count(*), count(*) - count("{column}"), min("{column}")::VARCHAR, max("{column}")::VARCHAR,
                                  count(DISTINCT "{column}") FROM '{root}/{table}.parquet'""").fetchall()[0]
        assert (rows, nulls, low, high) == expected[:4], (table, column)
        assert abs(distinct - expected[4]) <= (0 if expected[4] < 20 else 0.05 * expected[4]), (table, column)


def test_empty_tables_and_odd_names(spark):
    schema = "`a.b` long, n decimal(3,1)"
    assert [tuple(r) for r in profile_table(spark.createDataFrame([], schema), "t").collect()] == [
        ("t", "a.b", 0, 0, 0, None, None), ("t", "n", 0, 0, 0, None, None)]
