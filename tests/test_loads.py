"""Landing loads: declared width, null tokens, quoting, strict types, error positions and policies."""

import datetime as dt
import gzip
from pathlib import Path

import pytest

from reelstack.sources.delimited import read_delimited
from reelstack.sources.landing import accepted_rows, load_history, new_files, route_files
from reelstack.sources.loads import ingest_uploads, land_files, read_bronze, read_history
from reelstack.storage import TableStore

NOW = dt.datetime(2025, 7, 1)
RATINGS = "user_id bigint, movie_id bigint, rating decimal(2,1), rating_timestamp bigint"


def write(path: Path, text: str, gz: bool = False):
    path.parent.mkdir(parents=True, exist_ok=True)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        path.write_text(text, encoding="utf-8")


def test_ordinals_are_exact_across_file_splits(spark, scratch):
    lines = ["user_id,movie_id,rating,rating_timestamp"]
    for i in range(1, 6001):
        rating = "4.5x" if i == 4321 else "3.5"  # a made-up bad value at a known record
        lines.append(f"{i},{i % 50},{rating},{900000000 + i}")
    write(Path(scratch) / "in" / "a_ratings.csv", "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_delimited(spark, f"{scratch}/in", RATINGS, "csv_lines")
        assert rows.rdd.getNumPartitions() > 1
        bad = rows.where("_bad_column is not null").collect()
        assert [(r._record, r._bad_column) for r in bad] == [(4321, "rating")]
        assert sorted(r._record for r in rows.select("_record").collect()) == list(range(1, 6001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_width_null_tokens_and_quoting(spark, scratch):
    # Made-up rows: a short row, a long row, the three null tokens, a quoted comma and line break.
    text = ('movie_id,title,genres\n'
            '1,"Heat, the ""movie""",Drama\n'
            '2,"two\nlines",\n'
            '3,NULL,\\N\n'
            '4\n'
            '5,E,F,extra,more\n')
    write(Path(scratch) / "m" / "x_movies.csv", text)
    rows = read_delimited(spark, f"{scratch}/m", "movie_id bigint, title string, genres string", "csv")
    got = {r.movie_id: (r.title, r.genres, r._record) for r in rows.collect()}
    assert got[1] == ('Heat, the "movie"', "Drama", 1)
    assert got[2] == ("two\nlines", None, 2)
    assert got[3] == (None, None, 3)
    assert got[4] == (None, None, 4)
    assert got[5] == ("E", "F", 5)


def test_tsv_stray_quote_is_text(spark, scratch):
    text = 'tconst\taveragerating\tnumvotes\ntt1\t7.5\t10\ntt"2\t6.0\t\\N\ntt3\t5.0\t12\n'
    write(Path(scratch) / "t" / "title.ratings-0.tsv.gz", text, gz=True)
    rows = read_delimited(spark, f"{scratch}/t", "tconst string, averagerating decimal(38,1), numvotes bigint", "tsv")
    got = sorted((r.tconst, r.numvotes) for r in rows.collect())
    assert got == sorted([("tt1", 10), ('tt"2', None), ("tt3", 12)])


def test_decimal_scale_is_strict(spark, scratch):
    text = "user_id,movie_id,rating,rating_timestamp\n1,1,3.25,5\n2,1,10.0,5\n3,1,4.0,5\n4,1,x,5\n5,1,4.5,12a\n"
    write(Path(scratch) / "r" / "ratings.csv", text)
    rows = read_delimited(spark, f"{scratch}/r", RATINGS, "csv_lines")
    got = {r.user_id: r._bad_column for r in rows.collect()}
    assert got == {1: "rating", 2: "rating", 3: None, 4: "rating", 5: "rating_timestamp"}


def test_policies_and_history(spark, scratch):
    good = "movie_id,title,genres\n1,A,x\n2,B,y\n"
    bad = "movie_id,title,genres\n3,C,x\nq,D,y\n4,E,z\n"
    for folder in ("landing", "uploads/movies"):
        write(Path(scratch) / folder / "a_movies.csv", good)
        write(Path(scratch) / folder / "b_movies.csv", bad)
    write(Path(scratch) / "landing" / "genome-tags.csv", "tag_id,tag\n1,x\n")
    store = TableStore(spark, f"{scratch}/wh")
    landed = {r.file_name: r for r in land_files(spark, f"{scratch}/landing", store, NOW, ["movies", "tags"]).collect()}
    assert set(landed) == {"a_movies.csv", "b_movies.csv"}
    assert (landed["b_movies.csv"].status, landed["b_movies.csv"].rows_loaded,
            landed["b_movies.csv"].first_error_line, landed["b_movies.csv"].first_error_column) == ("FAILED", 0, 2,
                                                                                                 "movie_id")
    assert sorted(r.movie_id for r in read_bronze(store, "movies").collect()) == [1, 2]
    assert land_files(spark, f"{scratch}/landing", store, NOW, ["movies"]).count() == 0

    up = TableStore(spark, f"{scratch}/wh2")
    hist = {r.file_name: r for r in ingest_uploads(spark, f"{scratch}/uploads", up, NOW, ["movies"]).collect()}
    assert (hist["b_movies.csv"].status, hist["b_movies.csv"].rows_loaded, hist["b_movies.csv"].rows_rejected) == \
        ("PARTIAL", 2, 1)
    assert sorted(r.movie_id for r in read_bronze(up, "movies").collect()) == [1, 2, 3, 4]
    assert ingest_uploads(spark, f"{scratch}/uploads", up, NOW, ["movies"]).count() == 0


def test_a_load_stopped_before_its_history_is_repeated_whole(spark, scratch, monkeypatch):
    write(Path(scratch) / "l" / "movies.csv", "movie_id,title,genres\n1,A,x\n2,B,y\n")
    store, append = TableStore(spark, f"{scratch}/wh"), TableStore.append

    def stopped(self, name, df):
        if name == "load_history":
            raise RuntimeError("stopped")
        append(self, name, df)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "append", stopped)
        with pytest.raises(RuntimeError):
            land_files(spark, f"{scratch}/l", store, NOW, ["movies"])
    assert read_bronze(store, "movies").count() == 0
    assert land_files(spark, f"{scratch}/l", store, NOW, ["movies"]).count() == 1
    assert sorted(r.movie_id for r in read_bronze(store, "movies").collect()) == [1, 2]


def test_a_file_without_records_has_a_history_row(spark, scratch):
    write(Path(scratch) / "l" / "new" / "movies.csv", "movie_id,title,genres\n")
    write(Path(scratch) / "l" / "old" / "movies.csv", "movie_id,title,genres\n1,A,x\n")
    store = TableStore(spark, f"{scratch}/wh")
    rows = land_files(spark, f"{scratch}/l", store, NOW, ["movies"]).collect()
    assert sorted((r.row_count, r.rows_loaded, r.status) for r in rows) == [(0, 0, "SUCCESS"), (1, 1, "SUCCESS")]
    assert land_files(spark, f"{scratch}/l", store, NOW, ["movies"]).count() == 0


def test_route_report_anchors_names(spark, scratch):
    for name in ("a_tags.csv", "genome-tags.csv", "title.basics-0.tsv.gz", "x_ratings.csv"):
        write(Path(scratch) / "l" / name, "h\n")
    got = sorted((r.file_name, r.target_table) for r in route_files(spark, f"{scratch}/l").collect())
    assert got == [("a_tags.csv", "tags"), ("title.basics-0.tsv.gz", "title_basics"), ("x_ratings.csv", "ratings")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_of_a_file_are_not_brought_to_one_task(spark, scratch):
    write(Path(scratch) / "m" / "movies.csv", "movie_id,title,genres\n1,A,x\nq,B,y\n")  # a made-up bad number
    flagged = read_delimited(spark, f"{scratch}/m", "movie_id bigint, title string, genres string", "csv")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of files were too large to tell
    try:
        known = read_history(TableStore(spark, f"{scratch}/wh"))
        assert "SortMergeJoin" not in _plan(accepted_rows(flagged, "skip_file")) + _plan(new_files(flagged, known, "movies"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_history_needs_no_sort_of_all_records(spark, scratch):
    write(Path(scratch) / "m" / "movies.csv", "movie_id,title,genres\n1,A,x\nq,B,y\n")  # a made-up bad number
    write(Path(scratch) / "m" / "movies-2.csv", "movie_id,title,genres\n1,A,x\n")
    flagged = read_delimited(spark, f"{scratch}/m", "movie_id bigint, title string, genres string", "csv")
    history = load_history(flagged, "movies", "skip_file", NOW)
    assert "SortAggregate" not in _plan(history)
    found = {r.file_name: (r.status, r.first_error_line, r.first_error_column) for r in history.collect()}
    assert found == {"movies.csv": ("FAILED", 2, "movie_id"), "movies-2.csv": ("SUCCESS", None, None)}
