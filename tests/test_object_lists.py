"""Lists of objects written as text, against Python's own reading of them."""

import ast
import random

import pytest

from reelstack.functions import genre_names
from reelstack.plans.silver import catalog_cast_crew

KEYS = ("credit_id", "name", "character", "department", "job")


def credits_of(spark, texts):
    rows = [(i, t, None) for i, t in enumerate(texts)]
    found = {i: [] for i in range(len(texts))}
    for r in catalog_cast_crew(spark.createDataFrame(rows, "id long, cast_col string, crew string")).collect():
        found[r["movie_id"]].append((*[r[k] for k in KEYS], r["person_id"], r["cast_order"]))
    return found


def test_lists_read_as_python_reads_them(spark):
    rng = random.Random(7)
    texts = ["it's", 'so "called"', "back\\slash", "both ' and \"", "", "None", "é🙂", "a, b]", "{x: 1}", "[", "end\\"]
    people = [[dict(rng.sample([("credit_id", rng.choice(texts)), ("name", rng.choice(texts)), ("id", rng.randrange(9)), ("order", i),
                                ("character", rng.choice([None, *texts])), ("job", None), ("gender", 2), ("adult", True)], 8))
               for i in range(rng.choice([0, 1, 3, 40]))] for _ in range(200)]
    found = credits_of(spark, [repr(p) for p in people])
    for i, given in enumerate(people):
        assert ast.literal_eval(repr(given)) == given
        assert sorted(map(str, found[i])) == sorted(str((*[p.get(k) for k in KEYS], p["id"], p["order"])) for p in given)


@pytest.mark.parametrize("text", [
    "[{'name': 'cut", "[{'name': 'A'}", "[{'name': 'A'}] x", "[{'name': 'A'}] x]", "[{'name': 'A'}], [{'name': 'B'}]", "{'name': 'A'}",
    "[{'name': 'A'}]]", "[{'name': 'A'}]}", "", " ", None, "[]", "names", "[{'name': 'A' 'B'}]", "[{'name': 'it's'}]"])
def test_text_that_is_not_one_whole_list_gives_nothing(spark, text):
    assert credits_of(spark, [text, "[{'name': 'B'}]"]) == {0: [], 1: [(None, "B", None, None, None, None, None)]}
    assert not spark.createDataFrame([(text,)], "g string").select(genre_names("g")).first()[0]


def test_columns_do_not_affect_each_other(spark):
    rows = [(None, "[{'name': 'A', 'order': 0}]", "cut ["), (2, None, '[{"job": "Director", "name": "O\'B"}]')] * 2
    found = catalog_cast_crew(spark.createDataFrame(rows, "id long, cast_col string, crew string")).collect()
    assert sorted((str(r["movie_id"]), r["credit_type"], r["name"], r["job"]) for r in found) == [
        ("2", "crew", "O'B", "Director")] * 2 + [("None", "cast", "A", None)] * 2


def test_a_long_text_with_many_escapes(spark):
    name = "it's \\ \"x\" " * 20_000
    assert credits_of(spark, [repr([{"name": name}])])[0][0][1] == name
