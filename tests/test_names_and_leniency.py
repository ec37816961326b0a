"""Ratings free of leniency and nearly equal names, against plain computations."""

from __future__ import annotations

import os
import random
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators.leniency import adjusted_means
from quire.operators.names import name_form, nearest_names
from quire.plans import inputs, readership
from quire.plans.lake import read_source


def _solved(rows: list[tuple[str, str, int]], penalty: float = 5.0) -> dict[str, float]:
    """The exact solution of the whole linear system."""
    places = {key: n for n, key in enumerate(sorted({(0, i) for i, _, _ in rows} | {(1, u) for _, u, _ in rows}))}
    mean = sum(r for *_, r in rows) / len(rows)
    left, right = np.eye(len(places)) * penalty, np.zeros(len(places))
    for item, rater, rating in rows:
        pair = [places[0, item], places[1, rater]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += rating - mean
    solution = np.linalg.solve(left, right)
    return {key: mean + solution[n] for (kind, key), n in places.items() if kind == 0}


def test_adjusted_means_solve_the_system(spark):
    chance = random.Random(5)
    # One item holds a third of all ratings, one rater is everywhere, and rows repeat.
    rows = [(chance.choice(["hot", f"i{chance.randint(0, 30)}", f"i{chance.randint(0, 30)}"]),
             chance.choice(["", f"u{chance.randint(0, 40)}"]), chance.randint(1, 5)) for _ in range(900)]
    table = spark.createDataFrame(rows, "item string, rater string, rating int")
    expected = _solved(rows)
    got = {row["item"]: row for row in adjusted_means(table).collect()}
    assert got.keys() == expected.keys()
    for item, value in expected.items():
        own = [r for i, _, r in rows if i == item]
        assert got[item]["adjusted"] == pytest.approx(value, abs=0.0005)
        assert (got[item]["ratings"], got[item]["mean"]) == (len(own), pytest.approx(sum(own) / len(own)))
    assert adjusted_means(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_book_ratings_solve_the_system(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    rows = [tuple(r) for r in inputs.reviews_clean(spark, lake).select("book_id", "user_id", "rating").collect()]
    got = {r["book_id"]: r["adjusted_rating"] for r in readership.adjusted_book_ratings(spark, lake).collect()}
    assert got == pytest.approx(_solved(rows), rel=0.001)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _nearest(forms: set[str], known: set[tuple[str, str]]) -> dict[str, tuple[int, list[str]]]:
    found = {}
    for form in forms - {""}:
        near = [(_distance(form, other), i) for other, i in known if other and abs(len(other) - len(form)) <= 2]
        best = min(near, default=(3, ""))[0]
        if best <= 2:
            found[form] = (best, sorted({i for d, i in near if d == best}))
    return found


def test_nearest_names_equal_all_comparisons(spark):
    chance = random.Random(9)
    word = lambda: "".join(chance.choice("abé😀 ") for _ in range(chance.randint(0, 9)))
    forms, known = {word() for _ in range(300)}, {(word(), str(n)) for n in range(300)}
    got = nearest_names(spark.createDataFrame([(f,) for f in forms], "form string"), spark.createDataFrame(list(known), "form string, id string"))
    assert {r["form"]: (r["distance"], r["ids"]) for r in got.collect()} == _nearest(forms, known)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_printed_authors_equal_all_comparisons(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    def form(name: str) -> str:
        kept = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in name.lower())
        return " ".join(sorted(re.findall("[^ ]+", kept)))
    authors = [(r["name"], r["author_id"]) for r in read_source(spark, lake, "authors").where("name IS NOT NULL").collect()]
    printed = [r["author_name"] for r in read_source(spark, lake, "books").where("author_name IS NOT NULL").collect()]
    missed = set(printed) - {name for name, _ in authors}
    near = _nearest({form(name) for name in missed}, {(form(name), i) for name, i in authors})
    expected = {name: (*near[form(name)], printed.count(name)) for name in missed if form(name) in near}
    got = readership.match_printed_authors(spark, lake).collect()
    assert {r["author_name"]: (r["distance"], r["author_ids"], r["listings"]) for r in got} == expected
    assert len(got) == len(expected)


def test_name_form(spark):
    names = ["LEE, Ann", " Ann Lee", "J.R.R. Tolkien", "12", ""]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(name_form(F.col("name")).alias("form"))
    assert [r["form"] for r in rows.collect()] == ["ann lee", "ann lee", "j r r tolkien", "", ""]
