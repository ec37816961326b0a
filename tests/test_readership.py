"""Reader overlap, standings, outranked reviews, table differences, distinct readers and rating shifts."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quire.operators import running
from quire.operators.overlap import most_overlapping
from quire.operators.running import outranked_by
from quire.operators.shifts import cheapest_runs
from quire.plans import inputs, readership
from quire.plans.reference_sql import reference_sql

from .conftest import duck_views

JOBS = ["also_reviewed_books", "ratings_at_each_delivery", "earlier_reviews_with_more_votes"]


@pytest.mark.parametrize("busy", [1, 3, 8, 1000])
def test_overlap_with_busy_members_equals_brute_force(spark, busy):
    chance = random.Random(busy)
    links = [(f"i{chance.randrange(60):02d}", f"m{int(chance.paretovariate(0.6)) % 40}") for _ in range(400)]
    sets = defaultdict(set)
    for item, member in links:
        sets[item].add(member)
    want = set()
    for a, own in sets.items():
        near = [(-len(own & other) / len(own | other), -len(own & other), b) for b, other in sets.items() if b != a and own & other]
        want |= {(a, n, b, -shared, -score) for n, (score, shared, b) in enumerate(sorted(near)[:5], 1)}
    table = spark.createDataFrame([*links, (None, "m1"), ("i01", None)], "book string, reader string")
    assert {tuple(row) for row in most_overlapping(table, "book", "reader", k=5, busy=busy).collect()} == want


def test_outranked_by_equals_brute_force(spark):
    chance = random.Random(5)
    rows = [(n, chance.choice("ab"), chance.choice([None, *range(0, 3 * 10**10, 10**9)]), chance.choice([None, -3, 0, 0, 0, 1, 5, 200])) for n in range(300)]
    low = lambda v: float("-inf") if v is None else v
    want = {n: sum(h == g and u is not None and u < t and low(w) > low(v) for _, h, u, w in rows) for n, g, t, v in rows if t is not None}
    table = spark.createDataFrame(rows, "id long, g string, t long, v int")
    assert {r[0]: r[1] for r in outranked_by(table, "id", "g", "t", "v").collect()} == want


def test_one_popular_review_adds_no_work_for_other_books(spark, monkeypatch):
    rows = [(n, f"book {n // 2}", n, 0) for n in range(100)] + [(100, "hit", 0, 2**30), (101, "hit", 1, 0)]
    split = []
    monkeypatch.setattr(running, "running_sums", lambda df, *a, sums=running.running_sums: sums(split.append(df) or df, *a))
    counted = outranked_by(spark.createDataFrame(rows, "id long, book string, t long, votes int"), "id", "book", "t", "votes")
    assert {tuple(row) for row in counted.collect()} == {(n, int(n == 101)) for n in range(102)}
    assert split[0].where("book <> 'hit'").count() == 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_lie_within_five_percent(spark, data_root, folder, scratch_dir):
    lake = os.path.join(data_root, folder)
    sql = f"WITH d AS ({reference_sql('dated_reviews')}) SELECT DISTINCT CAST(month_start AS DATE), user_id FROM d"
    users = defaultdict(set)
    for month, user in duck_views(lake).execute(sql).fetchall():
        users[month].add(user)
    got = {(r[0], r[1]): r[2] for r in readership.distinct_reviewers_by_period(spark, lake, scratch_dir + "/days").collect()}
    months = sorted(users)
    assert set(got) == {*combinations(months, 2), *zip(months, months)}
    for first, last in got:
        exact = len(set().union(*(users[m] for m in months if first <= m <= last)))
        assert abs(got[first, last] - exact) <= max(2, 0.05 * exact)


def test_reviews_can_be_added_to_daily_sketches(spark, data_root, scratch_dir):
    clean = inputs.reviews_clean(spark, os.path.join(data_root, "sf0.001"))
    first = F.pmod(F.hash("review_id"), F.lit(3)) == 0
    for part in (clean.where(first), clean.where(~first), clean.where(first)):
        stored = readership.add_daily_reviewers(part, scratch_dir + "/parts")
    whole = readership.add_daily_reviewers(clean, scratch_dir + "/whole")
    estimate = lambda table: {r[0]: r[1] for r in table.select("day", F.hll_sketch_estimate("people")).collect()}
    assert estimate(stored) == estimate(whole)


def _all_cuts(size: int):
    for k in range(size):
        for ends in combinations(range(size - 1), k):
            starts = [0, *[e + 1 for e in ends]]
            yield list(zip(starts, [*ends, size - 1]))


def test_cheapest_runs_equal_brute_force():
    chance = random.Random(8)
    for _ in range(60):
        months = [[chance.choice([1, 1, 2, 4, 5]) for _ in range(chance.randint(1, 9))] for _ in range(chance.randint(1, 8))]

        def cost(runs):
            total = 0.0
            for a, b in runs:
                own = [r for month in months[a : b + 1] for r in month]
                total += 10 + sum((r - sum(own) / len(own)) ** 2 for r in own)
            return round(total, 6), len(runs), [b for _, b in runs]

        sums = [(len(m), sum(m), sum(r * r for r in m)) for m in months]
        assert cheapest_runs(sums) == min(_all_cuts(len(months)), key=cost)


def test_a_planted_shift_is_found(spark, data_root):
    rows = [(f"b{n}", f"2020-{month:02d}-01", 6, 6 * stars, 6 * stars**2) for n in range(3) for month, stars in zip(range(1, 13), [5] * 7 + [2] * 5)]
    table = spark.createDataFrame(rows, "book_id string, month string, n long, s long, q long").withColumn("month_start", F.to_date("month"))
    from quire.operators.shifts import rating_runs

    got = sorted((r[0], r[1], str(r[2]), str(r[3]), r[4], r[5]) for r in rating_runs(table).collect())
    assert got[:2] == [("b0", 1, "2020-01-01", "2020-07-01", 42, 5.0), ("b0", 2, "2020-08-01", "2020-12-01", 30, 2.0)]
    whole = readership.rating_change_points(spark, os.path.join(data_root, "sf0.01"))
    dated = inputs.reviews_clean(spark, os.path.join(data_root, "sf0.01"))
    assert whole.agg(F.sum("reviews")).first()[0] == readership._dated(dated).count()
