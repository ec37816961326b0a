"""The hand-made fixture: every rule of cleaning, curation and features on
rows chosen to hit one case each.  All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators.aggregates import author_avg_rating, book_review_counts
from quire.operators.bridge import NoAuthorLinkError, author_bridge
from quire.operators.quality import profile
from quire.plans.gold import build_features, curate, standardize
from quire.plans.silver import clean_reviews

REVIEWS = [
    ("r1", "b1", "u1", "5", "  Loved Every Page ", "3", "d"),
    ("r1", "b1", "u2", "1", "A conflicting duplicate", "0", "d"),
    ("r2", "b1", "u2", "4.5", "two  spaces here", None, "d"),
    ("r3", "b2", "u1", "3", "ten chars!", "0", "d"),
    ("r4", "b2", "u1", "3", " nine char ", "0", "d"),
    ("r5", "b2", "u3", "2", "line one\nline two", "1", "d"),
    ("r6", "b3", "u1", "4", "unknown author here", "0", "d"),
    ("r7", "b4", "u1", "4", "book has no author", "0", "d"),
    ("r8", "b9", "u1", "4", "book does not exist", "0", "d"),
    ("r9", "b1", "u1", "0", "rating is too low", "0", "d"),
    ("r10", "b1", "u1", "6", "rating is too high", "0", "d"),
    ("r11", "b1", "u1", "n/a", "rating is malformed", "0", "d"),
    ("r12", "b1", "u1", None, "rating is missing", "0", "d"),
    (None, "b1", "u1", "4", "review id is missing", "0", "d"),
    ("r13", None, "u1", "4", "book id is missing", "0", "d"),
    ("r14", "b1", None, "4", "user id is missing", "0", "d"),
    ("r15", "b1", "u1", "4", None, "0", "d"),
    ("r16", "b1", "u1", "4", "   ", "0", "d"),
]
REVIEW_SCHEMA = (
    "review_id string, book_id string, user_id string, rating string, review_text string,"
    " n_votes string, date_added string"
)
BOOKS = [
    ("b1", " first book ", "eng", ["a1"]),
    ("b2", "SECOND BOOK", None, ["a1", "a2"]),
    ("b3", "third", "", ["a9"]),
    ("b4", "fourth", "eng", []),
]
AUTHORS = [("a1", " ann lee "), ("a2", "BO CHEN"), ("a3", "BO CHEN")]


@pytest.fixture()
def lake(spark):
    reviews = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    books = spark.createDataFrame(BOOKS, "book_id string, title string, language_code string, authors array<string>")
    authors = spark.createDataFrame(AUTHORS, "author_id string, name string")
    return reviews, books, authors


def test_profile(lake):
    reviews, _, _ = lake
    assert tuple(profile(reviews).first()) == (18, 1, 1, 1, 1, 2)


def test_profile_of_empty_table_is_zeros(lake):
    reviews, _, _ = lake
    assert tuple(profile(reviews.limit(0)).first()) == (0, 0, 0, 0, 0, 0)


def test_clean_reviews(lake):
    reviews, _, _ = lake
    got = {r.review_id: r for r in clean_reviews(reviews).collect()}
    assert sorted(got) == ["r1", "r2", "r3", "r5", "r6", "r7", "r8"]
    assert got["r1"].user_id == "u1" and got["r1"].review_text == "Loved Every Page"
    assert got["r2"].rating == 4


def test_cleaning_is_idempotent(lake):
    reviews, _, _ = lake
    once = clean_reviews(reviews)
    assert sorted(map(tuple, clean_reviews(once).collect())) == sorted(map(tuple, once.collect()))


def test_curation_and_features(lake):
    reviews, books, authors = lake
    bridge = author_bridge(books, authors)
    assert bridge.count() == 4
    curated = curate(clean_reviews(reviews), books, bridge, authors)
    ids = sorted(r.review_id for r in curated.collect())
    assert ids == ["r1", "r2", "r3", "r3", "r5", "r5", "r6"]
    r6 = curated.where("review_id = 'r6'").first()
    assert r6.author_id is None and r6.name is None
    feats = {r.review_id: r for r in build_features(curated).collect()}
    assert sorted(feats) == ["r1", "r2", "r3", "r5"]
    assert {k: v.review_length for k, v in feats.items()} == {"r1": 3, "r2": 4, "r3": 2, "r5": 3}
    assert all(v.author_id == "a1" for v in feats.values())
    assert feats["r1"].review_text == "loved every page"
    assert (feats["r1"].avg_rating_per_book, feats["r1"].num_reviews_per_book) == (4.5, 2)
    assert (feats["r3"].avg_rating_per_book, feats["r3"].num_reviews_per_book) == (2.5, 2)
    counts = {r.book_id: (r.avg_rating_per_book, r.review_count_per_book) for r in book_review_counts(curated).collect()}
    assert counts == {"b1": (4.5, 2), "b2": (2.5, 4), "b3": (4.0, 1)}
    per_author = {r.author_id: r.avg_rating for r in author_avg_rating(curated).collect()}
    assert per_author == {"a1": 3.5, "a2": 2.5}


def test_name_bridge_links_namesakes(spark, lake):
    _, _, authors = lake
    books = spark.createDataFrame([("b5", "x", "eng", "BO CHEN")], "book_id string, title string, language_code string, author_name string")
    pairs = sorted(tuple(r) for r in author_bridge(books, authors).collect())
    assert pairs == [("b5", "a2"), ("b5", "a3")]


def test_no_link_column_raises(spark, lake):
    _, _, authors = lake
    books = spark.createDataFrame([("b1", "x")], "book_id string, title string")
    with pytest.raises(NoAuthorLinkError):
        author_bridge(books, authors)


def test_listing_twice_squares_rows(spark, lake):
    reviews, _, authors = lake
    books = spark.createDataFrame(
        [("b1", "t", "eng", "a1"), ("b1", "t", "eng", "a1")],
        "book_id string, title string, language_code string, author_id string",
    )
    curated = curate(clean_reviews(reviews), books, author_bridge(books, authors), authors)
    assert curated.where("review_id = 'r1'").count() == 4


def test_standardize(spark):
    curated = spark.createDataFrame(
        [("r1", "b1", "  o'neil mc-coy ", "a1", "ANN LEE", "u1", 4, "t", None, None, "Mon Jan 01 00:00:07 -0700 2024"),
         ("r2", " ", "t", "a1", "n", "u1", 4, "t", "", "2", "bad"),
         ("r3", "b1", "t", "a1", "n", "u1", 4, "t", "", " 2", "bad")],
        "review_id string, book_id string, title string, author_id string, name string, user_id string,"
        " rating int, review_text string, language string, n_votes string, date_added string",
    )
    got = {r.review_id: r for r in standardize(curated).collect()}
    assert sorted(got) == ["r1", "r3"]
    assert got["r1"].title == "O'neil Mc-coy" and got["r1"].name == "Ann Lee"
    assert got["r1"].language == "Unknown" and got["r1"].n_votes == 0
    ts = standardize(curated).where("review_id = 'r1'").select(F.unix_seconds("date_added")).first()[0]
    assert ts == 1704092407
    assert got["r3"].language == "" and got["r3"].n_votes == 2 and got["r3"].date_added is None


def test_title_case_cases_each_word_on_its_own(spark):
    from quire.functions import title_case

    # Made-up names exercising dotted capital I, Greek sigma and sharp s.
    rows = [(" İSTANBUL-ISH ΟΔΟΣ x ",), ("o'neil mc-coy",), ("two  spaces",), ("ßtraße émile",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(title_case("t")).collect()]
    want = [" ".join(w[:1].upper() + w[1:].lower() for w in t.strip(" ").split(" ")) if t is not None else None
            for (t,) in rows]
    assert got == want
