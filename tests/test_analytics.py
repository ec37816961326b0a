"""Near duplicates, co-author components, the rating model and
recommendations, checked against brute force or held-out quality."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.operators import similarity
from quire.operators.similarity import near_duplicate_pairs
from quire.plans import analytics, inputs

from .conftest import duck_views
from .test_feed import _clean


def _shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _brute_pairs(rows, low):
    sets = [(rid, _shingles(t)) for rid, t in rows]
    sets = sorted(((rid, s) for rid, s in sets if s), key=lambda x: len(x[1]))
    out = {}
    for i, (ra, sa) in enumerate(sets):
        for rb, sb in sets[i + 1:]:
            if len(sa) < low * len(sb):
                break
            j = len(sa & sb) / len(sa | sb)
            if j >= low:
                out[tuple(sorted((ra, rb)))] = j
    return out


def test_near_duplicates_on_made_up_texts(spark):
    # Made-up review texts: copies, light edits, a short text and unrelated ones.
    base = "the plot was slow but the ending made up for it completely and utterly"
    rows = [
        ("a", base),
        ("b", base),
        ("c", base.upper()),
        ("d", base + " wow"),
        ("e", "ok fine"),
        ("f", "a completely different review about dragons and their hoards of gold"),
        ("g", base.replace("slow", "dull")),
        ("h", "  the plot was slow \tbut the ending made\nup for it completely and utterly "),
    ]
    df = spark.createDataFrame(rows, "review_id string, review_text string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(df).collect()}
    want = _brute_pairs(rows, 0.7)
    for pair, j in want.items():
        if j >= 0.9:
            assert abs(got[pair] - j) < 1e-12
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert j >= 0.7 and abs(want[pair] - j) < 1e-12


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_near_duplicates_on_clean_reviews(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = [(rid, r[4]) for rid, r in _clean(d).items()]
    want = _brute_pairs(rows, 0.7)
    got = {(r[0], r[1]): r[2] for r in analytics.review_text_near_duplicates(spark, d).collect()}
    missing = [p for p, j in want.items() if j >= 0.9 and p not in got]
    assert not missing
    for pair, j in got.items():
        assert pair in want and abs(want[pair] - j) < 1e-12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coauthor_components_match_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    links = duck_views(d).execute(
        "SELECT book_id, a.author_id FROM (SELECT book_id, unnest(authors) AS a FROM books) WHERE a.author_id IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_book = defaultdict(list)
    for book, author in links:
        find(author)
        by_book[book].append(author)
    for authors in by_book.values():
        for a in authors[1:]:
            ra, rb = find(a), find(authors[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    want = {a: (a, min(g), len(g)) for g in groups.values() for a in g}
    got = {r[0]: tuple(r) for r in analytics.coauthor_components(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_model_beats_majority_on_held_out(spark, data_root, folder, scratch_dir):
    d = os.path.join(data_root, folder)
    preds = analytics.rating_from_text_model(spark, d, os.path.join(scratch_dir, "models"))
    features = inputs.features_v1(spark, d)
    held = features.where(F.col("review_id").rlike("[01]$")).select("review_id", "rating")
    train = features.where(~F.col("review_id").rlike("[01]$"))
    majority = train.groupBy("rating").count().orderBy(F.desc("count"), "rating").first()["rating"]
    joined = held.join(preds, "review_id")
    assert joined.count() == held.count() == preds.count()
    n = joined.count()
    acc = joined.where(F.col("rating") == F.col("predicted_rating")).count() / n
    base = held.where(F.col("rating") == majority).count() / n
    assert acc >= base + 0.04, (acc, base)
    assert {r[0] for r in preds.select("predicted_rating").distinct().collect()} <= {1, 2, 3, 4, 5}
    assert os.listdir(os.path.join(scratch_dir, "models"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_are_unread_and_ranked(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    recs = analytics.book_recommendations(spark, d).collect()
    read = {(r[2], r[1]) for r in _clean(d).values()}
    per_user = defaultdict(list)
    for user, rank, book, score in recs:
        assert (user, book) not in read
        per_user[user].append((rank, score, book))
    users = {u for u, _ in read}
    assert set(per_user) <= users and len(per_user) > 0.9 * len(users)
    for items in per_user.values():
        items.sort()
        assert [r for r, _, _ in items] == list(range(1, len(items) + 1))
        assert len(items) <= 10
        assert all(items[i][1] >= items[i + 1][1] for i in range(len(items) - 1))
        assert len({b for _, _, b in items}) == len(items)


def test_near_duplicates_at_exact_boundary(spark):
    # Made-up texts: b holds 63 of a's 70 shingles, a Jaccard index of exactly 0.9.
    words = [f"w{i}" for i in range(72)]
    a = " ".join(words)
    b = " ".join(words[:65])
    df = spark.createDataFrame([("a", a), ("b", b)], "review_id string, review_text string")
    got = [tuple(r) for r in near_duplicate_pairs(df).collect()]
    assert got == [("a", "b", 0.9)]


def test_dense_ids_number_distinct_values_densely(spark):
    from quire.operators.learn import dense_ids

    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a", None, "d"]], "k string")
    got = dict(tuple(r) for r in dense_ids(df, "k", partitions=3).collect())
    assert set(got) == {"a", "b", "c", "d"}
    assert sorted(got.values()) == [0, 1, 2, 3]


def test_recommendations_follow_taste(spark):
    """Two made-up groups of readers love what the other group dislikes."""
    from random import Random

    from quire.operators.learn import recommend_books

    chance = Random(4)
    rows = []
    for reader in range(60):
        likes = "ab"[reader % 2]
        for book in chance.sample(range(40), 24):
            shelf = "ab"[book % 2]
            rows.append((f"{likes}{reader}", f"{shelf}{book}", 5 if shelf == likes else 1))
    ratings = spark.createDataFrame(rows, "user_id string, book_id string, rating int")
    recs = recommend_books(ratings, k=4, tastes=2).collect()
    assert len(recs) == 60 * 4
    assert sum(row["user_id"][0] == row["book_id"][0] for row in recs) >= 0.95 * len(recs)


def test_copies_are_linked_once(spark):
    """Made-up texts: fifty copies of one phrase, and one edited version of it."""
    from quire.operators.similarity import near_duplicate_links

    words = [f"w{n}" for n in range(60)]
    texts = [(f"r{n:02}", " ".join(words)) for n in range(50)]
    texts += [("s", " ".join([*words[:-1], "other"])), ("t", "too short"), ("u", "one two three four"), ("v", "one two three five")]
    found = near_duplicate_links(spark.createDataFrame(texts, "review_id string, review_text string")).collect()
    pairs = {(row["review_id_a"], row["review_id_b"]): row["similarity"] for row in found}
    assert pairs == {**{("r00", f"r{n:02}"): 1.0 for n in range(1, 50)}, ("r00", "s"): 57 / 59}


def _edited_texts(sizes):
    """Made-up texts, each with copies in which more and more words are changed."""
    chance = np.random.default_rng(7)
    texts = []
    for size in sizes:
        words = chance.integers(0, 400, size).tolist()
        for edits in range(5):
            for at in chance.integers(0, size, edits).tolist():
                words[at] = int(chance.integers(400, 800))
            texts.append((f"{size}-{edits}", " ".join(f"w{w}" for w in words)))
    return texts


def test_links_of_edited_texts_of_all_lengths(spark):
    texts = _edited_texts([11, 12, 20, 29, 30, 47, 65, 92, 120, 200, 333, 600, 1500])
    expected = {pair: pytest.approx(found) for pair, found in _brute_pairs(texts, 0.9).items()}
    rows = near_duplicate_pairs(spark.createDataFrame(texts, "review_id string, review_text string")).collect()
    assert len(expected) > 30
    assert {(r[0], r[1]): r[2] for r in rows} == expected


def test_candidate_search_exchanges_few_rows(spark):
    """Few rows for each text, none of them holding words, and no other text met for common phrases."""
    chance = np.random.default_rng(3)
    hashes = chance.integers(-(2**63), 2**63 - 1, 500)  # shingles that all sets choose from
    sets = [(str(i).encode(), chance.choice(hashes, 100, replace=False).tolist()) for i in range(300)]
    batch = pa.RecordBatch.from_pylist([{"set_key": key, "hashes": shingles} for key, shingles in sets])
    parts = pa.Table.from_batches(similarity._part_sums(0.9)(iter([batch])))
    assert parts.num_rows < 300 * 100 / 3
    assert len(set(parts["part"].to_pylist())) > 0.99 * parts.num_rows


def test_only_compared_texts_are_read_again(spark):
    """Made-up texts, some edited; one id stands on two different texts."""
    texts = [*_edited_texts([47, 92, 200, 333]), *((f"x{n}", " ".join(f"x{n}w{i}" for i in range(30))) for n in range(20))]
    texts += [("47-0", "another text under the same id"), ("y", "another text under the same id")]
    reviews = spark.createDataFrame(texts, "review_id string, review_text string")
    asked = []

    def rows_of(ids):
        asked.extend(row[0] for row in ids.collect())
        return reviews.join(ids, "review_id", "left_semi")

    found = {tuple(row) for row in near_duplicate_pairs(reviews, rows_of=rows_of).collect()}
    assert found == {tuple(row) for row in near_duplicate_pairs(reviews).collect()}
    assert ("47-0", "y", 1.0) in found and len(found) > 5
    assert set(asked) <= {name for name, _ in _edited_texts([47, 92, 200, 333])} and len(asked) == len(set(asked))
