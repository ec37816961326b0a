"""Aggregates and reports over the Silver and Gold review tables.

Every aggregate here is a `groupBy` with partial (map-side) aggregation, so a
book, user or rating holding a large share of the rows is combined in every
map task before the shuffle.  Windows are only used over inputs whose
partitions are bounded: per-book monthly rows, per-rating length histograms,
or a top-k whose partial limit runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import parse_review_time, space_words, utc_date, utc_month_start


def book_review_counts(curated: DataFrame) -> DataFrame:
    """Per book over curated rows: mean rating and rows with a review_id.

    Curated rows repeat a review once per author link, so a review with two
    authors counts twice.
    """
    return (
        curated.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.avg("rating").alias("avg_rating_per_book"),
            F.count("review_id").alias("review_count_per_book"),
        )
    )


def author_avg_rating(curated: DataFrame) -> DataFrame:
    """Per non-NULL author_id: mean rating and number of curated rows.

    Each co-author gets full credit for a shared review.
    """
    return (
        curated.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("reviews"))
    )


def word_count_stats(features: DataFrame) -> DataFrame:
    """One row: review count and min, max, mean and sum of review_length."""
    return features.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("review_length").alias("min_words"),
        F.max("review_length").alias("max_words"),
        F.avg("review_length").alias("avg_words"),
        F.sum("review_length").cast("long").alias("total_words"),
    )


def with_aggregates(curated: DataFrame, features: DataFrame) -> DataFrame:
    """Curated rows with per-book, per-author and overall word statistics.

    The grain of ``curated`` is kept.  The overall statistics are exactly one
    row of four numbers, so they are broadcast, within the same plan.  Author
    averages travel with their books, so whole reviews are joined by book_id
    only, by which curation has dealt them out already.  Every curated row has
    a book_id, since curation joins by it.
    """
    by_author = author_avg_rating(curated).select("author_id", "avg_rating")
    credits = curated.where(F.col("author_id").isNotNull()).select("book_id", "author_id").distinct()
    credited = (
        credits.join(by_author, "author_id")
        .groupBy("book_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("author_id", "avg_rating"))).alias("author_ratings"))
    )
    books = book_review_counts(curated).join(credited, "book_id", "left")
    overall = word_count_stats(features).select(
        "min_words", "max_words", F.col("avg_words").cast("double").alias("avg_words"), "total_words"
    )
    out = curated.join(books, "book_id", "left").crossJoin(F.broadcast(overall))
    return out.select(
        *curated.columns,
        "avg_rating_per_book",
        "review_count_per_book",
        F.col("author_ratings")[F.col("author_id")].alias("author_avg_rating"),
        *overall.columns,
    )


def review_rollup(standardized: DataFrame) -> DataFrame:
    """Row counts and mean rating per (language, book), per language and overall."""
    agg = standardized.rollup("language", "book_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "book").when(F.col("_g") == 1, "language").otherwise("all")
    )
    return agg.select(level.alias("level"), "language", "book_id", "reviews", "avg_rating")


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Per book: number of reviews at each star rating 1..5, and their total."""
    counts = [F.count_if(F.col("rating") == r).alias(f"r{r}") for r in range(1, 6)]
    return clean.groupBy("book_id").agg(*counts, F.count(F.lit(1)).alias("reviews"))


def _dated(clean: DataFrame) -> DataFrame:
    ts = parse_review_time("date_added")
    return clean.withColumn("_ts", ts).where(F.col("_ts").isNotNull())


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Per UTC month of date_added: reviews, mean rating, distinct books and users."""
    dated = _dated(clean).withColumn("month_start", utc_month_start("_ts"))
    return dated.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("book_id").alias("distinct_books"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def rating_moving_average(clean: DataFrame) -> DataFrame:
    """Per book and month: reviews, mean rating and the three-month mean.

    The three-month mean is over the rows of that month and the two calendar
    months before it.  The window runs over per-book monthly totals, so its
    partitions hold at most one row per month however popular the book.
    """
    dated = _dated(clean).withColumn("month_start", utc_month_start("_ts"))
    monthly = dated.groupBy("book_id", "month_start").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_sum")
    )
    index = F.year("month_start") * 12 + F.month("month_start")
    w = Window.partitionBy("book_id").orderBy(index).rangeBetween(-2, 0)
    return monthly.select(
        "book_id",
        "month_start",
        "reviews",
        (F.col("_sum") / F.col("reviews")).alias("avg_rating"),
        (F.sum("_sum").over(w) / F.sum("reviews").over(w)).alias("avg_rating_3m"),
    )


def _month_index(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def reviewer_cohorts(clean: DataFrame) -> DataFrame:
    """Retention: users of each first-review month active k months later.

    Rows are first reduced to distinct (user, month) pairs, so a prolific
    reviewer weighs no more than one row per month in the later steps.
    """
    months = (
        _dated(clean)
        .select("user_id", utc_month_start("_ts").alias("month"))
        .dropDuplicates()
    )
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = (_month_index("month") - _month_index("cohort_month")).cast("int")
    return (
        months.join(cohorts, "user_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def user_activity(clean: DataFrame) -> DataFrame:
    """Per reviewer: reviews, mean rating, distinct books, first and last review time."""
    ts = parse_review_time("date_added")
    return (
        clean.withColumn("_ts", ts)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("book_id").alias("books"),
            F.min("_ts").alias("first_review"),
            F.max("_ts").alias("last_review"),
        )
    )


def volume_outliers(clean: DataFrame, fence: float = 3.0) -> DataFrame:
    """Reviewers whose review count lies above Q3 + fence * (Q3 - Q1).

    Quartiles are exact nearest-rank values over the per-reviewer counts,
    computed from a histogram of those counts (one row per distinct count),
    so no step gathers all reviewers in one task.  Returns ``user_id,
    reviews, q1, q3, threshold``.
    """
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    hist = per_user.groupBy("reviews").agg(F.count(F.lit(1)).alias("_users"))
    # A window over the histogram: one row per distinct count.
    cumulative = hist.select(
        "reviews",
        F.sum("_users").over(Window.orderBy("reviews").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_users").over(Window.partitionBy()).alias("_total"),
    )
    quartiles = cumulative.agg(
        F.min(F.when(F.col("_cum") * 4 >= F.col("_total"), F.col("reviews"))).alias("q1"),
        F.min(F.when(F.col("_cum") * 4 >= F.col("_total") * 3, F.col("reviews"))).alias("q3"),
    ).first()
    if quartiles["q1"] is None:
        return per_user.limit(0).select(
            "user_id", "reviews", *[F.lit(None).cast(t).alias(n) for n, t in
                                    (("q1", "long"), ("q3", "long"), ("threshold", "double"))]
        )
    q1, q3 = quartiles["q1"], quartiles["q3"]
    threshold = q3 + fence * (q3 - q1)
    return per_user.where(F.col("reviews") > F.lit(threshold)).select(
        "user_id",
        "reviews",
        F.lit(q1).cast("long").alias("q1"),
        F.lit(q3).cast("long").alias("q3"),
        F.lit(float(threshold)).alias("threshold"),
    )


def user_rating_bias(clean: DataFrame) -> DataFrame:
    """Per reviewer: reviews, mean rating and mean deviation from the book means."""
    means = clean.groupBy("book_id").agg(F.avg("rating").alias("_book_mean"))
    rows = clean.join(means, "book_id").withColumn(
        "_dev", F.col("rating") - F.col("_book_mean")
    )
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("_dev").alias("avg_deviation"),
    )


def top_books(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` books with most rows, ties by book_id, with title and mean rating."""
    per_book = features.groupBy("book_id").agg(
        F.min("title").alias("title"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
    )
    order = [F.col("reviews").desc(), F.col("book_id").asc()]
    top = per_book.orderBy(*order).limit(n)
    # Ranking the n rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank_no"), "book_id", "title", "reviews", "avg_rating")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank_no",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by``, numbered from 1.

    A ``row_number() <= n`` filter, which Spark runs as a partial top-n per
    map task before the shuffle, so a hot group reaches one task as at most
    n rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_name) <= n)


def top_voted_reviews(features: DataFrame, n: int = 3) -> DataFrame:
    """Per book, the ``n`` reviews with most votes (NULL lowest), ties by review_id."""
    order = [F.col("n_votes").desc_nulls_last(), F.col("review_id").asc()]
    top = top_per_group(features, ["book_id"], order, n)
    return top.select("book_id", "rank_no", "review_id", "user_id", "n_votes", "rating")


def frequent_words(features: DataFrame, n: int = 20) -> DataFrame:
    """Per rating, the ``n`` most frequent words (ties by word).

    Words are the non-empty pieces of review_text split at single U+0020;
    punctuation, tabs and line feeds stay inside words.  Counts are partial
    aggregates, and the top ``n`` per rating is cut per map task before the
    shuffle, so neither common words nor large vocabularies pile up in a task.
    """
    words = features.select("rating", F.explode(space_words("review_text")).alias("word"))
    counts = words.groupBy("rating", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    top = top_per_group(counts, ["rating"], order, n)
    return top.select("rating", "rank_no", "word", "occurrences")


def language_summary(standardized: DataFrame) -> DataFrame:
    """Per language: link rows, distinct reviews, mean rating, distinct books."""
    return standardized.groupBy("language").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.countDistinct("review_id").alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("book_id").alias("books"),
    )


def book_features(features: DataFrame) -> DataFrame:
    """One row per book of the Gold feature table, the grain reports use."""
    return features.groupBy("book_id").agg(
        F.min("title").alias("title"),
        F.max("avg_rating_per_book").alias("avg_rating_per_book"),
        F.max("num_reviews_per_book").alias("num_reviews_per_book"),
        F.avg("review_length").alias("avg_review_length"),
        F.countDistinct("author_id").alias("authors"),
        F.countDistinct("user_id").alias("users"),
    )


def author_rating_trend(curated: DataFrame) -> DataFrame:
    """Per author and UTC year of date_added: curated rows, distinct reviews and
    mean rating over the rows, to follow an author's reception over time.

    Rows without an author or with an unparsable date are left out.
    """
    dated = curated.where(F.col("author_id").isNotNull()).withColumn(
        "_ts", parse_review_time("date_added")
    )
    return (
        dated.where(F.col("_ts").isNotNull())
        .groupBy("author_id", F.year(utc_date("_ts")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("link_rows"),
            F.countDistinct("review_id").alias("reviews"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def author_profile(authors: DataFrame, bridge: DataFrame, curated: DataFrame) -> DataFrame:
    """Per author: books credited, distinct reviews received and their mean rating.

    Authors without books or reviews are kept with zero counts.
    """
    books = (
        bridge.where(F.col("author_id").isNotNull())
        .select("author_id", "book_id")
        .dropDuplicates()
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("books"))
    )
    reviews = (
        curated.where(F.col("author_id").isNotNull())
        .select("author_id", "review_id", "rating")
        .dropDuplicates(["author_id", "review_id"])
        .groupBy("author_id")
        .agg(F.count("review_id").alias("reviews"), F.avg("rating").alias("avg_rating"))
    )
    out = authors.select("author_id", "name").join(books, "author_id", "left").join(
        reviews, "author_id", "left"
    )
    return out.select(
        "author_id",
        "name",
        F.coalesce("books", F.lit(0)).cast("long").alias("books"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_rating",
    )


def length_percentiles(features: DataFrame, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Per rating: rows and exact nearest-rank percentiles of review_length.

    The p-th percentile is the smallest length v with at least p% of the
    rating's rows at or below v.  Rows are first counted per (rating, length),
    so the ranking window sees one row per distinct length, not per review.
    """
    hist = features.groupBy("rating", "review_length").agg(F.count(F.lit(1)).alias("_n"))
    by_rating = Window.partitionBy("rating")
    running = by_rating.orderBy("review_length").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select(
        "rating",
        "review_length",
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(by_rating).alias("_total"),
    )
    picks = [
        F.min(
            F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col("review_length"))
        ).alias(f"p{p}")
        for p in percents
    ]
    return ranked.groupBy("rating").agg(F.max("_total").cast("long").alias("reviews"), *picks)


def approx_length_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per book: approximate median and 90th percentile of review_length.

    Quantile sketches merge map-side, so the largest books cost no more than
    the rest.  With the default accuracy the rank error is about n / 10000.
    """
    q = F.percentile_approx("review_length", [0.5, 0.9], accuracy)
    return features.groupBy("book_id").agg(q.alias("_q")).select(
        "book_id",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_distinct_reviewers(clean: DataFrame, lg_slots: int = 14) -> DataFrame:
    """Per book: HyperLogLog estimate of the distinct reviewers.

    The sketch starts as a short list and grows with the book's reviewers, to
    ``2 ** lg_slots`` slots, so the many small books take little memory.
    """
    sketch = F.hll_sketch_agg("user_id", lg_slots)
    return clean.groupBy("book_id").agg(F.hll_sketch_estimate(sketch).alias("reviewers"))
