"""Jobs on who reads what and when: books with the same readers, ratings as they
stood, reviews that others outrank, distinct readers, lasting shifts, ratings free of
their reviewers' leniency, and authors for misspelt names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import parse_review_time, utc_date, utc_month_start
from quire.operators.distinct_counts import daily_sketches, distinct_by_months, merged_sketches
from quire.operators.leniency import adjusted_means
from quire.operators.names import name_form, nearest_names
from quire.operators.overlap import most_overlapping
from quire.operators.running import outranked_by, running_sums
from quire.operators.shifts import rating_runs
from quire.operators.versions import incoming_versions, version_history
from quire.plans import inputs
from quire.plans.feed import feed_lines
from quire.plans.lake import lake_work_dir, read_source
from quire.sources.feed import parse_feed
from quire.sources.tables import path_exists, read_table, write_table


def also_reviewed_books(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each book, the ten books whose reviewers overlap most with its own."""
    clean = inputs.reviews_clean(spark, lake_dir).where("user_id <> '' AND book_id <> ''")
    found = most_overlapping(clean, "book_id", "user_id", k=10)
    return found.select(
        F.col("item").alias("book_id"),
        "rank_no",
        F.col("other").alias("other_book_id"),
        F.col("shared").alias("shared_reviewers"),
        "similarity",
    )


def standings(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Reviews with a current version at each moment, how many are edits, and their mean rating.

    ``history`` is a version history; ``moments`` has distinct values ``at``.  A version counts from
    its ``valid_from`` (always, if NULL) until the next one's.  It enters the sums when
    it becomes valid and leaves them when it is replaced, so moments and versions are not paired.
    """
    so_far = Window.partitionBy("review_id").orderBy(F.col("valid_from").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    versions = history.withColumn("edit", (F.count("*").over(so_far) > 1).cast("long")).where("is_current OR valid_to IS NOT NULL")
    one = F.lit(1).cast("long")
    enter = versions.select(F.unix_micros("valid_from").alias("at"), one.alias("reviews"), "edit", F.col("rating").cast("long").alias("stars"))
    leave = versions.where("valid_to IS NOT NULL").select(
        F.unix_micros("valid_to").alias("at"), (-one).alias("reviews"), (-F.col("edit")).alias("edit"), (-F.col("rating")).cast("long").alias("stars")
    )
    values = ["reviews", "edit", "stars"]
    # Versions without a time hold from the beginning.
    beginning = F.lit(-(2**60))
    changes = enter.unionByName(leave).groupBy(F.coalesce("at", beginning).alias("at")).agg(*[F.sum(v).alias(v) for v in values])
    none = F.lit(0).cast("long")
    asked = moments.select(F.unix_micros("at").alias("at"), *[none.alias(v) for v in values], F.lit(True).alias("asked"))
    summed = running_sums(changes.withColumn("asked", F.lit(False)).unionByName(asked), [], "at", values, upto=True)
    average = F.when(F.col("reviews") > 0, F.col("stars") / F.nullif("reviews", F.lit(0)))
    return summed.where("asked").select(
        F.timestamp_micros("at").alias("at"), "reviews", F.col("edit").alias("edited"), average.alias("avg_rating")
    )


def ratings_at_each_delivery(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How the reviews stood when each feed file arrived."""
    feed = feed_lines(spark, lake_dir)
    history = version_history(inputs.reviews_clean(spark, lake_dir), incoming_versions(parse_feed(feed)))
    files = feed.groupBy("file_name").agg(F.min("received_at").alias("arrived_at"))
    stood = standings(history, files.select(F.col("arrived_at").alias("at")).distinct())
    return files.join(stood, F.col("arrived_at") == F.col("at")).select("file_name", "arrived_at", "reviews", "edited", "avg_rating")


def earlier_reviews_with_more_votes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each Gold review, how many older reviews of its book have more votes."""
    features = inputs.features_v1(spark, lake_dir)
    rows = features.select("review_id", "book_id", "n_votes", parse_review_time("date_added").alias("added_at")).checkpoint()
    counted = outranked_by(rows.withColumn("micros", F.unix_micros("added_at")), "review_id", "book_id", "micros", "n_votes")
    return rows.join(counted, "review_id", "left").select("review_id", "book_id", "n_votes", "added_at", "outranked_by")


def _dated(clean: DataFrame) -> DataFrame:
    return clean.withColumn("added_at", parse_review_time("date_added")).where("added_at IS NOT NULL")


def add_daily_reviewers(reviews: DataFrame, path: str) -> DataFrame:
    """Add clean reviews to the stored sketches of each day's reviewers, reading no earlier review."""
    new = daily_sketches(_dated(reviews).withColumn("day", utc_date("added_at")), "day", "user_id")
    if path_exists(reviews.sparkSession, path):
        new = merged_sketches(read_table(reviews.sparkSession, path), new)
    return write_table(new, path)


def distinct_reviewers_by_period(spark: SparkSession, lake_dir: str, path: str | None = None) -> DataFrame:
    """Estimated number of different reviewers between any two months, from stored daily sketches."""
    target = path or lake_work_dir(spark, lake_dir, "gold", "reviewers_per_day")
    stored = add_daily_reviewers(inputs.reviews_clean(spark, lake_dir), target)
    return distinct_by_months(stored).withColumnRenamed("people", "reviewers")


def rating_change_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The months in which each book's ratings shifted lastingly."""
    dated = _dated(inputs.reviews_clean(spark, lake_dir)).withColumn("month_start", utc_month_start("added_at"))
    stars = F.col("rating").cast("long")
    monthly = dated.groupBy("book_id", "month_start").agg(F.count("*").alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("q"))
    return rating_runs(monthly)


def adjusted_book_ratings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each book's mean rating, and its rating free of how lenient its reviewers are."""
    clean = inputs.reviews_clean(spark, lake_dir)
    found = adjusted_means(clean.select(F.col("book_id").alias("item"), F.col("user_id").alias("rater"), "rating"))
    return found.select(
        F.col("item").alias("book_id"),
        F.col("ratings").alias("reviews"),
        F.col("mean").alias("avg_rating"),
        F.col("adjusted").alias("adjusted_rating"),
    )


def match_printed_authors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Authors for printed names that no author has exactly, but for two edits or the word order."""
    authors = read_source(spark, lake_dir, "authors").where("name IS NOT NULL")
    printed = read_source(spark, lake_dir, "books").where("author_name IS NOT NULL").groupBy("author_name")
    missed = printed.agg(F.count("*").alias("listings")).join(authors, F.col("author_name") == authors["name"], "left_anti")
    missed = missed.withColumn("form", name_form("author_name"))
    found = nearest_names(missed, authors.select(name_form("name").alias("form"), F.col("author_id").alias("id")))
    return missed.join(found, "form").select("author_name", "distance", F.col("ids").alias("author_ids"), "listings")
