"""Models over the Gold reviews: star rating from text, and book
recommendations from the ratings of similar readers.

Both use Spark ML, so training and scoring run on executors against
partitioned data; nothing but model coefficients reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, UnivariateFeatureSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.aggregates import top_per_group


def is_held_out(review_id: str = "review_id"):
    """Held-out reviews: those whose review_id ends in '0' or '1'."""
    return F.col(review_id).rlike("[01]$")


WORD_SLOTS = 1 << 16
FALSE_DISCOVERIES = 0.3  # share of the kept slots that may go with no rating; from cross-validation


def train_rating_model(train: DataFrame) -> PipelineModel:
    """Fit star rating on text, from rows with ``review_text`` and ``rating``.

    Words are runs of letters, digits and apostrophes, lower-cased.  Each
    review contributes each word once, which keeps long reviews from
    dominating.  Words are hashed, so none is left out for being rare and no
    vocabulary is gathered.  A chi-square test over all training reviews finds
    the slots that go with the rating; multinomial naive Bayes weighs them.
    The training rows are written once, since fitting reads them several times.
    """
    labelled = train.where(F.col("rating").isNotNull() & F.col("review_text").isNotNull())
    words = RegexTokenizer(
        inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True
    )
    presence = HashingTF(inputCol="_words", outputCol="_presence", numFeatures=WORD_SLOTS, binary=True)
    label = (F.col("rating") - 1).cast("double").alias("_label")
    rows = presence.transform(words.transform(labelled.select("review_text", label))).select("_presence", "_label").checkpoint()
    test = UnivariateFeatureSelector(
        featuresCol="_presence", labelCol="_label", outputCol="features", selectionMode="fdr"
    )
    test = test.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(FALSE_DISCOVERIES)
    telling = test.fit(rows)
    if telling.selectedFeatures:
        model = NaiveBayes(featuresCol="features", labelCol="_label").fit(telling.transform(rows))
        return PipelineModel([words, presence, telling, model])
    return PipelineModel([words, presence, NaiveBayes(featuresCol="_presence", labelCol="_label").fit(rows)])


def predict_ratings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``review_id, predicted_rating`` (1..5) for each row."""
    scored = model.transform(rows.withColumn("_label", F.lit(0.0)))
    return scored.select("review_id", (F.col("prediction") + 1).cast("int").alias("predicted_rating"))


def dense_ids(values: DataFrame, col: str, partitions: int | None = None) -> DataFrame:
    """``col, <col>_idx``: distinct values numbered 0..n-1 without a single task.

    Values are hash-partitioned (into the session's shuffle partition count
    unless ``partitions`` is given), numbered within each partition in value
    order, and offset by the sizes of the partitions before them (a table of
    one row per partition).
    """
    if partitions is None:
        partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).dropDuplicates()
    parted = distinct.repartition(partitions, col).withColumn("_p", F.spark_partition_id())
    local = parted.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_p").orderBy(col)) - 1
    )
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # A window over the per-partition sizes: one row per partition.
    offsets = sizes.select(
        "_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off")
    )
    return local.join(F.broadcast(offsets), "_p").select(
        col, (F.col("_off") + F.col("_i")).cast("int").alias(f"{col}_idx")
    )


def recommend_books(
    ratings: DataFrame,
    k: int = 10,
    tastes: int = 64,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """Top ``k`` unread books per reviewer, from readers of similar taste.

    Alternating least squares gives each reader and book a vector; readers with
    similar ratings lie close together.  They are grouped into ``tastes`` by
    k-means, and books are ranked once for each group.  A reader who read n
    books needs no more than the first n + k ranks of the group, so the work
    grows with the number of ratings and not with readers times books.
    Returns ``user_id, rank_no, book_id, score``; the score is the rating that
    the group's average reader would give.
    """
    rated = ratings.select("user_id", "book_id", F.col("rating").cast("float").alias("rating")).checkpoint()
    users = dense_ids(rated, "user_id").checkpoint()
    books = dense_ids(rated, "book_id").checkpoint()
    if users.isEmpty():
        return rated.selectExpr("user_id", "0 AS rank_no", "book_id", "0D AS score")
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_id_idx",
        itemCol="book_id_idx",
        ratingCol="rating",
        seed=seed,
    )
    model = als.fit(rated.join(users, "user_id").join(books, "book_id"))
    readers = model.userFactors.withColumn("vector", array_to_vector("features"))
    groups = KMeans(featuresCol="vector", k=max(2, min(tastes, users.count())), seed=seed).fit(readers)
    member = groups.transform(readers).select(F.col("id").alias("user_id_idx"), F.col("prediction").alias("taste"))

    centres = F.array(*[F.array(*map(F.lit, centre.tolist())) for centre in groups.clusterCenters()])
    scores = F.transform(
        centres,
        lambda centre: F.aggregate(
            F.zip_with(centre, F.col("features"), lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part
        ),
    )
    scored = model.itemFactors.select(F.col("id").alias("book_id_idx"), F.posexplode(scores).alias("taste", "score"))
    best_first = Window.partitionBy("taste").orderBy(F.col("score").desc(), "book_id_idx")
    ranked = scored.withColumn("place", F.row_number().over(best_first)).join(books, "book_id_idx")

    read = rated.select("user_id", "book_id").distinct()
    wanted = (
        read.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(users, "user_id")
        .join(member, "user_id_idx")
        .select("user_id", "taste", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    )
    unread = wanted.join(ranked, ["taste", "place"]).join(read, ["user_id", "book_id"], "left_anti")
    top = top_per_group(unread, ["user_id"], [F.col("place").asc()], k)
    return top.select("user_id", "rank_no", "book_id", "score")
