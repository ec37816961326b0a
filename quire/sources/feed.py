"""Bronze review feed: raw JSON lines into typed Silver rows.

Each feed row holds one raw line.  A line is accepted when it is exactly one
JSON object whose eight declared keys are absent, null, or of the declared
JSON type: strings for the ids, text and dates, integers within 32-bit range
for ``rating`` and ``n_votes``.  Everything else is quarantined with a reason,
so the accepted rows and the quarantine together hold every line once.

The line is parsed once into Spark's VARIANT type, and the JSON type of every
key is read from the variant, so a number given for a string key (which a
schema-driven JSON reader would silently turn into text) is caught without
leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quire.sources.tables import path_exists, write_table

# Declared keys of a feed record and their JSON types.
FEED_STRING_KEYS = ("user_id", "book_id", "review_id", "review_text", "date_added", "date_updated")
FEED_INT_KEYS = ("rating", "n_votes")
DECLARED_KEYS = FEED_STRING_KEYS + FEED_INT_KEYS

# Variant type names that hold a JSON integer.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a line is set aside.
NOT_OBJECT = "not_object"
BAD_TYPE = "bad_type"

# Schema of the Bronze JSON record, as declared (never inferred).
FEED_RECORD_SCHEMA = StructType(
    [StructField(k, StringType()) for k in ("user_id", "book_id", "review_id")]
    + [StructField("rating", IntegerType()), StructField("review_text", StringType())]
    + [StructField(k, StringType()) for k in ("date_added", "date_updated")]
    + [StructField("n_votes", IntegerType())]
)

# Schema of the typed Silver feed table.
FEED_ROWS_SCHEMA = StructType(
    [
        StructField("seq_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("book_id", StringType()),
        StructField("rating", IntegerType()),
        StructField("review_text", StringType()),
        StructField("date_added", StringType()),
        StructField("date_updated", StringType()),
        StructField("n_votes", IntegerType()),
    ]
)

# Schema of a raw feed table: one row per delivered line.
FEED_LINES_SCHEMA = StructType(
    [
        StructField("seq_no", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("line", StringType(), False),
    ]
)

QUARANTINE_COLUMNS = ("seq_no", "file_name", "line_no", "reason", "line")


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed line) and ``reason`` (NULL when accepted)."""
    # The variant reader stops after the first value.  Only a line that is one
    # value and nothing else parses both as the one element of an array and as
    # the value of a key.
    listed = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), "line", F.lit("}")))
    # The optimizer copies an expression into every later use, but never across an
    # explode: going through arrays of one element, each line is parsed twice in all.
    once = feed.withColumn("_once", F.explode(F.array(F.struct(listed.alias("listed"), keyed.isNotNull().alias("keyed")))))
    listed = F.col("_once.listed")
    alone = listed.isNotNull() & F.col("_once.keyed") & F.variant_get(listed, "$[1]", "variant").isNull()
    value = F.when(alone, F.variant_get(listed, "$[0]", "variant"))
    parsed = once.withColumn("_v", F.explode(F.array(value))).drop("_once")
    pv = F.col("_v")
    is_object = pv.isNotNull() & F.schema_of_variant(pv).startswith("OBJECT")
    checks = []
    for key in FEED_STRING_KEYS:
        t = F.schema_of_variant(F.variant_get(pv, f"$.{key}", "variant"))
        checks.append(t.isNull() | t.isin("VOID", "STRING"))
    for key in FEED_INT_KEYS:
        t = F.schema_of_variant(F.variant_get(pv, f"$.{key}", "variant"))
        in_range = F.try_variant_get(pv, f"$.{key}", "int").isNotNull()
        checks.append(t.isNull() | (t == "VOID") | (t.isin(*_INTEGER_TYPES) & in_range))
    well_typed = checks[0]
    for c in checks[1:]:
        well_typed = well_typed & c
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_OBJECT))
        .when(~well_typed, F.lit(BAD_TYPE))
    )
    return parsed.withColumn("reason", reason)


def _typed_fields(pv: Column) -> list[Column]:
    return [
        F.variant_get(pv, "$.review_id", "string").alias("review_id"),
        F.variant_get(pv, "$.user_id", "string").alias("user_id"),
        F.variant_get(pv, "$.book_id", "string").alias("book_id"),
        F.variant_get(pv, "$.rating", "int").alias("rating"),
        F.variant_get(pv, "$.review_text", "string").alias("review_text"),
        F.variant_get(pv, "$.date_added", "string").alias("date_added"),
        F.variant_get(pv, "$.date_updated", "string").alias("date_updated"),
        F.variant_get(pv, "$.n_votes", "int").alias("n_votes"),
    ]


def accepted_rows(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the accepted lines of a `classify_lines` result.

    ``keep`` names extra columns of ``classified`` to carry along in front.
    """
    return classified.where(F.col("reason").isNull()).select(
        *keep, "seq_no", "received_at", *_typed_fields(F.col("_v"))
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines of a `classify_lines` result, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed Silver rows of every well-formed feed line; redeliveries kept."""
    return accepted_rows(classify_lines(feed))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Every feed line that `parse_feed` rejects, with its reason."""
    return quarantined_lines(classify_lines(feed))


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw feed lines, read with the declared line schema."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(path)


def number_lines(raw: DataFrame) -> DataFrame:
    """Feed lines of text rows read with their file's metadata.

    ``file_name`` is without folders, ``line_no`` the 0-based line within the
    file, and ``seq_no`` the pair of both: it orders lines by arrival, and later
    files never change it.  ``received_at`` is the file's modification time.
    """
    numbered = raw.withColumn("_id", F.monotonically_increasing_id())
    # A Bronze file is one hour or day of arrivals, so numbering lines per file
    # keeps every window partition bounded.
    w = Window.partitionBy("_path").orderBy("_start", "_id")
    named = numbered.withColumns(
        {"file_name": F.element_at(F.split("_path", "/"), -1), "line_no": (F.row_number().over(w) - 1).cast("int")}
    )
    return named.select(F.struct("file_name", "line_no").alias("seq_no"), "file_name", "line_no", "received_at", "line")


LINE_COLUMNS = (
    "value AS line",
    "_metadata.file_path AS _path",
    "_metadata.file_block_start AS _start",
    "_metadata.file_modification_time AS received_at",
)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw Bronze JSON files as feed lines; only a line feed ends a line."""
    return number_lines(spark.read.option("lineSep", "\n").text(path).selectExpr(*LINE_COLUMNS))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines from a table of lines or from a folder of raw ``.json`` files."""
    if path_exists(spark, f"{path.rstrip('/')}/*.json"):
        return read_json_lines(spark, path)
    return read_feed_table(spark, path)


def ingest_json(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: StructType = FEED_RECORD_SCHEMA,
    format: str = "parquet",
) -> DataFrame:
    """Convert Bronze JSON files to a Silver table with a declared schema.

    Records are parsed with the given schema (never an inferred one); lines
    that do not parse are kept in ``_corrupt_record`` rather than dropped.
    Returns the written table read back.
    """
    full = StructType(schema.fields + [StructField("_corrupt_record", StringType())])
    df = (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(src)
    )
    return write_table(df, dst, format)
