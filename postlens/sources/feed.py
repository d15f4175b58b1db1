"""Parsing the JSON feed: typed posts from raw lines, and a quarantine of bad lines.

Each line is parsed once into a Variant (``try_parse_json``), which keeps the JSON type of
every field: the job can tell a string ``text`` from a number, list, object or null, and
large integer ids stay exact.  All of it is row-local, so parsing runs in the scan's stage
with no shuffle, in batch and streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space at either end of a line (as Python's str.strip() sees it), and one byte
# order mark at the start.
EDGE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"
LINE_TRIM = r"^" + EDGE_SPACE + r"*\x{FEFF}?" + EDGE_SPACE + r"*|" + EDGE_SPACE + r"+$"

# Closes the array that a line is parsed in; not a text that feeds contain.
END_MARK = "end-of-line-7c1f2e90"
# ISO-8601 date, time of day (seconds and fraction optional) and zone.
ISO_DATE, ISO_CLOCK, ISO_ZONE = r"\d{4}-\d{2}-\d{2}", r"[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?", r"\s*(Z|[+-]\d{2}(:?\d{2})?)"

REASON_MALFORMED = "malformed"
REASON_MISSING_TEXT = "missing_text"
REASON_NON_STRING_TEXT = "non_string_text"


def landed_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of the JSON files landed under ``path``, in the shape of the feed line table.

    Each file is read whole (one task per file, so line numbers are exact) and split at
    ``\\n``; ``received_at`` is the file's modification time.  A final empty piece after the
    last newline is not a line.  With ``stream`` the folder is watched for new files.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"), "value")
    pieces = F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)
    lines = files.select("file_name", "received_at",
                         F.posexplode(F.when(F.col("value") == "", F.array().cast("array<string>"))
                                      .otherwise(pieces)).alias("_i", "value"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"),
                        "received_at", "value")


def trimmed_line(value: Column | str = "value") -> Column:
    """The line without surrounding white space and one leading byte order mark."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, LINE_TRIM, "")


def with_parsed(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_doc`` (the Variant, null when malformed), ``_object`` and ``_text_type``.

    Each line is parsed once.  The parse sits inside a one-element ``inline``, a generator,
    so filters on its result stay above it instead of being pushed down with the parse
    copied into them.  A valid JSON value is an object exactly when its trimmed text starts
    with ``{``, which is much cheaper than describing the whole document; only the ``text``
    field's type is inspected.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = trimmed_line(value)
    # The parser stops at the end of the first value: with the line inside an array, anything that
    # follows the line's value keeps the closing mark out of its place.
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{END_MARK}"]')))
    once = F.struct(whole.alias("_whole"), line.startswith("{").alias("_object"))
    parsed = lines.select("*", F.inline(F.array(once)))
    complete = F.try_variant_get("_whole", "$[1]", "string") == END_MARK
    parsed = parsed.withColumn("_doc", F.when(complete, F.variant_get("_whole", "$[0]", "variant"))).drop("_whole")
    return parsed.withColumn(
        "_text_type", F.schema_of_variant(F.variant_get("_doc", "$.text", "variant")))


def is_post(parsed: DataFrame) -> Column:
    """The line is a JSON object whose top-level ``text`` is a string."""
    return F.coalesce(F.col("_doc").isNotNull() & F.col("_object")
                      & (F.col("_text_type") == "STRING"), F.lit(False))


def reject_reason() -> Column:
    """Why a parsed line carries no usable text; null for a usable post line."""
    tt = F.col("_text_type")
    return (F.when(F.col("_doc").isNull(), REASON_MALFORMED)
            .when(~F.col("_object"), REASON_MISSING_TEXT)
            .when(tt.isNull() | (tt == "VOID"), REASON_MISSING_TEXT)
            .when(tt != "STRING", REASON_NON_STRING_TEXT))


def whole_number(path: str) -> Column:
    """The long at ``path`` of ``_doc``; null for other JSON types, fractions and texts."""
    kind = F.schema_of_variant(F.variant_get("_doc", path, "variant"))
    return F.when(kind == "BIGINT", F.try_variant_get("_doc", path, "bigint"))


def text_value(path: str) -> Column:
    """The text at ``path`` of ``_doc``; null for other JSON types."""
    kind = F.schema_of_variant(F.variant_get("_doc", path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get("_doc", path, "string"))


def number(path: str) -> Column:
    """The number at ``path`` of ``_doc`` as a double; null for other JSON types."""
    kind = F.schema_of_variant(F.variant_get("_doc", path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get("_doc", path, "double"))


def post_time(needs_zone: bool = False) -> Column:
    """``created_at`` of ``_doc`` as a timestamp; null unless it is an ISO-8601 text.

    A time without a zone is in UTC, whatever zone the session has; with ``needs_zone`` it is null.
    """
    created = text_value("$.created_at")
    zoned = F.when(created.rlike(f"^{ISO_DATE}{ISO_CLOCK}{ISO_ZONE}$"), created)
    if not needs_zone:
        zoned = F.coalesce(zoned, F.when(created.rlike(f"^{ISO_DATE}{ISO_CLOCK}$"), F.concat(created, F.lit("Z"))),
                           F.when(created.rlike(f"^{ISO_DATE}$"), F.concat(created, F.lit("T00:00Z"))))
    seconds = F.regexp_replace(zoned, r"^(.{13}:\d{2})(?!:)", "$1:00")  # Spark wants seconds before a zone
    return F.try_to_timestamp(F.replace(seconds, F.lit(","), F.lit(".")))


def post_fields(needs_zone: bool = False) -> list[Column]:
    """Typed post fields read from ``_doc``; a field of another JSON type is null."""
    return [
        whole_number("$.id").alias("post_id"),
        whole_number("$.user.id").alias("user_id"),
        post_time(needs_zone).alias("time"),
        F.variant_get("_doc", "$.text", "string").alias("text"),
        text_value("$.lang").alias("lang"),
        number("$.coordinates[0]").alias("lon"),
        number("$.coordinates[1]").alias("lat"),
    ]


def handle() -> Column:
    """The author's lower-cased handle; null if it is empty or not a text."""
    return F.nullif(F.lower(text_value("$.user.handle")), F.lit(""))


def reply_count() -> Column:
    """The post object's ``reply_count`` as a long; null when absent or not a whole number."""
    return whole_number("$.reply_count")


def parse_posts(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Typed posts from lines that hold a post object with string text; ``keep`` passes through."""
    parsed = with_parsed(lines)
    return parsed.where(is_post(parsed)).select(*keep, *post_fields())


def rejected(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines without usable post text, with ``reason``; ``keep`` passes through."""
    parsed = with_parsed(lines)
    return parsed.withColumn("reason", reject_reason()) \
        .where(F.col("reason").isNotNull()).select(*keep, "reason")
