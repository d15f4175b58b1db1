"""CSV archives of (time, text): parsing landed archive files, writing and reading our own.

Landed archives arrive as one row per file with the whole file in ``content``.  Records
are cut out of the content with a regular expression that follows CSV quoting (a quoted
field may span lines and doubles its quotes), so every file is parsed inside its own task
with no shuffle and the record order of the file is kept.  The two archive writers differ
in how they mark null text (an empty unquoted field, or ``\\N``); both read as null, while a
quoted empty field is the empty string.

Archives written by this library use Spark's CSV writer with the options below: a header
per part file, whole-second UTC times, edge white space kept, quoting with doubled quotes,
null as an empty unquoted field and the empty string as ``""``.  Reading uses the same
options with a sentinel null marker, so an unquoted empty field reads as null and a quoted
empty field as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = "time timestamp, text string"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# One CSV record of the archive: an unquoted time field, a comma, and a text field that is either
# quoted (doubled quotes inside, line breaks allowed) or taken as written to the end of the line, quotes
# included; then \n or \r\n.  A line without a comma is a record without text, so no line goes missing.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
RECORD = r'(?=[^\r\n])([^,\r\n]*+)(?:,(' + QUOTED_FIELD + r'(?=\r?\n|$)|[^\r\n]*+))?+(?:\r?\n|$)'
HEADER = ("time", "text")
NULL_MARKER = r"\N"
EDGE_BLANKS = r"^[ \t]+|[ \t]+$"

WRITE_OPTIONS = {
    "header": "true",
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timeZone": "UTC",
}
# Read options: an unquoted empty field yields the sentinel, which the reader maps to null.
READ_OPTIONS = {**{k: v for k, v in WRITE_OPTIONS.items() if k not in ("nullValue", "emptyValue")},
                "multiLine": "true", "nullValue": "\u0000null\u0000", "emptyValue": "",
                "mode": "FAILFAST", "recursiveFileLookup": "true"}


def _text_value(raw: Column) -> Column:
    """The text of a raw field: quoted content with quotes undoubled; empty or \\N is null."""
    quoted = raw.startswith('"') & raw.rlike("^" + QUOTED_FIELD + r"\z")
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return (F.when(quoted, inner)
            .when((raw == "") | (raw == F.lit(NULL_MARKER)), F.lit(None).cast("string"))
            .otherwise(raw))


def utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z"))


def parse_archive_files(files: DataFrame, content: str = "content",
                        keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per data record of each file: ``keep`` columns, ``row_no``, ``time``, ``text``.

    The first record is the header; later records equal to the header are skipped; row_no
    counts the remaining records from 1 in file order.
    """
    times = F.regexp_extract_all(F.col(content), F.lit(RECORD), 1)
    texts = F.regexp_extract_all(F.col(content), F.lit(RECORD), 2)
    records = F.arrays_zip(times.alias("t"), texts.alias("x"))
    data = F.filter(records, lambda r, i: (i > 0) & ~((r["t"] == HEADER[0]) & (r["x"] == HEADER[1])))
    exploded = files.select(*keep, F.posexplode(data).alias("_i", "_r"))
    return exploded.select(
        *keep, (F.col("_i") + 1).cast("int").alias("row_no"),
        utc_timestamp(F.regexp_replace(F.col("_r.t"), EDGE_BLANKS, "")).alias("time"),
        _text_value(F.col("_r.x")).alias("text"))


def write_archive(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write (time, text) rows as CSV part files with a header under ``path``."""
    df.select("time", "text").write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV part file under ``path`` (sub-folders included) as (time, text)."""
    return spark.read.schema(ARCHIVE_SCHEMA).options(**READ_OPTIONS).csv(path)
