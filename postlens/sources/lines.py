"""Line streams from any Structured Streaming source, in the shape of the line table.

The line jobs read ``(line_id, arrived_at, value)``.  A relay that lands text files, or a
socket used as a pass-through, gives only ``value`` (a socket can add ``timestamp``); the
missing columns are filled here: ``arrived_at`` is the source's timestamp or else the
micro-batch time (``current_timestamp()`` is fixed per micro-batch), and ``line_id`` is null
because such sources carry no sequence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text",
                **options: str) -> DataFrame:
    """Lines of ``fmt`` (``text`` files under ``path`` by default) as (line_id, arrived_at, value)."""
    reader = spark.readStream.format(fmt).options(**options)
    raw = reader.load(path) if path is not None else reader.load()
    return as_lines(raw)


def as_lines(raw: DataFrame) -> DataFrame:
    """Give a frame with a ``value`` column the line table's columns."""
    arrived = F.col("timestamp") if "timestamp" in raw.columns else F.current_timestamp()
    line_id = F.col("line_id") if "line_id" in raw.columns else F.lit(None).cast("long")
    return raw.select(line_id.alias("line_id"), arrived.alias("arrived_at"),
                      F.col("value").cast("string").alias("value"))
