"""Collapsing replays and edits of posts.

A post can arrive several times: a replay is an exact copy, an edit comes later with the
same ``post_id`` and new text.  Every job that reports on "current posts" first keeps the
latest-received row per ``post_id``.  That is one hash shuffle on ``post_id`` followed by
a sort inside each partition; ``post_id`` has few rows per value, so no key is hot, and
the window's group limit lets Spark drop losing rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "post_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (ties are identical copies)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_version(df: DataFrame, key: str = "post_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (the first delivery)."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_posts(posts: DataFrame) -> DataFrame:
    """Latest row per ``post_id`` plus ``versions`` (distinct arrivals) and ``copies`` (rows).

    One ascending window over ``received_at`` gives all three at once: the last row of
    the partition is the latest version, its dense rank counts distinct arrival times,
    and its row number counts rows.
    """
    w = Window.partitionBy("post_id").orderBy(F.col("received_at").asc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        posts.withColumn("_rn", F.row_number().over(w))
        .withColumn("copies", F.count(F.lit(1)).over(whole))
        .withColumn("versions", F.dense_rank().over(w).cast("long"))
        .where(F.col("_rn") == F.col("copies"))
        .drop("_rn")
        .select(*posts.columns, "versions", "copies")
    )
