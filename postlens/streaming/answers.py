"""Which mentions are answered: followed over the feed stream until no answer can come any more.

A mention and its answers are between the same two accounts. Pairs of accounts are many and most have few posts, so they
are dealt out over a fixed number of shares, and state is kept for each share. It holds the pairs' latest posts only: a
mention is reported, once, and forgotten when the watermark passes the time for answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postlens.functions.text import addressed_handles
from postlens.sources import feed
from postlens.streaming.runner import LIVE_TRIGGER, open_windows, output_of, start

ANSWER_SECONDS = 3600
MENTION_SCHEMA = "post_id long, author string, time timestamp, handle string, answers long, answered_at timestamp"
#: A post between two accounts, the first by name and the second; the time is in microseconds.
POST = ["first", "second", "id", "time", "first_writes"]
STATE_SCHEMA = "first array<string>, second array<string>, id array<long>, time array<long>, first_writes array<boolean>"
#: Shares of all pairs of accounts; a stream that goes on from a checkpoint needs the number it began with.
SHARES = 512


def mentions(lines: DataFrame) -> DataFrame:
    """(post_id, author, time, handle) of every other account that a post line mentions."""
    parsed = feed.with_parsed(lines)
    posts = parsed.where(feed.is_post(parsed)).select(feed.whole_number("$.id").alias("post_id"), feed.handle().alias("author"),
                                                      feed.post_time().alias("time"), F.variant_get("_doc", "$.text", "string").alias("text"))
    known = posts.where("post_id is not null and author is not null and time is not null")
    return known.select("post_id", "author", "time", F.explode(addressed_handles("text")).alias("handle")).where("handle <> author")


def answered(posts: pd.DataFrame, until: int | None = None) -> pd.DataFrame:
    """The ``POST`` rows of any pairs of accounts with their answers.

    Only posts up to the time ``until`` are returned; all count as answers.
    """
    time, first_writes = posts["time"].to_numpy(np.int64), posts["first_writes"].to_numpy(bool)
    side = posts.groupby(["first", "second"], sort=False).ngroup().to_numpy(np.int64) * 2 + first_writes
    # Times by their rank, so that side and time make one number to sort and search by.
    times = np.unique(time)
    rank = lambda t: np.searchsorted(times, t, "right")
    place = side * (len(times) + 1)
    order = np.argsort(place + rank(time), kind="stable")
    places, other = (place + rank(time))[order], (side ^ 1) * (len(times) + 1)
    begin = np.searchsorted(places, other + rank(time), "right")
    end = np.searchsorted(places, other + rank(time + ANSWER_SECONDS * 1_000_000), "right")
    first = pd.Series(np.append(time[order], 0)[begin], posts.index).where(end > begin)
    found = pd.DataFrame({"post_id": posts["id"], "author": posts["first"].where(first_writes, posts["second"]), "time": pd.to_datetime(posts["time"], unit="us", utc=True),
                          "handle": posts["second"].where(first_writes, posts["first"]), "answers": end - begin,
                          "answered_at": pd.to_datetime(first.astype("Int64"), unit="us", utc=True)})
    return found if until is None else found[time <= until]


def follow(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new posts of a share of pairs to its state, and report those whose time for answers is over."""
    known = [pd.DataFrame(dict(zip(POST, state.get)))] if state.exists else []
    new = [] if state.hasTimedOut else [f[POST] for f in frames]
    posts = pd.concat([*known, *new], ignore_index=True).drop_duplicates()
    until = (state.getCurrentWatermarkMs() - ANSWER_SECONDS * 1000) * 1000
    yield answered(posts, until)
    left = posts[posts["time"] > until]
    if len(left):
        state.update(tuple(left[c].tolist() for c in POST))
        state.setTimeoutTimestamp(int(left["time"].min()) // 1000 + ANSWER_SECONDS * 1000 + 1)
    elif state.exists:
        state.remove()


def start_answered_mentions(lines: DataFrame, base: str, trigger: dict = LIVE_TRIGGER, late: str = "2 days") -> StreamingQuery:
    """Append each mention in the feed ``lines`` to the table under ``base`` once its answers are known.

    An answer comes later than the mention, by an hour at most. Lines may come up to ``late`` out of order.
    """
    # A few large files are dealt out before their lines are parsed.
    posts = mentions(lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)).withWatermark("time", late)
    pairs = posts.select(F.least("author", "handle").alias("first"), F.greatest("author", "handle").alias("second"), F.col("post_id").alias("id"),
                         F.unix_micros("time").alias("time"), (F.col("author") < F.col("handle")).alias("first_writes"), F.col("time").alias("at"))
    found = pairs.withColumn("share", F.pmod(F.xxhash64("first", "second"), F.lit(SHARES))).groupBy("share").applyInPandasWithState(
        follow, MENTION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return start(found.writeStream.format("parquet").option("path", output_of(base)), base, trigger)


def open_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Mentions whose time for answers was not over when the input ended, with the answers so far."""
    state = open_windows(spark, base).where("groupState is not null").select("share", "groupState.*")
    posts = state.select("share", F.inline(F.arrays_zip(*POST))).toDF("share", *POST)
    return posts.groupBy("share").applyInPandas(lambda rows: answered(rows), MENTION_SCHEMA)
