"""Streaming jobs checked against the same transforms run as batch jobs over the tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.functions import text as T
from postlens.functions.timeutil import window_end
from postlens.operators.dedup import first_version, latest_version
from postlens.functions.text import hashtags
from postlens.operators.merge import committed_versions, read_current
from postlens.plans import feed_jobs, stream_jobs
from postlens.plans.common import lexicon
from postlens.sources.tables import read_table, work_dir
from postlens.streaming import jobs
from postlens.streaming.runner import UNTIL_DONE, output_of, read_batches, run_to_end


def _bag(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _scored_lines_batch(spark, root):
    lines = read_table(spark, root, "text_lines").select("line_id", F.col("value").alias("text"))
    return scoring.score(lines, lexicon(spark, root), "text") \
        .withColumn("label", scoring.rounded_label("compound"))


def test_live_sentiment_equals_batch_scoring(spark, sf001):
    cols = ["line_id", "text", "neg", "neu", "pos", "compound", "label"]
    assert _bag(stream_jobs.live_sentiment(spark, sf001), cols) == \
        _bag(_scored_lines_batch(spark, sf001), cols)


def test_live_preview_is_first_twenty_lines(spark, sf001):
    got = [r.line_id for r in stream_jobs.live_preview(spark, sf001).collect()]
    ids = sorted(r.line_id for r in read_table(spark, sf001, "text_lines").select("line_id").collect())
    assert got == ids[:20]


def test_label_counts_and_dashboard(spark, sf001):
    batch = _scored_lines_batch(spark, sf001).groupBy("label").count()
    expected = {r["label"]: r["count"] for r in batch.collect()}
    got = {r.label: r.n for r in stream_jobs.live_sentiment_counts(spark, sf001).collect()}
    assert got == expected
    [row] = stream_jobs.dashboard_snapshot(spark, sf001).collect()
    assert row.labels == [str(k) for k in sorted(expected)]
    assert row.data == [expected[k] for k in sorted(expected)]


def test_stream_hashtag_totals_equal_batch_counts(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    batch = lines.select(F.explode(T.hashtags("value")).alias("hashtag")).groupBy("hashtag").count()
    assert _bag(stream_jobs.stream_hashtag_totals(spark, sf001), ["hashtag", "n"]) == \
        _bag(batch.withColumnRenamed("count", "n"), ["hashtag", "n"])


def test_stream_archive_reads_back(spark, sf001):
    base = work_dir(spark, "test_stream_archive")
    run_to_end(jobs.start_stream_archive(spark, sf001, base, trigger=UNTIL_DONE))
    index = read_batches(spark, output_of(base) + "/index")
    back = stream_jobs.stream_archive_read_back(spark, base)
    lines = read_table(spark, sf001, "text_lines").select(
        window_end("arrived_at", 2).alias("time"), F.col("value").alias("text"))
    assert _bag(back, ["time", "text"]) == _bag(lines, ["time", "text"]) == _bag(index, ["time", "text"])


def test_first_line_per_window_reports_every_window(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    batch = lines.groupBy(F.window("arrived_at", "2 seconds").alias("w")).agg(
        F.min(F.struct("line_id", "value")).alias("f")).select(
        F.col("w.end").alias("time"), F.col("f.line_id").alias("line_id"), F.col("f.value").alias("text"))
    cols = ["time", "line_id", "text"]
    assert _bag(stream_jobs.stream_archive_first_line(spark, sf001), cols) == _bag(batch, cols)


def test_windowed_sentiment_counts_every_row_of_one_batch(spark, sf001):
    got = stream_jobs.stream_windowed_sentiment(spark, sf001)
    posts = read_table(spark, sf001, "posts").where("created_at is not null")
    assert got.agg(F.sum("n")).first()[0] == posts.count()
    assert got.groupBy("window_start", "label").count().where("count > 1").count() == 0


def test_post_streams_equal_batch_forms(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    cols = posts.columns
    assert _bag(stream_jobs.stream_dedup_posts(spark, sf001), cols) == _bag(first_version(posts), cols)
    assert _bag(stream_jobs.stream_posts_upsert(spark, sf001), cols) == _bag(latest_version(posts), cols)
    scored = stream_jobs.stream_scored_posts(spark, sf001)
    assert scored.count() == posts.count()


def test_stream_feed_ingest_equals_batch_ingest(spark, sf001):
    cols = feed_jobs.INGEST_COLUMNS
    assert _bag(stream_jobs.stream_feed_ingest(spark, sf001), cols) == \
        _bag(feed_jobs.feed_ingest(spark, sf001), cols)


def test_restart_neither_loses_nor_repeats(spark, sf001):
    base = work_dir(spark, "test_restart")
    for _ in range(2):
        run_to_end(jobs.start_stream_scored_posts(spark, sf001, base, trigger=UNTIL_DONE))
    assert spark.read.parquet(output_of(base)).count() == read_table(spark, sf001, "posts").count()


def _land(df, folder, name, parts, where=None):
    """Add ``df`` to a table as ``parts`` files in no order of time, one of them empty."""
    df = df if where is None else df.where(where)
    df.repartition(parts, F.rand(3)).unionByName(df.limit(0).repartition(1)).write.mode("append") \
        .parquet(f"{folder}/{name}.parquet")


def test_post_streams_on_shuffled_files_and_after_a_restart(spark, data_root):
    """Later deliveries land first, in many files; a second round brings the earlier ones."""
    root, folder = f"{data_root}/odd", work_dir(spark, "test_many_files")
    posts = read_table(spark, root, "posts")
    late = F.pmod(F.xxhash64("post_id", "received_at"), F.lit(2)) == 0
    dedup_base, upsert_base = work_dir(spark, "test_many_dedup"), work_dir(spark, "test_many_upsert")
    for where in (late, ~late):
        _land(posts, folder, "posts", 8, where)
        run_to_end(jobs.start_stream_dedup_posts(spark, folder, dedup_base, trigger=UNTIL_DONE))
        run_to_end(jobs.start_stream_posts_upsert(spark, folder, upsert_base, trigger=UNTIL_DONE))
    assert len(committed_versions(spark, output_of(dedup_base))) == 2
    cols = posts.columns
    assert _bag(read_current(spark, output_of(dedup_base), posts.schema), cols) == _bag(first_version(posts), cols)
    assert _bag(read_current(spark, output_of(upsert_base), posts.schema), cols) == _bag(latest_version(posts), cols)


def test_watermarked_streams_count_every_row_of_shuffled_files(spark, sf001):
    folder = work_dir(spark, "test_shuffled")
    for name in ("posts", "text_lines"):
        _land(read_table(spark, sf001, name), folder, name, 8)
    read_table(spark, sf001, "lexicon").write.parquet(f"{folder}/lexicon.parquet")
    posts = read_table(spark, sf001, "posts").where("created_at is not null")
    assert stream_jobs.stream_windowed_sentiment(spark, folder).agg(F.sum("n")).first()[0] == posts.count()
    tags = posts.select(F.explode(hashtags("text"))).count()
    assert stream_jobs.stream_hashtag_totals_windowed(spark, folder).agg(F.sum("n")).first()[0] == tags
    lines = read_table(spark, sf001, "text_lines")
    first = lines.groupBy(F.window("arrived_at", "2 seconds")).agg(F.min("line_id").alias("line_id"))
    got = stream_jobs.stream_archive_first_line(spark, folder)
    assert _bag(got, ["line_id"]) == _bag(first, ["line_id"])


def test_a_merge_that_died_loses_no_row_and_can_be_repeated(spark, sf001):
    from postlens.operators.merge import delete_folder, merge_batch, version_path

    table, posts = work_dir(spark, "test_died"), read_table(spark, sf001, "posts")
    half = F.pmod("post_id", F.lit(2)) == 0
    merge_batch(posts.where(half), table, 0)
    merge_batch(posts.where(~half), table, 1)
    delete_folder(spark, version_path(table, 1) + "/_SUCCESS")  # as if it had died before its commit
    cols = posts.columns
    assert _bag(read_current(spark, table, posts.schema), cols) == _bag(latest_version(posts.where(half)), cols)
    merge_batch(posts.where(~half), table, 1)
    assert _bag(read_current(spark, table, posts.schema), cols) == _bag(latest_version(posts), cols)


def test_text_file_line_source_feeds_the_live_counts(spark):
    """Lines landed as text files (made up for the test) flow through the live counts."""
    import os

    from postlens.sources.lines import line_stream
    from postlens.streaming.runner import read_snapshot

    folder = work_dir(spark, "test_text_lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("what a great day\nthis is awful\n\nplain words #Go #go\n")
    base = work_dir(spark, "test_text_counts")
    lexicon_root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    q = jobs.start_live_sentiment_counts(spark, lexicon_root, base, trigger=UNTIL_DONE,
                                         lines=line_stream(spark, folder))
    run_to_end(q)
    counts = {r.label: r.n for r in read_snapshot(spark, output_of(base)).collect()}
    assert sum(counts.values()) == 4


def test_restart_after_new_input_keeps_every_row_once(spark, data_root):
    """Lines and feed files land in two rounds; each job restarts on its own checkpoint."""
    import os

    root = os.path.join(data_root, "odd")
    folder = work_dir(spark, "test_restart_input")
    lines = read_table(spark, root, "text_lines")
    feed = read_table(spark, root, "feed_lines")
    cut_line = lines.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY line_id)").first()[0]
    cut_time = feed.selectExpr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(received_at))").first()[0]
    micros = F.unix_micros("received_at")
    rounds = [(lines.where(F.col("line_id") <= cut_line), feed.where(micros <= cut_time)),
              (lines.where(F.col("line_id") > cut_line), feed.where(micros > cut_time))]
    archive_base, ingest_base = work_dir(spark, "test_restart_archive"), work_dir(spark, "test_restart_ingest")
    for i, (line_part, feed_part) in enumerate(rounds):
        line_part.coalesce(1).write.parquet(os.path.join(folder, "text_lines.parquet", f"r={i}"))
        feed_part.coalesce(1).write.parquet(os.path.join(folder, "feed_lines.parquet", f"r={i}"))
        run_to_end(jobs.start_stream_archive(spark, folder, archive_base, trigger=UNTIL_DONE))
        run_to_end(jobs.start_stream_feed_ingest(spark, folder, ingest_base, trigger=UNTIL_DONE))
    index = read_batches(spark, output_of(archive_base) + "/index")
    assert _bag(index, ["line_id"]) == _bag(lines, ["line_id"])
    back = stream_jobs.stream_archive_read_back(spark, archive_base)
    assert back.count() == lines.count()
    cols = feed_jobs.INGEST_COLUMNS
    ingested = read_batches(spark, output_of(ingest_base) + "/posts").select(*cols)
    assert _bag(ingested, cols) == _bag(feed_jobs.feed_ingest(spark, root), cols)


def test_stream_daily_hashtags_count_every_row_of_one_batch(spark, sf001):
    from postlens.functions.timeutil import utc_day

    posts = read_table(spark, sf001, "posts").where("created_at is not null")
    batch = posts.select(utc_day("created_at").alias("day"), F.explode(T.hashtags("text")).alias("hashtag")) \
        .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    cols = ["day", "hashtag", "n"]
    assert _bag(stream_jobs.stream_hashtag_totals_windowed(spark, sf001), cols) == _bag(batch, cols)


def test_stream_distinct_posters_within_bounds(spark, sf001):
    from postlens.functions.timeutil import utc_hour

    posts = read_table(spark, sf001, "posts").where("created_at is not null and user_id is not null")
    exact = {r.hour: (r.posts, r.users) for r in posts.groupBy(utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("users")).collect()}
    got = {r.hour: (r.posts, r.users_est) for r in stream_jobs.approx_distinct_posters_stream(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(got[h][0] == exact[h][0] for h in exact)
    close = sum(1 for h in exact if abs(got[h][1] - exact[h][1]) <= 0.05 * exact[h][1])
    assert close >= 0.95 * len(exact)
