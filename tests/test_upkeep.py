"""What long-running jobs rely on: bounded batches, folded logs, merges that read one list, the live trigger. Also jobs with reference SQL."""

from __future__ import annotations

import os
import time

import pytest

from postlens.operators import merge
from postlens.plans import archive_jobs, sentiment_jobs
from postlens.sources.tables import read_table, work_dir
from postlens.streaming import jobs
from postlens.streaming.runner import UNTIL_DONE, folding_writer, latest_values, output_of, read_batches, read_snapshot, run_to_end
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_first_posts_and_conversations(spark, data_root, name):
    root = os.path.join(data_root, name)
    assert_same(archive_jobs.first_post_per_window(spark, root), archive_jobs.FIRST_POST_PER_WINDOW_SQL, root)
    assert_same(sentiment_jobs.conversation_sentiment(spark, root), sentiment_jobs.CONVERSATION_SENTIMENT_SQL, root)


def test_totals_stay_right_while_their_log_is_folded(spark, tmp_path):
    out, totals = str(tmp_path), {}
    write = folding_writer(out, "tag", "n", every=4)
    for batch in range(15):
        changed = {f"t{k}": batch + 1 for k in range(batch, batch + 3)}
        totals |= changed
        rows = spark.createDataFrame(list(changed.items()), "tag string, n int")
        write(rows, batch)
        if batch == 8:
            write(rows, batch)  # a batch that is run again
        assert {r.tag: r.n for r in latest_values(read_batches(spark, out), "tag", "n").collect()} == totals
    assert merge.committed_versions(spark, out) == list(range(8, 15))


def test_a_merge_reads_the_list_of_one_version(spark, tmp_path, monkeypatch):
    table, day = str(tmp_path / "table"), 1 << merge.SPAN_BITS
    row = lambda key, at, text: spark.createDataFrame([(key, at, text)], "post_id long, received_at long, text string")
    for k in range(6):
        merge.merge_batch(row(day * (k % 3), k, f"text {k}"), table)
    looked = []
    monkeypatch.setattr(merge, "own_spans", lambda *a, f=merge.own_spans: looked.append(a[2]) or f(*a))
    read = lambda: sorted(tuple(r) for r in merge.read_current(spark, table, "post_id long, received_at long, text string").collect())
    assert read() == [(0, 3, "text 3"), (day, 4, "text 4"), (2 * day, 5, "text 5")] and looked == []
    os.remove(f"{merge.version_path(table, 5)}/{merge.SPAN_LIST}")  # as if the last merge had ended before it wrote its list
    assert read()[2] == (2 * day, 5, "text 5") and looked == ["v=0000000005"]


def test_live_trigger_refreshes_counts_as_files_land(spark, sf001):
    root, base = work_dir(spark, "landing"), work_dir(spark, "live_counts")
    lines = read_table(spark, sf001, "text_lines", spread_rows=False)
    lines.repartition(4).write.parquet(f"{root}/text_lines.parquet")
    read_table(spark, sf001, "lexicon").write.parquet(f"{root}/lexicon.parquet")
    query = jobs.start_live_sentiment_counts(spark, root, base, max_files=1)
    try:
        stop = time.time() + 90
        while time.time() < stop and sum(p.numInputRows for p in query.recentProgress) < lines.count():
            time.sleep(1)
        starts = [p.timestamp for p in query.recentProgress if p.numInputRows]
    finally:
        query.stop()
    assert len(starts) == 4 and all(int(s[17:19]) % 3 == 0 for s in starts[1:])
    assert sum(r.n for r in read_snapshot(spark, output_of(base)).collect()) == lines.count()


def test_jobs_work_off_a_backlog_in_portions(spark, sf001):
    root, base = work_dir(spark, "backlog"), work_dir(spark, "upserts")
    read_table(spark, sf001, "posts", spread_rows=False).repartition(3).write.parquet(f"{root}/posts.parquet")
    query = jobs.start_stream_posts_upsert(spark, root, base, trigger=UNTIL_DONE, max_files=1)
    run_to_end(query)
    assert merge.committed_versions(spark, output_of(base)) == [0, 1, 2]
