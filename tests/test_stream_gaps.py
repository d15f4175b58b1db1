"""Breaks in the line stream against a plain list of the windows that hold lines. Built lines are made up."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from postlens.plans import stream_jobs

SECONDS = "unix_seconds(gap_start)", "unix_seconds(gap_end)", "missing_windows"


def gaps(micros):
    full = sorted({m // 2_000_000 for m in micros})
    return [(2 * a + 2, 2 * b - 2, b - a - 1) for a, b in zip(full, full[1:]) if b > a + 1]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_gaps_of_the_whole_stream(spark, data_root, name):
    table = pq.read_table(os.path.join(data_root, name, "text_lines.parquet"), columns=["arrived_at"])
    expected = gaps(table.column(0).cast("timestamp[us]").cast("int64").to_pylist())
    rows = stream_jobs.stream_archive_gaps(spark, os.path.join(data_root, name)).selectExpr(*SECONDS).collect()
    assert sorted(map(tuple, rows)) == expected and expected
