"""Streaming jobs with a stop and restart, against the batch operators."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from contrail.streaming import  runs as s_runs
from contrail.streaming.io import leg_stream

PARTS = 6


def _stage(source: str, order: str, parts: int) -> list[str]:
    """Split a parquet table into `parts` files in `order` (test input only)."""
    table = pq.read_table(source).sort_by(order)
    out = tempfile.mkdtemp(prefix="staged-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _land(paths, landing_dir):
    os.makedirs(landing_dir, exist_ok=True)
    for path in paths:
        target = os.path.join(landing_dir, os.path.basename(path))
        shutil.copyfile(path, target)
        stamp = time.time()
        os.utime(target, (stamp, stamp))
        time.sleep(0.02)


def _run_with_restart(spark, staged, start, stream_fn):
    work = tempfile.mkdtemp(prefix="stream-")
    landing_dir = os.path.join(work, "landing")
    half = len(staged) // 2
    _land(staged[:half], landing_dir)
    start(stream_fn(spark, landing_dir), os.path.join(work, "job"))
    _land(staged[half:], landing_dir)
    start(stream_fn(spark, landing_dir), os.path.join(work, "job"))
    return os.path.join(work, "job")


@pytest.fixture(scope="module")
def staged_legs(sf001):
    return _stage(f"{sf001}/legs.parquet", "seq", PARTS)


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_longest_run_folds_whole_batches(spark, staged_legs):
    work = tempfile.mkdtemp(prefix="stream-")
    _land(staged_legs[:1], f"{work}/landing")
    query = s_runs.start_longest_run(leg_stream(spark, f"{work}/landing"), f"{work}/job")
    # No passenger is taken up singly: each batch leaves one summary per passenger in the log.
    assert not query.lastProgress["stateOperators"]
