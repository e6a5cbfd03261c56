"""The command-line entry point runs a job and stores its result."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

from tillwright.sources.sinks import publish_table


def test_cli_stores_a_job_result(tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "orders_by_week")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "tillwright", "orders_by_week", tiny_dir, "--out", out, "--master", "local[2]"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["order_week", "order_count", "gross_revenue", "distinct_customers"]
    assert table.num_rows > 0


def test_stored_marts_are_compressed_with_zstd(spark, tmp_path):
    path = publish_table(spark.range(3), "numbers", str(tmp_path))
    assert all(name.endswith(".zstd.parquet") for name in os.listdir(path) if name.startswith("part-"))
