"""Executor-side Python travels with the tasks: jobs run when only the driver can import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
from textstats.operators.median import running_median
from textstats.functions.fold import ascii_fold
df = spark.createDataFrame([(i, v) for i, v in enumerate([3, 1, 4, 1, 5])], "id bigint, v bigint")
print(sorted(tuple(r) for r in running_median(df, ["id"], "v", chunks=2).collect()))
print(spark.createDataFrame([("café",)], "w string").select(ascii_fold("w")).first()[0])
spark.stop()
"""


def test_jobs_run_from_another_directory():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory(prefix="run-") as cwd:
        out = subprocess.run(
            [sys.executable, "-c", SCRIPT.format(repo=REPO)],
            cwd=cwd,
            env=env,
            capture_output=True,
            text=True,
            timeout=600,
        )
    assert out.returncode == 0, out.stderr[-2000:]
    lines = out.stdout.strip().splitlines()
    assert lines[-2] == "[(0, 3.0), (1, 2.0), (2, 3.0), (3, 2.0), (4, 3.0)]"
    assert lines[-1] == "cafe"
