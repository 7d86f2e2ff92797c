"""Jobs run on a session that names no shared folder."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from threadsift import jobs, workspace
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert jobs.index_posts(spark, sys.argv[1]).count() > 0
assert workspace.work_root(spark) == workspace.work_root(spark)
"""


def test_default_session(data_root, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-c", SCRIPT, f"{data_root}/sf0.001"], cwd=root, check=True, timeout=300,
        env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)},  # no defaults of this machine
    )
