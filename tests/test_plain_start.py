"""Jobs start on a Spark session that nobody configured."""

import os
import subprocess
import sys

PROGRAM = """
import sys
from pyspark.sql import SparkSession
from peerlytics import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("days", jobs.streak_days(spark, sys.argv[1]).count())
"""


def test_streak_days_without_any_settings(tiny, tmp_path):
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", PROGRAM, tiny], env=env, capture_output=True, text=True, timeout=300)
    assert "days" in done.stdout, done.stderr[-2000:]
