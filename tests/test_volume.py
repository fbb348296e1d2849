"""How much data the searches for pairs of events move, from Spark's event log."""

import json
import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
#: Made-up events: many in a few busy regions, some anywhere.
SCRIPT = """
import sys
from pyspark.sql import SparkSession
from seismiq.operators import clusters, nearest
folder, module, name = sys.argv[1:]
spark = SparkSession.builder.master("local[4]").config(map={
    "spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC", "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": folder + "/shared",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + folder + "/log", "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false"}).getOrCreate()
events = spark.range(40000).selectExpr(
    "concat('e', id) id", "timestamp_seconds(1600000000 + floor(rand(1) * 3e7)) time", "2.5 - ln(1 - rand(2)) / 2.3 mag",
    "if(id % 10 = 0, rand(3) * 120 - 60, id % 7 * 10 + rand(3) * 3) latitude", "if(id % 10 = 0, rand(4) * 360 - 180, id % 7 * 20 + rand(4) * 3) longitude")
getattr({"clusters": clusters, "nearest": nearest}[module], name)(events).write.format("noop").mode("overwrite").save()
spark.stop()
"""


@pytest.mark.parametrize("module, name", [("nearest", "nearest_earlier_events"), ("clusters", "aftershock_clusters")])
def test_bytes_for_each_event(tmp_path, module, name):
    (tmp_path / "log").mkdir()
    subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path), module, name], check=True, cwd=ROOT, env=os.environ | {"PYTHONPATH": ROOT})
    moved = 0
    for line in next((tmp_path / "log").iterdir()).read_text().splitlines():
        task = json.loads(line)
        if task["Event"] == "SparkListenerTaskEnd":
            moved += task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] + task["Task Metrics"]["Disk Bytes Spilled"]
    assert moved / 40000 < 600
