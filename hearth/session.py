"""Session settings and the shared work folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC.

    Feed dates carry no zone and mean UTC; timestamps without zone are UTC wall-clock
    times, so every job sets this before it builds a plan."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to storage every executor can reach.  Only a local
    session without the setting gets a fresh folder of its own."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running hearth jobs")
        root = tempfile.mkdtemp(prefix="hearth-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hearth-runs/{name}-{uuid.uuid4().hex[:12]}"
