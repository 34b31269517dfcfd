"""Spark session settings and the shared work folder.

Jobs that store tables (published risk tables, the language model, stream
state, exports) write below the folder named by ``spark.checkpoint.dir``, which
on a cluster points at shared storage.  Only when it is unset (a laptop or a
test run) is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "autorisk") -> SparkSession:
    """Session for local runs and tests; a cluster passes its own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("AUTORISK_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.getCheckpointDir():
            # Spark adds a per-application subfolder; keep our tables beside it.
            return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="autorisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier run used."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run made removed when its JVM ends; lazy results may read it until then."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(folder)
