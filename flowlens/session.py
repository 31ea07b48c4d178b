"""Spark session settings and the shared working folder.

Jobs that must persist something (models, checkpoints of streams, incremental state, exported
tables) write below the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared storage on a cluster; only a local session without the setting gets a fresh temporary
folder instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (times are parsed as UTC), adaptive execution
# to coalesce small shuffles and split skewed join partitions at run time, and whole-stage code
# generation only for methods small enough for the JVM to compile (the wide parsing projections
# otherwise run interpreted).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "flowlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def limit_generated_code(spark: SparkSession) -> None:
    """Give a session that was started elsewhere the limit on generated methods, unless it sets its own.

    Methods beyond it are never compiled by the JVM, which makes parsing many times slower.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(name) == "65535":
        spark.conf.set(name, SESSION_DEFAULTS[name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session started without ``spark.checkpoint.dir`` gets one only when it runs in local
    mode; a cluster session without it is a configuration error, as a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="flowlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, e.g. for a saved model or stream state."""
    return os.path.join(checkpoint_root(spark), *parts)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
