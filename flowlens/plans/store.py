"""Where jobs keep what they produce: datasets, models, reports.

Each capture set gets a folder below the session's shared checkpoint folder. Every run of a job
writes into a new run folder and, once all its files are written, appends one row to a small
registry table. Readers take the newest registered run of a kind, so a run that stopped half-way
is never read, and no job ever deletes or overwrites a folder it did not create in that run.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import work_path

_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("run_path", T.StringType()),
        T.StructField("created_ns", T.LongType()),
    ]
)


# Tables whose contents determine every stored result of a capture set.
FINGERPRINTED_TABLES = ("packets", "app_selection", "capture_files")


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A fingerprint of the capture set's input files: paths, sizes and modification times.

    Only file metadata is listed (no contents are read), hashed per file on the executors and
    combined by XOR, so the driver receives one number however many files there are.
    """
    paths = [os.path.join(folder, f"{t}.parquet") for t in FINGERPRINTED_TABLES]
    local = "://" not in folder or folder.startswith("file:")
    if local:
        paths = [p for p in paths if os.path.exists(p.removeprefix("file://").removeprefix("file:"))]
    if not paths:
        return "none"
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    row = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"), F.count(F.lit(1)).alias("n")
    ).first()
    return f"{row['n']}-{row['h']}"


class ArtifactStore:
    """Run folders and their registry for one capture set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str) -> ArtifactStore:
        """The store of the capture set in ``folder`` as its files are now.

        The store's name includes a fingerprint of the input files, so results derived from
        earlier contents of the folder are never reused.
        """
        name = os.path.basename(os.path.normpath(folder)) or "captures"
        place = folder if "://" in folder else os.path.abspath(folder)
        key = f"{place}|{input_fingerprint(spark, folder)}"
        digest = hashlib.sha1(key.encode()).hexdigest()[:16]
        return cls(spark, work_path(spark, "flowlens", f"{name}-{digest}"))

    @property
    def registry_path(self) -> str:
        return os.path.join(self.root, "registry")

    def new_run(self, kind: str) -> str:
        """A fresh folder for one run of a job; nothing exists there yet."""
        return os.path.join(self.root, kind, f"run-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}")

    def publish(self, kind: str, run_path: str) -> None:
        """Record a completed run (append-only)."""
        row = [(kind, run_path, time.time_ns())]
        # One folder per entry, so jobs publishing at the same time never share an output folder.
        entry = os.path.join(self.registry_path, f"entry-{time.time_ns()}-{uuid.uuid4().hex[:8]}")
        self.spark.createDataFrame(row, _REGISTRY_SCHEMA).coalesce(1).write.parquet(entry)

    def latest(self, kind: str) -> str | None:
        """The newest completed run of a kind, or None."""
        try:
            registry = (
                self.spark.read.schema(_REGISTRY_SCHEMA).option("recursiveFileLookup", True).parquet(self.registry_path)
            )
            rows = registry.where(F.col("kind") == kind).orderBy(F.col("created_ns").desc()).limit(1).collect()
        except Exception as err:  # no registry yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return rows[0]["run_path"] if rows else None
