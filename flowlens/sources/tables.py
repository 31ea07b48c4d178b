"""Reading the stored tables of a capture set.

A capture set is a folder of Parquet tables: ``packets`` (raw capture rows), ``capture_files``
(the directory listing with each file's header), ``app_selection``, ``model_scores`` and
``model_classes``. Paths are always passed in by the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import limit_generated_code

TABLE_NAMES = ("packets", "capture_files", "app_selection", "model_scores", "model_classes")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the capture set in ``folder``."""
    limit_generated_code(spark)
    return spark.read.parquet(table_path(folder, name))


def read_packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "packets")


def read_app_selection(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_selection")


def read_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_files")


def read_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def read_model_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_classes")
