"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They outlive any executor, so a lost machine never restarts a long computation from its raw inputs.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from natalens.sources import files
from natalens.sources.settings import session_setting

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/natalens-{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared scratch folder."""
    return output_dir or new_temp_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a table that is deleted on application exit and read it back, truncating the lineage."""
    folder = new_temp_folder(rows.sparkSession, "table")
    table = _write(rows, folder)
    file_system, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return table


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits. Intended for large tables."""
    folder = new_temp_folder(rows.sparkSession, "table")
    try:
        yield _write(rows, folder)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(hadoop_path, True)


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it back, cleaning up its shuffle files without waiting for garbage collection."""
    spark = rows.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="natalens-"))
    return sc.getCheckpointDir()
