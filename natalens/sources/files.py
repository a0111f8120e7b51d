"""Path and marker file utilities, using the same Hadoop file system as Spark's readers and writers."""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_FINGERPRINT_SQL = "xxhash64(path, length, modificationTime)"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if the path exists and contains anything other than Spark output."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not (name.startswith(("part-", "_", ".")) or "=" in name):
            raise FileExistsError(
                f"{folder} holds {name}, which is no part of a dataset; it will not be overwritten"
            )


def get_input_bytes(df: DataFrame) -> int:
    """Return a DataFrame's total input size in bytes, based on Spark's existing file listings."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def get_listing_stats(df: DataFrame, path: str) -> tuple[int, int, int]:
    """Return the count and total size of a table's listed files, and the modification time of its path."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    return (
        len(df._jdf.inputFiles()),
        get_input_bytes(df),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def get_total_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_file_fingerprints(spark: SparkSession, path: str) -> dict[int, str]:
    """Return data file paths keyed by a fingerprint that changes on rewrite, without opening the files."""
    listing_df = spark.read.load(path, "binaryFile").coalesce(
        spark.sparkContext.defaultParallelism
    )
    return dict(listing_df.selectExpr(_FILE_FINGERPRINT_SQL, "path").collect())


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes when a file at or under these paths is added, removed or rewritten."""
    listing_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    combined_hash = listing_df.agg(F.bit_xor(F.expr(_FILE_FINGERPRINT_SQL))).first()[0]
    return f"{(combined_hash or 0) % 2**64:016x}"


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the names and sizes of a flat folder's data files. Unlike ``fingerprint``, this runs no Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/[^_.]*")
    file_sizes = sorted(
        (status.getPath().getName(), status.getLen())
        for status in fs.globStatus(hadoop_path) or []
    )
    return hashlib.sha256(repr(file_sizes).encode()).hexdigest()[:16]


def write_if_stale(
    spark: SparkSession,
    folder: str,
    input_fingerprint: str,
    write_fn: Callable[[], None],
    force: bool = False,
) -> None:
    """Call ``write_fn`` if forced or if the folder has no completed write for this input fingerprint."""
    marker = f"{folder}/_BUILT_FROM_{input_fingerprint}"
    if force or not (is_write_complete(spark, folder) and exists(spark, marker)):
        write_fn()
        touch(spark, marker)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def empty_files(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, int]]:
    """Return the path and modification time (epoch ms) of matching zero-byte files, which Spark's readers skip."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    empty_statuses = (
        status
        for status in fs.globStatus(hadoop_path) or []
        if not status.getLen() and status.isFile()
    )
    return [
        (status.getPath().toString(), status.getModificationTime())
        for status in empty_statuses
    ]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
