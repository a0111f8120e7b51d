"""Publish multiple datasets atomically, so that readers see either the complete old version or the complete new one.

A published folder has two slots, ``a`` and ``b``, and a pointer. A publisher writes to the inactive slot and then
switches the pointer by creating an empty file, ``_pointer/<version>.<slot>``; the highest version is active. This step
is atomic on every file system, including object stores, and needs no rename. The previous version stays in its slot
until the next publish overwrites it, so that in-flight reads can finish.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

from natalens.sources import files


def current(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the active slot, or None if no publish has completed yet."""
    _, slot = _read_pointer(spark, folder)
    return slot and f"{folder}/{slot}"


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Where to read a dataset, whether it is published or overwritten in place."""
    return current(spark, folder) or folder


def overwriting(
    spark: SparkSession, folder: str, publish: bool = False
) -> AbstractContextManager[str]:
    """Return a context manager yielding the path to overwrite: a ``publishing`` slot if requested, else ``folder``.

    A dataset that is already published always goes through ``publishing``. Publishing over an in-place dataset is
    rejected, because its stale files would remain and other tools would keep reading them.
    """
    if not (publish or current(spark, folder)):
        return nullcontext(folder)
    require_no_in_place_dataset(spark, folder)
    return publishing(spark, folder)


def require_no_in_place_dataset(spark: SparkSession, folder: str) -> None:
    if files.glob_paths(spark, folder, "{part-*,*=*}"):
        raise FileExistsError(
            f"{folder} holds a dataset that was written in place; publish to another folder"
        )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the inactive slot's path to overwrite, and activate that slot if the block succeeds.

    Concurrent publishers to the same folder are not supported.
    """
    version, active_slot = _read_pointer(spark, folder)
    inactive_slot = "b" if active_slot == "a" else "a"
    yield f"{folder}/{inactive_slot}"
    if _read_pointer(spark, folder) != (version, active_slot):
        raise FileExistsError(
            f"another run published to {folder} meanwhile; publish again to be sure of its content"
        )
    files.touch(spark, f"{folder}/_pointer/{version + 1:09d}.{inactive_slot}")


def _read_pointer(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    pointer_files = files.glob_paths(spark, folder, "_pointer/[0-9]*.[ab]")
    if not pointer_files:
        return 0, None
    version, slot = pointer_files[-1].rpartition("/")[2].split(".")
    return int(version), slot
