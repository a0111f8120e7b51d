"""Atomically replace a range of year partitions without rewriting the rest of the table.

The table consists of two Parquet datasets partitioned by year. ``recounted`` is a publication of the most recently
replaced years. An empty marker file, ``_YEARS_<first>_<last>``, records their range, since a year may have no rows
left. ``settled`` holds all other years. A settled partition is ignored while the active publication covers its year,
and is only written during that time, so the pointer switch is the only change visible to readers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.sources import files, publications
from natalens.sources.tables import read_table, replace_years, write_table

_SETTLED, _RECOUNTED = "settled", "recounted"


def is_initialized(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_SETTLED}")


def is_readable(spark: SparkSession, folder: str) -> bool:
    return publications.current(spark, f"{folder}/{_RECOUNTED}") is not None


def begin(rows: DataFrame, folder: str, sort_by: Sequence[str] = ()) -> None:
    """Write the settled partitions of a new table. The table becomes readable after the first ``publish``."""
    if is_readable(rows.sparkSession, folder):
        raise FileExistsError(
            f"{folder} is already published; only some of its years can be replaced"
        )
    publications.require_no_in_place_dataset(rows.sparkSession, folder)
    write_table(rows, f"{folder}/{_SETTLED}", ["ano"], sort_by=sort_by)


def publish(
    rows: DataFrame, folder: str, years: range, sort_by: Sequence[str] = ()
) -> None:
    """Atomically overwrite ``years``. Years covered only by the previous publication are copied to ``settled``."""
    spark = rows.sparkSession
    settled_path = f"{folder}/{_SETTLED}"
    recounted_path = f"{folder}/{_RECOUNTED}"
    in_range = F.col("ano").between(years.start, years.stop - 1)
    active_slot = publications.current(spark, recounted_path)
    with publications.publishing(spark, recounted_path) as slot:
        if active_slot and (
            years_to_copy := set(_read_year_range(spark, active_slot)).difference(years)
        ):
            replace_years(
                read_table(spark, active_slot, rows.schema).filter(~in_range),
                settled_path,
                years_to_copy,
                sort_by=sort_by,
            )
        write_table(rows.filter(in_range), slot, ["ano"], sort_by=sort_by)
        files.touch(spark, f"{slot}/_YEARS_{years.start}_{years.stop - 1}")


def list_year_partitions(spark: SparkSession, folder: str) -> list[str]:
    """Return the active partition paths, including the null-year partition."""
    slot = publications.current(spark, f"{folder}/{_RECOUNTED}")
    if slot is None:
        raise FileNotFoundError(f"{folder} holds no finished publication")
    slot_years = _read_year_range(spark, slot)
    settled_paths = files.glob_paths(spark, f"{folder}/{_SETTLED}", "ano=*")
    return [
        path for path in settled_paths if parse_partition_year(path) not in slot_years
    ] + files.glob_paths(spark, slot, "ano=*")


def parse_partition_year(path: str) -> int | None:
    """Parse the year from an ``ano=<year>`` path. Return None for the null-year partition."""
    partition_value = path.rpartition("=")[2]
    return (
        int(partition_value) if partition_value.removeprefix("-").isdecimal() else None
    )


def _read_year_range(spark: SparkSession, slot: str) -> range:
    (marker,) = files.glob_paths(spark, slot, "_YEARS_*")
    first_year, last_year = map(int, marker.split("_")[-2:])
    return range(first_year, last_year + 1)
