"""Temporarily override Spark session settings."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_settings_lock = Lock()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a setting in the block. Restore it only if changed, so concurrent threads cannot leak the override."""
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            with _settings_lock:
                spark.conf.set(key, previous_value)
