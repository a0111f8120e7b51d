"""Crash-safe upserts into plain Parquet without rewriting the whole table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from natalens.sources import files
from natalens.sources.tables import empty_frame, write_table


class MergedTable:
    """A keyed table stored as segments: folders named ``<first>-<last>`` after the batch IDs they cover.

    ``combine`` reduces rows to one per key, for example by summing counts or keeping the latest change.
    Every ``fan_in`` segments of equal span are compacted into one, so readers combine few segments and a row
    is rewritten only a logarithmic number of times. A segment becomes visible once its write completes and is
    then immutable, so merges are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._fan_in = fan_in
        self._written_here: set[range] = set()

    def read(self) -> DataFrame:
        spans = self._live_spans()
        if not spans:
            return empty_frame(self._spark, self._schema)
        return (
            self._scan(spans) if len(spans) == 1 else self._combine(self._scan(spans))
        )

    def next_number(self) -> int:
        return max((span.stop for span in self._live_spans()), default=0)

    def merge(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch with one row per key. Return False without writing if it was already merged."""
        if batch_id < self.next_number():
            return False
        span_length = 1
        while (batch_id + 1) % (span_length * self._fan_in) == 0:
            span_length *= self._fan_in
        span = range(batch_id + 1 - span_length, batch_id + 1)
        to_compact = [
            live_span for live_span in self._live_spans() if live_span.start in span
        ]
        write_table(
            self._combine(self._scan(to_compact).unionByName(df)) if to_compact else df,
            self._path(span),
        )
        self._written_here.add(span)

        # Compacted segments from earlier runs are left for the table's owner to clean up; readers ignore them.
        for obsolete_span in self._written_here.intersection(to_compact):
            fs, hadoop_path = files.resolve_hadoop_path(
                self._spark, self._path(obsolete_span)
            )
            fs.delete(hadoop_path, True)
        return True

    def _live_spans(self) -> list[range]:
        """Return the spans of committed segments that have not been compacted into a later one."""
        markers = files.glob_paths(self._spark, self._folder, "[0-9]*-[0-9]*/_SUCCESS")
        bounds = (marker.split("/")[-2].split("-") for marker in markers)
        committed_spans = [range(int(first), int(last) + 1) for first, last in bounds]
        live_spans = []
        for span in sorted(committed_spans, key=lambda span: span.stop, reverse=True):
            if not live_spans or span.stop <= live_spans[-1].start:
                live_spans.append(span)
        return live_spans

    def _scan(self, spans: list[range]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, spans))

    def _path(self, span: range) -> str:
        return f"{self._folder}/{span[0]:06d}-{span[-1]:06d}"
