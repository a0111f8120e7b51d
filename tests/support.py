"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from natalens import expected_sql
from natalens.sources.registry import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a raw table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{part_number:03d}.parquet",
    )


def write_registry(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return sort_rows(zip(*(column.to_pylist() for column in columns), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_matches_sql(result: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the named SQL statement's output, with a tolerance for floats."""
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, expected_sql.load_statement(statement_name))
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for column in actual.schema.names:
        if not actual[column].equals(expected[column]):
            pairs = enumerate(
                zip(
                    actual[column].to_pylist(),
                    expected[column].to_pylist(),
                    strict=True,
                )
            )
            first_mismatch = [
                index for index, values in pairs if not _values_equal(*values)
            ][:1]
            assert not first_mismatch, (
                actual.take(first_mismatch).to_pylist(),
                expected.take(first_mismatch).to_pylist(),
            )


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate an expression over column ``x`` and return a mapping from each input to its result."""
    return dict(
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", expression)
        .collect()
    )


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each part file under ``directory``, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with float columns last so that floating-point error does not reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
