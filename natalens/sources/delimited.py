"""CSV readers and writers for code lists, dimensions, facts and downloads.

Output is UTF-8 with a header, doubled quotes and NA for null, and every value round-trips unchanged.
CSV readers treat even a quoted "NA" as null, so the literal string NA is escaped as ``\\NA``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalens.sources import split_csv
from natalens.sources.headers import normalize_column_names
from natalens.sources.tables import overwrite

_CSV_OPTIONS = {"header": True, "nullValue": "NA", "escape": '"', "encoding": "UTF-8"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_ESCAPE_NA_SQL = (
    r"if(trim(LEADING '\\' FROM `{0}`) = 'NA', '\\' || `{0}`, `{0}`) AS `{0}`"
)
_UNESCAPE_NA_SQL = (
    r"if(trim(LEADING '\\' FROM `{0}`) = 'NA', substr(`{0}`, 2), `{0}`) AS `{0}`"
)


def write_csv(
    rows: DataFrame,
    folder: str,
    sep: str = ",",
    gzip: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a dataset with CSV part files, each with its own header."""
    escaped_df = _transform_string_columns(rows, _ESCAPE_NA_SQL, skip=partition_by)
    options = (
        _CSV_OPTIONS
        | _NO_TRIM_OPTIONS
        | (_FAST_GZIP_OPTIONS if gzip else {"compression": "none"})
    )
    overwrite(escaped_df, folder, "csv", partition_by, sep=sep, **options)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    escape: str = '"',
) -> DataFrame:
    """Read a CSV file or folder, optionally gzipped, and fail on malformed lines.

    If a schema is given, the header must match its columns in order. Otherwise, column names are normalized and
    all columns are read as strings to preserve numeric codes. ``escape`` is the quote escape character: another
    quote or a backslash. Files that would cause task skew are parsed in parallel chunks.
    """
    options = _CSV_OPTIONS | {"sep": sep, "escape": escape}
    if split_csv.is_lopsided(spark, path):
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        df = split_csv.read_in_chunks(spark, path, parsed_schema, options)
    else:
        df = spark.read.csv(
            path,
            schema,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            **options,
        )
    return _transform_string_columns(normalize_column_names(df), _UNESCAPE_NA_SQL)


def store_csv(
    rows: DataFrame, folder: str, sep: str = ",", gzip: bool = False
) -> DataFrame:
    """Write the rows as CSV and return a DataFrame backed by the written files."""
    write_csv(rows, folder, sep, gzip)
    return read_csv(rows.sparkSession, folder, rows.schema, sep)


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon-separated ICD code list and add a 1-based row number, ``ord``.

    A multi-line read never splits a file, so the generated IDs follow line order. ``nullValue`` is set to
    a sentinel that cannot match any title, so only empty fields are read as null.
    """
    df = spark.read.csv(
        path, sep=";", multiLine=True, **_CSV_OPTIONS | {"nullValue": "\0"}
    )
    if len(df.inputFiles()) != 1:
        raise ValueError(
            f"a code list must be a single file, since its line order matters: {path}"
        )
    return normalize_column_names(df).withColumn(
        "ord", F.monotonically_increasing_id() + 1
    )


def read_padded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated file, trimming spaces and tabs around each field."""
    df = spark.read.csv(
        path,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        **_CSV_OPTIONS,
    )
    return normalize_column_names(df)


def _transform_string_columns(
    rows: DataFrame, template: str, skip: Sequence[str] = ()
) -> DataFrame:
    string_cols = {
        name for name, dtype in rows.dtypes if dtype == "string" and name not in skip
    }
    return rows.selectExpr(
        *(
            template.format(name) if name in string_cols else f"`{name}`"
            for name in rows.columns
        )
    )
