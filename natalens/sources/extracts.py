"""Parse delimited certificate extracts from a table or folders, handling schema drift between files."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalens.functions.text import snake_case
from natalens.sources.files import empty_files
from natalens.sources.registry import CONTENT_FIELDS, union_by_name
from natalens.sources.scratch import materialize
from natalens.sources.tables import local_frame

FIELDS = ("numerodo", *CONTENT_FIELDS)
LINE_KEYS = ("file_id", "line_no", "sistema", "ano")
ACCEPTED_SCHEMA = "file_id bigint, line_no int, sistema string, ano int, " + ", ".join(
    f"{name} string" for name in FIELDS
)
UNCLOSED_QUOTE = "unclosed_quote"
WRONG_FIELD_COUNT = "wrong_field_count"

_LINES_PER_TASK = 100_000
_FIRST_LINE_PATTERN = r"^\ufeff?([^\n]*?)(?:\r?\n|\z)"
_FIELD_PATTERN = r';((?:[^;"]++|"[^"]*+"?+)*+)'
_BALANCED_QUOTES_PATTERN = r'^(?:[^"]++|"[^"]*+")*+\z'


def parse_header_fields(extracts_df: DataFrame) -> DataFrame:
    """Return one row per header field, with its raw name and a snake_case name unique within the file."""
    headers_df = extracts_df.filter(F.col("content") != "").select(
        "file_id", _parse_header().alias("raw_names")
    )
    normalized_df = headers_df.withColumn("names", F.transform("raw_names", snake_case))
    # Headers always have a field. The outer explode just stops Spark from normalizing again for an emptiness filter.
    fields_df = normalized_df.select(
        "*", F.posexplode_outer("names").alias("position", "name")
    )
    field_no = F.col("position") + 1
    return fields_df.select(
        "file_id",
        field_no.alias("field_no"),
        F.get("raw_names", "position").alias("raw_name"),
        _deduplicate_name(F.col("name"), F.col("names"), field_no).alias("clean_name"),
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files in ``sistema=<system>/ano=<year>`` partitions as ``landed_extracts`` rows, plus ``file_name``.

    Each file is loaded unmodified as one value, so it must fit in task memory. ``landed_at`` is its modification time.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary, sistema string, ano int"
    non_empty_df = spark.read.load(folder, "binaryFile", schema).selectExpr(
        "sistema",
        "ano",
        "substring_index(path, '/', -1) AS file_name",
        "unix_millis(modificationTime) AS millis",
        "string(content) AS content",
    )

    def build_empty_row(path: str, mtime_ms: int) -> tuple:
        *_, system, year, name = path.split("/")
        return (
            unquote(system.removeprefix("sistema=")),
            int(year.removeprefix("ano=")),
            name,
            mtime_ms,
            "",
        )

    empty_rows = [
        build_empty_row(*entry)
        for entry in empty_files(spark, folder, "sistema=*/ano=[0-9]*/[!_.]*")
    ]
    return non_empty_df.union(
        local_frame(spark, empty_rows, non_empty_df.schema)
    ).selectExpr(
        "xxhash64(sistema, ano, file_name) AS file_id",
        "sistema",
        "ano",
        "timestamp_millis(millis) AS landed_at",
        "content",
        "file_name",
    )


def profile_files(files_df: DataFrame) -> DataFrame:
    """Add each file's normalized header (``names``) and valid line count (``certificates``) without a shuffle."""

    def make_unique(base_name: Column, position: Column) -> Column:
        return _deduplicate_name(base_name, F.col("stems"), position + 1)

    def is_valid(line: Column, offset: Column) -> Column:
        return (
            (offset > 0)
            & (line != "")
            & F.isnull(
                _get_rejection_reason(line, _split_fields(line), F.size("stems"))
            )
        )

    base_names = F.when(
        F.col("content") != "", F.transform(_parse_header(), snake_case)
    ).otherwise(F.array())
    valid_count = F.size(
        F.filter(F.split(F.coalesce("content", F.lit("")), r"\r?\n"), is_valid)
    ).cast("long")
    names_df = files_df.withColumn("stems", base_names)
    return names_df.withColumns(
        {"names": F.transform("stems", make_unique), "certificates": valid_count}
    ).drop("stems")


def parse_lines(
    extracts_df: DataFrame, lines_per_task: int = _LINES_PER_TASK
) -> DataFrame:
    """Parse each non-empty data line into ``FIELDS``, with a ``reason`` and the raw ``line`` if it is rejected.

    The header is parsed once per file to find the field positions. Before parsing, lines are rebalanced
    by system and year, and large files are split into chunks across several tasks.
    """
    lines_df = _with_layout(extracts_df).select(
        "*", F.posexplode(F.split("content", r"\r?\n")).alias("offset", "line")
    )
    chunked_df = lines_df.drop("content").withColumn(
        "stretch", F.expr(f"offset div {lines_per_task}")
    )
    return _parse_data_lines(chunked_df.hint("rebalance", "sistema", "ano", "stretch"))


def parse_files(spark: SparkSession, folder: str, years: range) -> DataFrame:
    """Parse text files in ``sistema=<system>/ano=<year>`` partitions, with the same output as ``parse_lines``.

    ``file_id`` is a hash of the system, year and file name. Spark splits large files across tasks, so a first
    pass counts the lines in each split and extracts the headers.
    """
    text_df = spark.read.schema("line string, sistema string, ano int").text(folder)
    indexed_df = text_df.filter(F.col("ano").between(years[0], years[-1])).select(
        "*",
        F.xxhash64("sistema", "ano", "_metadata.file_name").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    splits_df = indexed_df.groupBy("file_id", "split").agg(
        F.count("*").alias("n"),
        F.min("serial").alias("first"),
        F.min_by("line", "serial").alias("first_line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    offset_shift = F.sum("n").over(file_window) - F.col("n") - F.col("first")
    header = F.first("first_line").over(file_window)
    headers_df = splits_df.select(
        "file_id", "split", offset_shift.alias("shift"), header.alias("content")
    )
    lines_df = indexed_df.join(
        materialize(_with_layout(headers_df).drop("content")), ["file_id", "split"]
    )
    return _parse_data_lines(
        lines_df.withColumn("offset", F.expr("int(serial + shift)"))
    )


def accepted(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.isnull("reason")).select(*LINE_KEYS, *FIELDS)


def rejected(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.isnotnull("reason")).select(*LINE_KEYS, "reason", "line")


def ledger(extracts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count files, files without data, and accepted and rejected lines per system and year."""
    file_keys = ["sistema", "ano", "file_id"]
    union_df = union_by_name(
        [
            extracts_df.select(*file_keys),
            lines_df.select(*file_keys, "line_no", "reason"),
        ]
    )
    file_counts_df = union_df.groupBy(*file_keys).agg(
        F.count("line_no").alias("lines"), F.count("reason").alias("bad")
    )
    return file_counts_df.groupBy("sistema", "ano").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("lines") == 0).alias("empty_files"),
        (F.sum("lines") - F.sum("bad")).alias("accepted"),
        F.sum("bad").alias("rejected"),
    )


def _deduplicate_name(name: Column, names: Column, field_no: Column) -> Column:
    """Suffix a duplicate field name with its occurrence number ('_2', '_3', ...)."""
    occurrence = field_no - F.size(F.array_remove(F.slice(names, 1, field_no), name))
    return F.concat_ws("_", name, F.when(occurrence > 1, occurrence.cast("string")))


def _with_layout(files_df: DataFrame) -> DataFrame:
    names_df = files_df.withColumn("names", F.transform(_parse_header(), snake_case))
    positions = F.transform(
        F.lit(list(FIELDS)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    return names_df.withColumns(
        {"width": F.size("names"), "positions": positions}
    ).drop("names")


def _parse_data_lines(lines_df: DataFrame) -> DataFrame:
    data_df = lines_df.filter("offset > 0 AND line != ''").withColumns(
        {"line_no": F.col("offset") + 1, "values": _split_fields(F.col("line"))}
    )
    fields = [
        F.expr(f"nullif(get(values, positions[{i}]), '') AS {name}")
        for i, name in enumerate(FIELDS)
    ]
    validated_df = data_df.withColumn(
        "reason", _get_rejection_reason(F.col("line"), F.col("values"), F.col("width"))
    )
    return validated_df.select(
        *LINE_KEYS, *fields, F.expr("if(reason IS NULL, NULL, line) AS line"), "reason"
    )


def _get_rejection_reason(line: Column, values: Column, width: Column) -> Column:
    return F.when(~line.rlike(_BALANCED_QUOTES_PATTERN), UNCLOSED_QUOTE).when(
        F.size(values) != width, WRONG_FIELD_COUNT
    )


def _parse_header() -> Column:
    return _split_quoted_fields(F.regexp_extract("content", _FIRST_LINE_PATTERN, 1))


def _split_fields(line: Column) -> Column:
    return F.when(line.contains('"'), _split_quoted_fields(line)).otherwise(
        F.split(line, ";")
    )


def _split_quoted_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD_PATTERN), 1)
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
