"""Parse a large CSV file in parallel, even if it is gzipped and has multiline quoted fields.

Spark reads such a file in a single task. Here that task only decompresses it and distributes chunks of lines. The
cumulative quote count of the preceding chunks determines whether a chunk starts inside a quoted field, so each chunk
can be split into records independently. Only fragments of records that span chunks are shuffled again.
"""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from natalens.sources import files
from natalens.sources.scratch import materialize
from natalens.sources.settings import session_setting

LINES_PER_STRETCH = 2_000

_CHUNK_KEYS = ["file", "split", "stretch"]
# Approximate ratio of uncompressed to gzipped text size.
_COMPRESSION_RATIO = 8
# A Parquet reader may load all rows of a file into memory at once, regardless of their size.
_CHUNKS_PER_FILE = 128
# Regex for one record, keyed by quote escape character. A quoted field may be truncated at the end of the chunk.
_RECORD_PATTERNS = {
    '"': r'(?:[^"\n]++|"[^"]*+"?)++',
    "\\": r'(?:[^"\\\n]++|\\[\\"]?|"(?:[^"\\]++|\\[\\"]?)*+"?)++',
}


def is_lopsided(spark: SparkSession, path: str) -> bool:
    """Check for size skew: a file too large for one task that exceeds half the total or twice the per-core share."""
    max_task_bytes = spark._jconf.filesMaxPartitionBytes() // _COMPRESSION_RATIO
    total = files.get_total_size(spark, path)
    if total <= max_task_bytes:
        return False
    largest = spark.read.load(path, "binaryFile").agg(F.max("length")).first()[0] or 0
    return largest > max(
        max_task_bytes,
        min(total / 2, 2 * total / spark.sparkContext.defaultParallelism),
    )


def read_in_chunks(
    spark: SparkSession, path: str, schema: StructType | None, dialect: Mapping
) -> DataFrame:
    """Read the CSV files at ``path``, which must have the same header. Without a schema, all columns are strings.

    ``dialect`` holds Spark CSV options, including ``sep`` and ``escape``. Malformed records raise an error.
    """
    with session_setting(
        spark, "spark.sql.files.maxRecordsPerFile", str(_CHUNKS_PER_FILE)
    ):
        chunks = materialize(_read_chunks(spark, path, dialect["escape"]))
    boundaries = materialize(_get_chunk_boundaries(chunks))
    if unclosed := boundaries.filter("is_last AND ends_open").first():
        raise ValueError(f"{unclosed.file} ends inside a quoted field")
    names = _parse_header(boundaries.filter("is_first"), dialect["sep"], path)
    if schema is not None and [name.lower() for name in names] != [
        name.lower() for name in schema.names
    ]:
        raise ValueError(
            f"the header of {path} is {', '.join(names)} instead of {', '.join(schema.names)}"
        )

    csv_schema = schema or StructType(
        [StructField(f"field_{index}", StringType()) for index in range(len(names))]
    )
    options = {key: str(value) for key, value in dialect.items()} | {"mode": "FAILFAST"}
    records = _assemble_records(
        chunks.select(*_CHUNK_KEYS, "text").join(boundaries, _CHUNK_KEYS),
        dialect["escape"],
    )
    # Unpack with a generator to block predicate pushdown, which would parse each record again.
    rows = records.select(
        F.inline(F.array(F.from_csv("record", csv_schema.toDDL(), options)))
    )
    return rows if schema else rows.toDF(*names)


def _read_chunks(spark: SparkSession, path: str, escape: str) -> DataFrame:
    """Return each chunk's ``text``, first ``line`` and number of ``quotes``."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        "value",
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled = lines.withColumn(
        "stretch", F.expr(f"serial div {LINES_PER_STRETCH}")
    ).repartition(n_tasks, *_CHUNK_KEYS)
    sorted_lines = F.sort_array(F.collect_list(F.struct("serial", "value")))["value"]
    chunks = shuffled.groupBy(_CHUNK_KEYS).agg(
        F.concat_ws("\n", sorted_lines, F.lit("")).alias("text")
    )

    without_escapes = (
        F.col("text") if escape == '"' else F.regexp_replace("text", r'\\[\\"]', "")
    )
    quote_count = F.octet_length(without_escapes) - F.octet_length(
        F.replace(without_escapes, F.lit('"'))
    )
    return chunks.withColumns(
        {"line": F.substring_index("text", "\n", 1), "quotes": quote_count}
    )


def _get_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Flag whether each chunk is the first or last in its file, and whether it starts or ends inside quotes."""
    file_window = Window.partitionBy("file").orderBy("split", "stretch")
    cumulative_quotes = F.sum("quotes").over(file_window)
    return chunks.drop("text").withColumns(
        {
            "is_first": F.lag("stretch").over(file_window).isNull(),
            "is_last": F.lead("stretch").over(file_window).isNull(),
            "starts_open": (cumulative_quotes - F.col("quotes")) % 2 == 1,
            "ends_open": cumulative_quotes % 2 == 1,
        }
    )


def _parse_header(first_lines: DataFrame, sep: str, path: str) -> list[str]:
    headers = (
        first_lines.select(_strip_carriage_return(F.col("line"))).distinct().take(2)
    )
    if len(headers) != 1:
        raise ValueError(f"the files at {path} do not share one header")
    return next(csv.reader([headers[0][0].removeprefix("\ufeff")], delimiter=sep))


def _assemble_records(chunks: DataFrame, escape: str) -> DataFrame:
    """Return the non-empty records after the header, reassembling those that span chunks."""
    complete = _split_chunks(chunks, escape).filter(
        "NOT continues AND NOT is_continued"
    )
    fragments = _split_chunks(chunks.filter("starts_open OR ends_open"), escape).filter(
        "continues OR is_continued"
    )
    record_id = F.count_if(~F.col("continues")).over(
        Window.partitionBy("file").orderBy("split", "stretch", "place")
    )
    parts = F.sort_array(F.collect_list(F.struct("split", "stretch", "part")))["part"]
    merged = (
        fragments.withColumn("begun", record_id)
        .groupBy("file", "begun")
        .agg(F.concat_ws("", parts).alias("part"))
    )
    records = (
        complete.select("part")
        .union(merged.select("part"))
        .filter(F.col("part") != "\r")
    )
    return records.select(_strip_carriage_return(F.col("part")).alias("record"))


def _split_chunks(chunks: DataFrame, escape: str) -> DataFrame:
    """Split chunks at record boundaries. The first and last ``part`` of a chunk may be partial records."""
    requoted_text = F.when(
        F.col("starts_open"), F.concat(F.lit('"'), "text")
    ).otherwise(F.col("text"))
    matches = F.regexp_extract_all(requoted_text, F.lit(_RECORD_PATTERNS[escape]), 0)
    parts = chunks.select("*", F.posexplode(matches).alias("place", "part"))
    return parts.filter("place > 0 OR NOT is_first").selectExpr(
        *_CHUNK_KEYS,
        "place",
        "starts_open AND place = 0 AS continues",
        r"endswith(part, '\n') AS is_continued",
        "if(continues, substr(part, 2), part) AS part",
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
