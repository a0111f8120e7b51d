"""Parse saved query service responses: JSON bodies of the form ``{"columns": [...], "rows": [[...]]}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser stops after the first JSON value and ignores trailing text. To detect it, each body is parsed as the
# first of two array items and is valid only if the second is a sentinel that the body cannot forge: its own hash.
_ENVELOPE_SCHEMA = """items array<struct<columns: array<struct<name: string>>, rows: array<array<string>>, seal: string>>,
    malformed string"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_ERROR_REASON_SQL = """CASE
    WHEN body IS NULL THEN 'no_body'
    WHEN malformed IS NOT NULL OR (size(items) = 2 AND get(items, 1).seal = seal) IS NOT TRUE THEN 'malformed'
    WHEN forall(result.columns, c -> c IS NOT NULL) AND forall(result.rows, r -> r IS NOT NULL) THEN NULL
    ELSE 'no_result_set'
END"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into column ``names`` and ``rows`` of strings, with an error in ``problem`` if invalid."""
    hashed = responses.withColumn("seal", F.xxhash64("body").cast("string"))
    envelope = F.concat(
        F.lit('{"items": ['), "body", F.lit(', {"seal": "'), "seal", F.lit('"}]}')
    )
    # Unpack with a generator to block predicate pushdown, which would parse each body again.
    parsed = hashed.select(
        "*",
        F.inline(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
        ),
    )
    return parsed.withColumn("result", F.get("items", 0)).selectExpr(
        "response_id",
        "fetched_at",
        "result.columns.name AS names",
        "result.rows",
        f"{_ERROR_REASON_SQL} AS problem",
    )


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("problem")).select("response_id", "problem")


def as_table(parsed: DataFrame, names: list[str], origin: bool = False) -> DataFrame:
    """Return the rows of all valid result sets with as many columns as ``names``, naming the columns by position.

    If ``origin`` is set, also include each row's ``response_id``, ``fetched_at`` and ``row_no``.
    """
    matching = parsed.filter(F.isnull("problem") & (F.size("names") == len(names)))
    rows = matching.select(
        "response_id", "fetched_at", F.posexplode("rows").alias("row_offset", "row")
    )
    origin_cols = (
        ["response_id", "fetched_at", (F.col("row_offset") + 1).alias("row_no")]
        if origin
        else []
    )
    return rows.select(
        *(F.get("row", position).alias(name) for position, name in enumerate(names)),
        *origin_cols,
    )


def explode_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per valid response, row and declared column. Cells missing from short rows are null."""
    valid = parsed.filter(F.isnull("problem"))
    rows = valid.select(
        "response_id", "names", F.posexplode("rows").alias("row_offset", "row")
    )
    return rows.select(
        "*", F.posexplode("names").alias("position", "column_name")
    ).selectExpr(
        "response_id",
        "row_offset + 1 AS row_no",
        "position + 1 AS column_no",
        "column_name",
        "get(row, position) AS cell",
    )
