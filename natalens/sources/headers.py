"""Column name normalization and validation for tables written by other tools."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from natalens.functions.text import snake_case_name


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, suffixing duplicates with '_2', '_3' and so on."""
    name_counts = Counter()
    names = []
    for name in map(snake_case_name, df.columns):
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    return df
