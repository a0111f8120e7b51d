"""DuckDB reference queries that compute each job's expected output from the raw tables, independently of Spark.

Each statement is a ``<name>.sql`` file in the ``sql`` directory next to its job, and reads the raw tables as views.
``${other}`` expands to the contents of ``other.sql`` in parentheses. ``${other part=another}`` does the same, but
substitutes ``another`` wherever that statement includes ``part``.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _FILES


def load_statement(name: str, **overrides: str) -> str:
    def expand_include(match: re.Match) -> str:
        include_name, placeholder, replacement = match.groups()
        if include_name in overrides:
            return f"({load_statement(overrides[include_name])})"
        return f"({load_statement(include_name, **overrides, **({placeholder: replacement} if placeholder else {}))})"

    return re.sub(
        r"\$\{(\w+)(?: (\w+)=(\w+))?\}",
        expand_include,
        _FILES[name].read_text(encoding="utf-8"),
    )
