"""Normalization of headers, place names and ICD titles, and sorting with Portuguese collation."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each precomposed Latin letter to its unaccented ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x1F00))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}

# Ordered regex replacements that convert a name to snake case. The patterns behave the same in Python and Java.
_SNAKE_CASE_STEPS = (
    ("[\u0300-\u036f'\"‘’“”]", ""),
    ("%", "_percent_"),
    ("#", "_number_"),
    ("(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^(?![A-Za-z])", "x"),
)
# Fast path: most headers are a single word and need none of these replacements.
_PLAIN_WORD = r"^ *([A-Z]+|[A-Z]?[a-z]+) *\z"


def snake_case(name: Column | str) -> Column:
    """Convert a name to ASCII snake case: ' GESTAÇÃO ' -> 'gestacao', 'idadeMae' -> 'idade_mae'."""
    cleaned = F.translate(
        name, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    for pattern, replacement in _SNAKE_CASE_STEPS:
        cleaned = F.regexp_replace(cleaned, pattern, replacement)
    return F.lower(
        F.when(F.rlike(name, F.lit(_PLAIN_WORD)), F.trim(name)).otherwise(cleaned)
    )


def snake_case_name(name: str) -> str:
    """Apply the ``snake_case`` rules to a Python string, such as a column or file name."""
    cleaned = name.translate(str.maketrans(_UNACCENTED_LETTERS))
    for pattern, replacement in _SNAKE_CASE_STEPS:
        cleaned = re.sub(pattern, replacement, cleaned)
    return cleaned.lower()


def normalize_spelling(text: Column | str) -> Column:
    """Replace square brackets with parentheses and remove the obsolete diaeresis from ICD text."""
    return F.translate(text, "[]ü", "()u")


def chapter_label(title: Column | str) -> Column:
    """Strip the 'Capítulo' prefix from a chapter title, keeping the space after it to match published labels."""
    return F.substr(title, F.lit(len("Capítulo") + 1))


def code_label(code: Column | str, title: Column | str) -> Column:
    """Format a label as '<code> <title>', or return null if the title is null."""
    return F.concat(code, F.lit(" "), title)


def range_label(first: Column | str, last: Column | str, title: Column | str) -> Column:
    """Format a label as '(<first>-<last>) <title>'."""
    return F.concat(F.lit("("), first, F.lit("-"), last, F.lit(") "), title)


def alphabetical_sort_keys(
    name: Column | str, descending: bool = False
) -> list[Column]:
    """Return sort keys using Portuguese collation, with ties broken by code point and nulls last."""
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return [direction(F.collate(name, "pt")), direction(name)]
