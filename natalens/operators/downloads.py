"""Rows, file names and paths for downloadable extracts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens import domain
from natalens.functions.text import snake_case, snake_case_name
from natalens.operators.facts import sum_deaths, with_cause_labels
from natalens.operators.joins import lookup_join
from natalens.operators.slices import in_place, in_population, get_slice_keys
from natalens.selection import Selection

# Format arguments: lowercase death type, snake_case place name and year.
_EXTRACT_NAME = "obitos_%s_%s%s"


def extract_name(selection: Selection) -> str:
    return _EXTRACT_NAME % (
        selection.death_type.lower(),
        snake_case_name(selection.place_name),
        selection.year,
    )


def extract_path(selection: Selection, by_main_cause: bool) -> str:
    """Return a relative directory unique to the hierarchy and place. Punctuation in place names is hex-escaped."""
    places = (name for name in (selection.state, selection.municipality) if name)
    escaped = (
        re.sub(r"[^\w ]", lambda match: f"-{ord(match[0]):x}-", name) for name in places
    )
    return "/".join(
        [
            "main_cause_downloads" if by_main_cause else "icd_downloads",
            *escaped,
            extract_name(selection),
        ]
    )


def download_rows(fact_slice: DataFrame, death_type: str) -> DataFrame:
    """Format a fact slice for download, with cause labels and the selected death type.

    Early and late neonatal rows are both labelled 'Neonatais' but not aggregated, so the output may contain duplicates.
    """
    return with_cause_labels(fact_slice).withColumn("tipo_do_obito", F.lit(death_type))


def all_download_rows(
    facts: DataFrame,
    death_type: str,
    level: str,
    hierarchy: Sequence[str],
    states: DataFrame | None = None,
) -> DataFrame:
    """Return the download rows for every place and year at one level, each with the ``file_name`` of its extract.

    At the state level the rows also include ``estado``, which requires ``states``.
    """
    selection = Selection(death_type)
    filtered = facts.filter(F.isnotnull("ano") & in_population(selection))
    keys = get_slice_keys(level, hierarchy)
    if level == domain.NATIONAL:
        totals = sum_deaths(filtered.filter(in_place(selection, None)), *keys)
        place = F.lit(level)
    elif level == domain.STATE:
        totals = sum_deaths(
            lookup_join(filtered, states, ["uf"], "inner"), "estado", *keys
        )
        place = "estado"
    else:
        totals = sum_deaths(filtered.dropna(subset=["uf", "municipio"]), *keys)
        place = "municipio"
    file_name = F.format_string(
        _EXTRACT_NAME, F.lit(death_type.lower()), snake_case(place), "ano"
    )
    return download_rows(totals, death_type).withColumn("file_name", file_name)
