"""Cause and place dimension tables that provide labels for the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.functions.fields import icd_category
from natalens.functions.text import (
    chapter_label,
    code_label,
    normalize_spelling,
    range_label,
)
from natalens.operators.joins import lookup_join, range_join
from natalens.sources.registry import union_by_name

ICD_LABELS = ("capitulo_cid10", "grupo_cid10", "causabas_categoria")
MUNICIPALITY_COLUMNS = ("codmunres", "municipio", "uf", "regiao")


def join_first_matching_range(
    codes: DataFrame, code_column: str, **lookups: DataFrame
) -> DataFrame:
    """Add one column per range lookup table, with the ``value`` of the first range (by ``ord``) containing the code.

    Codes must be distinct. Unmatched codes are kept, and nested ranges never produce duplicate rows.
    """
    ranges = union_by_name(
        lookup.select("catinic", "catfim", F.struct("ord", "value").alias(name))
        for name, lookup in lookups.items()
    )
    joined = range_join(codes, ranges, code_column, "left")
    return joined.groupBy(*codes.columns).agg(
        *(F.min(name)["value"].alias(name) for name in lookups)
    )


def icd_dimension(
    categories: DataFrame,
    chapters: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return every ICD category with its label, plus chapter and group labels if those tables are provided."""
    labelled = _normalize_code_list(categories, "cat").select(
        F.col("cat").alias("causabas"),
        code_label("cat", "descricao").alias("causabas_categoria"),
    )
    lookups = {}
    if chapters is not None:
        lookups["capitulo_cid10"] = _label_ranges(chapters, chapter_label("descricao"))
    if groups is not None:
        lookups["grupo_cid10"] = _label_ranges(
            groups, range_label("catinic", "catfim", "descricao")
        )
    enriched = (
        join_first_matching_range(labelled, "causabas", **lookups)
        if lookups
        else labelled
    )
    return enriched.select("causabas", *lookups, "causabas_categoria")


def icd_subcategory_dimension(icd: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Return every ICD subcategory with its category's labels, which are null if the category is not in ``icd``."""
    codes = _normalize_code_list(subcategories, "subcat").select(
        "subcat",
        icd_category("subcat").alias("causabas"),
        code_label("subcat", "descricao").alias("causabas_subcategoria"),
    )
    labelled = lookup_join(codes, icd, ["causabas"])
    return labelled.select(
        F.col("subcat").alias("causabas"), *ICD_LABELS, "causabas_subcategoria"
    )


def municipality_dimension(births: DataFrame) -> DataFrame:
    """Return the distinct code, name, state and region combinations of the mother's residence in birth records."""
    places = births.select(
        "res_codigo_adotado", "res_munnome", "res_sigla_uf", "res_regiao"
    )
    return places.toDF(*MUNICIPALITY_COLUMNS).distinct()


def sort_by_code(municipalities: DataFrame) -> DataFrame:
    return municipalities.orderBy(*map(F.asc_nulls_last, MUNICIPALITY_COLUMNS))


def state_dimension(state_lookup: DataFrame) -> DataFrame:
    """Return the distinct pairs of state name (``estado``) and abbreviation (``uf``, as in the fact table).

    In the source lookup, ``uf`` holds the name, values are whitespace-padded and nulls are encoded as '' or 'NA'.
    """
    trimmed = state_lookup.select(
        F.btrim("uf", F.lit(" \t")).alias("estado"),
        F.btrim("sigla_uf", F.lit(" \t")).alias("uf"),
    )
    return trimmed.replace(["", "NA"], None).dropna(subset="estado").distinct()


def _label_ranges(ranges: DataFrame, label: Column) -> DataFrame:
    return _normalize_code_list(ranges, "catinic", "catfim").withColumn("value", label)


def _normalize_code_list(code_list: DataFrame, *code_columns: str) -> DataFrame:
    return code_list.withColumns(
        {name: normalize_spelling(name) for name in (*code_columns, "descricao")}
    )
