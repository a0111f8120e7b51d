"""Repair certificate fields, and consolidate all received versions (receipts) of a certificate into one record."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.functions.fields import parse_date, icd_category, parse_weight
from natalens.operators.joins import materialize_if_large, lookup_join
from natalens.operators.updates import CERTIFICATE_KEY
from natalens.sources.registry import CONTENT_FIELDS

# Regex patterns for alternative date formats, and the replacements that normalize them to ddMMyyyy.
_DATE_REWRITE_RULES = {
    r"^([0-9]{7})\z": "0$1",
    r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z": "$1$2$3",
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z": "$3$2$1",
}


def with_repairs(
    certificates: DataFrame,
    births: DataFrame,
    categories: DataFrame,
    subcategories: DataFrame,
) -> DataFrame:
    """Return each receipt's raw fields and a ``repaired`` struct of cleaned values, null where a value is unrepairable.

    Values are trimmed. Municipality codes have their check digit removed and must appear in ``births``. Cause codes
    are uppercased, stripped of dots, and fall back to their category if the full code is not listed.
    """
    trimmed = {field: F.nullif(F.trim(field), F.lit("")) for field in CONTENT_FIELDS}
    cause = F.translate(
        trimmed["causabas"], f"{string.ascii_lowercase}.", string.ascii_uppercase
    )
    place = F.nullif(
        F.regexp_extract(trimmed["codmunres"], r"^([0-9]{6})[0-9]?\z", 1), F.lit("")
    )
    rows = certificates.select(*CERTIFICATE_KEY, "received_at", *CONTENT_FIELDS)
    enriched = rows.withColumns(
        {"res_codigo_adotado": place, "subcat": cause, "cat": icd_category(cause)}
    )
    for key, reference in {
        "res_codigo_adotado": births,
        "subcat": subcategories,
        "cat": categories,
    }.items():
        valid_codes = materialize_if_large(
            reference.selectExpr(key, f"{key} AS listed_{key}").distinct()
        )
        enriched = lookup_join(enriched, valid_codes, [key])

    values = trimmed | {
        "dtobito": _parse_lenient_date(trimmed["dtobito"]),
        "codmunres": F.col("listed_res_codigo_adotado"),
        "causabas": F.coalesce("listed_subcat", "listed_cat"),
        "peso": parse_weight(trimmed["peso"]),
    }
    return enriched.select(
        *rows.columns,
        F.struct(*(values[field].alias(field) for field in trimmed)).alias("repaired"),
    )


def repair_log(receipts: DataFrame) -> DataFrame:
    """Return one row per value that ``with_repairs`` 'repaired' or 'discarded', with its raw and new text."""
    formatted = {field: F.col("repaired")[field] for field in CONTENT_FIELDS}
    formatted["dtobito"] = F.date_format(formatted["dtobito"], "ddMMyyyy")
    formatted["peso"] = F.when(formatted["peso"].isNotNull(), F.trim("peso"))
    entries = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("raw_text"),
            new_text.alias("new_text"),
        )
        for field, new_text in formatted.items()
    )
    unpivoted = receipts.select(
        *CERTIFICATE_KEY, "received_at", F.inline(F.array(*entries))
    )
    changed = unpivoted.filter(
        "raw_text IS NOT NULL AND raw_text IS DISTINCT FROM new_text"
    )
    return changed.withColumn(
        "action", F.expr("if(new_text IS NULL, 'discarded', 'repaired')")
    )


def consolidate_receipts(receipts: DataFrame) -> DataFrame:
    """Return one row per certificate with each field's latest non-null repaired value; ties take the smallest value."""

    def get_latest_value(field: str) -> Column:
        value = F.col("repaired")[field]
        sort_key = F.struct(
            F.isnull("received_at"), -F.unix_micros("received_at"), value.alias("value")
        )
        return F.min(F.when(value.isNotNull(), sort_key))["value"].alias(field)

    records = receipts.groupBy(*CERTIFICATE_KEY).agg(
        F.count("*").alias("receipts"), *map(get_latest_value, CONTENT_FIELDS)
    )
    return records.withColumnRenamed("dtobito", "death_date")


def _parse_lenient_date(text: Column) -> Column:
    for pattern, replacement in _DATE_REWRITE_RULES.items():
        text = F.regexp_replace(text, pattern, replacement)
    return parse_date(text)
