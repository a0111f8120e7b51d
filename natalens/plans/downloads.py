"""Jobs that export report data as semicolon-delimited extracts.

If ``facts_dir`` is set, a job reads that stored fact table instead of the certificates and births. With ``publish``, an
export replaces its extracts through a pointer swap, so all previous extracts stay available during the write and after
an interrupted run. Later runs on that folder then also publish this way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.domain import FETAL, MUNICIPAL, NATIONAL, NEONATAL, POST_NEONATAL, STATE
from natalens.operators.downloads import all_download_rows, download_rows, extract_path
from natalens.operators.slices import get_hierarchy, get_year_slice
from natalens.plans.featured import FEATURED_MUNICIPALITY, FEATURED_STATE
from natalens.plans.mart import Mart
from natalens.selection import Selection
from natalens.sources.delimited import store_csv, write_csv
from natalens.sources.publications import overwriting
from natalens.sources.scratch import materialize, resolve_output_folder
from natalens.sources.tables import repartition_for_write


def download(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    by_main_cause: bool = False,
    output_dir: str | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Write the data for an ICD or main-cause report to a folder named after its death type, place and year.

    The name omits the hierarchy and state, so the folder is nested under ``icd_downloads`` or
    ``main_cause_downloads``, then under its state and municipality.
    """
    mart = Mart(spark, data_dir, facts_dir=facts_dir)
    selection = mart.with_default_year(selection)
    hierarchy = get_hierarchy(by_main_cause)
    rows = get_year_slice(
        mart.report_facts_for(selection, hierarchy),
        selection,
        hierarchy,
        mart.states_for(selection),
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/{extract_path(selection, by_main_cause)}"
    return store_csv(download_rows(rows, selection.death_type), folder, sep=";")


def icd_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    facts_dir: str | None = None,
) -> DataFrame:
    """Export one year of national neonatal deaths by region and ICD hierarchy."""
    return download(
        spark,
        data_dir,
        Selection(NEONATAL, year),
        output_dir=output_dir,
        facts_dir=facts_dir,
    )


def main_cause_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = FEATURED_STATE,
    municipality: str = FEATURED_MUNICIPALITY,
    year: int = 2023,
    facts_dir: str | None = None,
) -> DataFrame:
    """Export one year of a municipality's fetal deaths by labelled main cause."""
    selection = Selection(FETAL, year, MUNICIPAL, state, municipality)
    return download(
        spark,
        data_dir,
        selection,
        by_main_cause=True,
        output_dir=output_dir,
        facts_dir=facts_dir,
    )


def export_national_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    death_type: str = POST_NEONATAL,
    by_main_cause: bool = True,
    facts_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Overwrite ``national_extracts`` with one national extract per year and return the manifest."""
    rows = _build_extract_rows(
        Mart(spark, data_dir, facts_dir=facts_dir), NATIONAL, death_type, by_main_cause
    )
    _write_extracts(
        rows,
        f"{resolve_output_folder(spark, output_dir)}/national_extracts",
        ["file_name"],
        publish,
    )
    return _build_manifest(rows, "ano")


def export_state_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    death_type: str = NEONATAL,
    by_main_cause: bool = False,
    facts_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Overwrite ``state_extracts`` with one extract per state and year and return the manifest."""
    rows = _build_extract_rows(
        Mart(spark, data_dir, facts_dir=facts_dir), STATE, death_type, by_main_cause
    )
    _write_extracts(
        rows,
        f"{resolve_output_folder(spark, output_dir)}/state_extracts",
        ["estado", "file_name"],
        publish,
    )
    return _build_manifest(rows, "estado", "ano")


def export_municipal_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    death_type: str = FETAL,
    by_main_cause: bool = True,
    year: int = 2025,
    facts_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Overwrite ``municipal_extracts`` with one extract per municipality for the year and return the manifest.

    Extract names omit the state, so the output is partitioned by state to keep same-named municipalities separate.
    """
    rows = _build_extract_rows(
        Mart(spark, data_dir, facts_dir=facts_dir),
        MUNICIPAL,
        death_type,
        by_main_cause,
        year,
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/municipal_extracts"
    _write_extracts(
        rows.withColumn("sigla_uf", F.col("uf")),
        folder,
        ["sigla_uf", "file_name"],
        publish,
    )
    return _build_manifest(rows, "uf")


def _build_extract_rows(
    mart: Mart,
    level: str,
    death_type: str,
    by_main_cause: bool,
    year: int | None = None,
) -> DataFrame:
    """Build the extract rows for one year or all years, materialized once for both the files and the manifest."""
    hierarchy = get_hierarchy(by_main_cause)
    selection = Selection(death_type, year)
    facts = (
        mart.facts_for(selection, hierarchy)
        if year is None
        else mart.year_facts_for(selection, hierarchy)
    )
    states = mart.states if level == STATE else None
    return materialize(all_download_rows(facts, death_type, level, hierarchy, states))


def _write_extracts(
    rows: DataFrame, folder: str, partition_keys: Sequence[str], publish: bool
) -> None:
    with overwriting(rows.sparkSession, folder, publish) as target_dir:
        write_csv(
            repartition_for_write(rows, partition_keys),
            target_dir,
            sep=";",
            partition_by=partition_keys,
        )


def _build_manifest(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "file_name").agg(
        F.count("*").alias("n_rows"), F.sum("obitos").alias("obitos")
    )
