"""Jobs that build and write dimension and fact tables from the raw tables.

With ``places_dir``, a job enriches its facts from that existing municipality dimension and skips reading births.
With ``publish``, it replaces each dataset through a pointer swap, so the previous version stays fully readable during
the write and after an interrupted run. Later runs on these datasets then publish the same way.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.domain import FETAL_SYSTEM, INFANT_SYSTEM, SYSTEMS
from natalens.operators import dimensions, facts, place_history
from natalens.plans.fact_store import FACT_FILE_NAMES, FactStore, store_facts
from natalens.plans.mart import Mart
from natalens.plans.region_sums import REGION_KEYS, RegionSums
from natalens.plans.steps import run_concurrently
from natalens.sources import files
from natalens.sources.delimited import read_csv, store_csv, write_csv
from natalens.sources.publications import resolve_current_path, overwriting
from natalens.sources.registry import DEATH_TABLES, union_by_name
from natalens.sources.scratch import resolve_output_folder
from natalens.sources.tables import empty_frame

_INPUT_TABLES = (
    "births",
    *DEATH_TABLES.values(),
    "icd_chapters",
    "icd_groups",
    "icd_categories",
    "icd_subcategories",
)


def build_icd_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ICD category with its first matching chapter and group to the CSV dataset ``icd``."""
    return store_csv(
        Mart(spark, data_dir).icd, f"{resolve_output_folder(spark, output_dir)}/icd"
    )


def build_icd_subcategory_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each full ICD code with its category, group and chapter to the CSV dataset ``icd_full``."""
    return store_csv(
        Mart(spark, data_dir).icd_full,
        f"{resolve_output_folder(spark, output_dir)}/icd_full",
    )


def build_municipality_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the municipalities found in birth records, sorted by code, to the CSV dataset ``municipalities``.

    Deduplication uses exact string matching, so a code with two spellings produces two rows.
    """
    municipalities = dimensions.municipality_dimension(
        Mart(spark, data_dir).table("births")
    )
    return store_csv(
        dimensions.sort_by_code(municipalities),
        f"{resolve_output_folder(spark, output_dir)}/municipalities",
    )


def municipality_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality code's name, state and region history, with certificate counts per validity period.

    The facts count a death under every spelling of its code; here it counts once, under the version valid on the date
    of death. ``valid_to`` is exclusive, and null for the current version.
    """
    mart = Mart(spark, data_dir)
    return place_history.build_place_history(mart.table("births"), mart.certificates())


def classify_fetal_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetal death certificates (at least 22 weeks or 500 g) with year, cause, weight band and race."""
    return (
        Mart(spark, data_dir).deaths(FETAL_SYSTEM).select("numerodo", *facts.DEATH_KEYS)
    )


def classify_infant_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all infant death certificates with age-based death type, year, cause, weight band and race."""
    return (
        Mart(spark, data_dir)
        .deaths(INFANT_SYSTEM)
        .select("numerodo", *facts.DEATH_KEYS)
    )


def build_fetal_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Aggregate fetal deaths into facts and write them to the gzipped CSV dataset ``fetal_facts``.

    The grain is one row per municipality, year, cause category, weight band and race, with the death count in
    ``obitos``. Unmatched municipalities and causes are kept, with null labels.
    """
    folder = resolve_output_folder(spark, output_dir)
    _write_fact_files(
        Mart(spark, data_dir, places_dir=places_dir),
        folder,
        FETAL_SYSTEM,
        publish=publish,
    )
    return read_fact_file(spark, folder, FETAL_SYSTEM)


def build_infant_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Aggregate infant deaths into facts and write them to the gzipped CSV dataset ``infant_facts``.

    The grain is that of the fetal facts, further split into early, late and post-neonatal deaths.
    """
    folder = resolve_output_folder(spark, output_dir)
    _write_fact_files(
        Mart(spark, data_dir, places_dir=places_dir),
        folder,
        INFANT_SYSTEM,
        publish=publish,
    )
    return read_fact_file(spark, folder, INFANT_SYSTEM)


def mortality_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places_dir: str | None = None,
    rebuild: bool = True,
    fact_files_dir: str | None = None,
    backslash_quotes: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Build both fact files and load them into ``mortality_facts``, the single table that serves all reports.

    The table is Parquet, partitioned by year and sorted by location. ``peso_ordem`` and ``raca_ordem`` give the display
    order of weight bands and races. With ``rebuild=False``, the existing fact files in ``output_dir`` are loaded.
    ``fact_files_dir`` is a directory of externally produced ``*.csv.gz`` files to load instead; set
    ``backslash_quotes`` if they escape quotes with a backslash instead of doubling them.
    """
    folder = resolve_output_folder(spark, output_dir)
    if fact_files_dir:
        external_df = FactStore(spark, fact_files_dir, backslash_quotes).all_years
        return store_facts(
            facts.union_facts(external_df), f"{folder}/mortality_facts", publish
        )
    if rebuild:
        _write_fact_files(
            Mart(spark, data_dir, places_dir=places_dir),
            folder,
            *SYSTEMS,
            publish=publish,
        )
    return load_fact_files(spark, folder, publish)


def sum_facts_by_region(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Materialize and return yearly death totals by region, stored inside a fact table to avoid full scans.

    National reports, national downloads and the national baseline of share comparisons then read these aggregates.
    Only years whose files have changed are recomputed, so run this after every refresh; until then, stale years fall
    back to the underlying facts. Without ``facts_dir``, ``mortality_facts`` is first built in ``output_dir``.
    """
    if not facts_dir:
        folder = resolve_output_folder(spark, output_dir)
        mortality_facts(spark, data_dir, folder)
        facts_dir = f"{folder}/mortality_facts"
    region_sums = RegionSums(FactStore(spark, facts_dir))
    region_sums.update()
    sums_df = region_sums.all_years()
    return (
        empty_frame(spark, facts.build_fact_schema(REGION_KEYS))
        if sums_df is None
        else sums_df
    )


def load_fact_files(
    spark: SparkSession, folder: str, publish: bool = False
) -> DataFrame:
    """Union the two fact files in ``folder`` into its Parquet table ``mortality_facts``, partitioned by year."""
    combined_df = facts.union_facts(
        *(read_fact_file(spark, folder, system) for system in SYSTEMS)
    )
    return store_facts(combined_df, f"{folder}/mortality_facts", publish)


def read_fact_file(spark: SparkSession, folder: str, system: str) -> DataFrame:
    dataset_path = resolve_current_path(spark, f"{folder}/{FACT_FILE_NAMES[system]}")
    return read_csv(
        spark, dataset_path, facts.build_fact_schema(facts.FILE_KEYS[system])
    )


def rebuild_all_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Write the three dimensions, then the two fact files, and return control totals for the stored datasets.

    All inputs are validated before anything is written. With ``resume``, a dataset is skipped if an earlier run
    completed it from the same input files; a published fact file is always republished.
    """
    mart = Mart(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    deaths = {system: mart.deaths(system) for system in SYSTEMS}
    dimension_dfs = {
        "municipalities": dimensions.sort_by_code(
            dimensions.municipality_dimension(mart.table("births"))
        ),
        "icd": mart.icd,
        "icd_full": mart.icd_full,
    }
    input_fingerprint = files.fingerprint(spark, map(mart.path, _INPUT_TABLES))

    def write_if_needed(dataset: str, write_fn: Callable[[], None]) -> None:
        files.write_if_stale(
            spark, f"{folder}/{dataset}", input_fingerprint, write_fn, force=not resume
        )

    def write_dimension(dataset: str) -> tuple[str, DataFrame]:
        write_if_needed(
            dataset, partial(write_csv, dimension_dfs[dataset], f"{folder}/{dataset}")
        )
        return dataset, read_csv(spark, f"{folder}/{dataset}")

    def write_facts(system: str) -> tuple[str, DataFrame]:
        lookups = output_dfs["municipalities"], output_dfs["icd"]
        write_if_needed(
            FACT_FILE_NAMES[system],
            partial(_write_fact_file, deaths[system], *lookups, folder, system),
        )
        return FACT_FILE_NAMES[system], read_fact_file(spark, folder, system)

    output_dfs = dict(run_concurrently(spark, write_dimension, dimension_dfs))
    output_dfs.update(run_concurrently(spark, write_facts, SYSTEMS))
    return union_by_name(
        _control_totals(dataset, df) for dataset, df in output_dfs.items()
    )


def _write_fact_files(mart: Mart, folder: str, *systems: str, publish: bool) -> None:
    deaths = {system: mart.deaths(system) for system in systems}
    lookups = mart.municipalities, mart.icd
    run_concurrently(
        mart.spark,
        lambda system: _write_fact_file(
            deaths[system], *lookups, folder, system, publish
        ),
        systems,
    )


def _write_fact_file(
    deaths: DataFrame,
    municipalities: DataFrame,
    icd: DataFrame,
    folder: str,
    system: str,
    publish: bool = False,
) -> None:
    facts_df = facts.build_facts(deaths, municipalities, icd).select(
        *facts.FILE_KEYS[system], "obitos"
    )
    with overwriting(
        facts_df.sparkSession, f"{folder}/{FACT_FILE_NAMES[system]}", publish
    ) as dataset_path:
        write_csv(facts_df, dataset_path, gzip=True)


def _control_totals(dataset: str, df: DataFrame) -> DataFrame:
    aggs = [F.lit(dataset).alias("dataset"), F.count("*").alias("n_rows")]
    if dataset in FACT_FILE_NAMES.values():
        aggs += [
            F.sum("obitos").alias("obitos"),
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
        ]
    return df.agg(*aggs)
