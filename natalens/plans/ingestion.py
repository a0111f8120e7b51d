"""Jobs that ingest landed text files and saved JSON responses into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.domain import FINALIZED_YEARS
from natalens.operators import screening
from natalens.operators.dimensions import MUNICIPALITY_COLUMNS, sort_by_code
from natalens.operators.facts import build_facts, classify_deaths
from natalens.plans.fact_store import store_facts
from natalens.plans.mart import Mart
from natalens.sources import extracts, files, result_sets
from natalens.sources.delimited import store_csv, write_csv
from natalens.sources.registry import SCHEMAS, Registry
from natalens.sources.scratch import resolve_output_folder, temporary_table
from natalens.sources.tables import read_table, replace_years, store_table


def clean_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file's headers with the snake_case names used to align columns across files."""
    return extracts.parse_header_fields(
        Registry(spark, data_dir).table("landed_extracts")
    )


def screen_extract_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Validate each landed file's header before loading, and return the results with any schema drift.

    A file is rejected if it lacks columns required for its system's facts; these are listed in ``missing``.
    ``certificates`` counts well-formed lines regardless of status. ``added`` and ``dropped`` list the column changes
    since ``previous_file_id``, the previous accepted file from the same system.

    Files are read from ``landed_extracts`` or, if ``files_dir`` is set, from its ``sistema=<system>/ano=<year>``
    partitions. A single write stores each file unmodified in ``screened_files/status=admitted`` or quarantines it
    in ``screened_files/status=refused``. Pass that table to the ingestion jobs as ``screened_dir``.
    """
    landed = (
        extracts.read_whole_files(spark, files_dir)
        if files_dir
        else Registry(spark, data_dir).table("landed_extracts")
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/screened_files"
    return screening.with_schema_drift(
        store_table(
            screening.validate_files(landed), folder, ["status"], rebalance=False
        )
    )


def read_accepted_files(spark: SparkSession, screened_dir: str) -> DataFrame:
    """Read the files accepted by ``screen_extract_files``, using the ``landed_extracts`` schema."""
    if not files.is_write_complete(spark, screened_dir):
        raise FileNotFoundError(f"{screened_dir} holds no finished screening")
    return read_table(
        spark, f"{screened_dir}/status={screening.ADMITTED}", SCHEMAS["landed_extracts"]
    )


def ingest_death_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FINALIZED_YEARS[0],
    last_year: int = FINALIZED_YEARS[-1],
    files_dir: str | None = None,
    screened_dir: str | None = None,
) -> DataFrame:
    """Load the landed files for a range of years into ``extracts``, partitioned by system and year.

    Files are read from ``landed_extracts`` or, if ``files_dir`` is set, from its ``sistema=<system>/ano=<year>``
    partitions. Set ``screened_dir`` instead to read only files that passed validation. Missing columns are null.
    Malformed lines go to ``rejected_lines``. A rerun overwrites only these years' partitions in both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    years = range(first_year, last_year + 1)
    if files_dir:
        parsed = extracts.parse_files(spark, files_dir, years)
    else:
        registry = Registry(spark, data_dir)
        landed = (
            read_accepted_files(spark, screened_dir)
            if screened_dir
            else registry.table("landed_extracts")
        )
        parsed = extracts.parse_lines(
            landed.filter(F.col("ano").between(first_year, last_year))
        )
    with temporary_table(parsed) as lines:
        replace_years(
            extracts.accepted(lines),
            f"{folder}/extracts",
            years,
            within=["sistema"],
            rebalance=False,
        )
        replace_years(extracts.rejected(lines), f"{folder}/rejected_lines", years)
    return read_extracts(spark, folder, first_year, last_year)


def read_extracts(
    spark: SparkSession,
    folder: str,
    first_year: int,
    last_year: int,
    system: str | None = None,
) -> DataFrame:
    """Read ingested certificates for an inclusive year range and optional system, pruning other partitions."""
    extracts_df = read_table(spark, f"{folder}/extracts", extracts.ACCEPTED_SCHEMA)
    filtered_df = extracts_df.filter(F.col("ano").between(first_year, last_year))
    return (
        filtered_df
        if system is None
        else filtered_df.filter(F.col("sistema") == system)
    )


def facts_from_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FINALIZED_YEARS[0],
    last_year: int = FINALIZED_YEARS[-1],
    files_dir: str | None = None,
    places_dir: str | None = None,
    ingest: bool = True,
    screened_dir: str | None = None,
) -> DataFrame:
    """Ingest the landed files for a range of years and aggregate them into ``extract_facts``, partitioned by year.

    If ``ingest`` is false, the extracts already stored in ``output_dir`` are aggregated. ``places_dir`` points to
    a stored municipality dimension to use instead of the births. The output can be passed to any job as ``facts_dir``.
    ``files_dir`` and ``screened_dir`` are forwarded to the ingestion job.
    """
    mart = Mart(spark, data_dir, places_dir=places_dir)
    folder = resolve_output_folder(spark, output_dir)
    if ingest:
        ingest_death_extracts(
            spark, data_dir, folder, first_year, last_year, files_dir, screened_dir
        )
    deaths = classify_deaths(read_extracts(spark, folder, first_year, last_year))
    return store_facts(
        build_facts(deaths, mart.municipalities, mart.icd), f"{folder}/extract_facts"
    )


def result_set_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved result sets of any schema into string cells, each with its row, position and column name."""
    return result_sets.explode_cells(
        result_sets.parse_responses(Registry(spark, data_dir).table("place_responses"))
    )


def municipalities_from_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``municipalities`` from saved birth counts by location, for teams without access to the birth records.

    Responses with no result set are listed in ``unusable_responses``.
    """
    folder = resolve_output_folder(spark, output_dir)
    with temporary_table(
        result_sets.parse_responses(Registry(spark, data_dir).table("place_responses"))
    ) as parsed:
        write_csv(
            result_sets.get_invalid_responses(parsed), f"{folder}/unusable_responses"
        )
        municipalities = (
            result_sets.as_table(parsed, [*MUNICIPALITY_COLUMNS, "births"])
            .drop("births")
            .distinct()
        )
        return store_csv(sort_by_code(municipalities), f"{folder}/municipalities")
