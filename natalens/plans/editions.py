"""Jobs that publish the front-end datasets as one dated edition, and count tables with small-cell suppression.

Both are replaced by a pointer swap; ``publications.resolve_current_path`` returns the current version's directory.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.operators import suppression
from natalens.plans import choices, downloads, releases, reports, shares
from natalens.plans.mart import Mart
from natalens.plans.steps import run_concurrently
from natalens.sources.delimited import write_csv
from natalens.sources.publications import publishing
from natalens.sources.registry import union_by_name
from natalens.sources.scratch import materialize, resolve_output_folder
from natalens.sources.tables import repartition_for_write, store_table, write_records

_TABLES = (
    choices.municipality_choices,
    choices.selection_availability,
    choices.selection_totals,
    reports.icd_report_national,
    reports.main_cause_report_national,
    shares.share_comparison_all_municipalities,
    shares.stacked_chart_series,
)
_EXPORTS = (downloads.export_state_files, downloads.export_municipal_files)
_STATUS_SCHEMA = "released_on date, complete boolean"


def publish_refreshed_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = True,
    places_dir: str | None = None,
    certificates_dir: str | None = None,
) -> DataFrame:
    """Run the monthly refresh, publish ``edition`` from its facts, and return control totals per product and year.

    If ``refresh`` is false, the existing facts in ``output_dir`` are published, and ``data_dir`` only needs to contain
    the state lookup. ``places_dir`` and ``certificates_dir`` are forwarded to the refresh.
    """
    folder = resolve_output_folder(spark, output_dir)
    if refresh:
        releases.monthly_refresh(
            spark,
            data_dir,
            folder,
            places_dir=places_dir,
            certificates_dir=certificates_dir,
        )
    released_on = releases.read_last_release_date(spark, folder)
    return publish_edition(
        spark, f"{folder}/current_facts", data_dir, f"{folder}/edition", released_on
    )


def publish_edition(
    spark: SparkSession,
    facts_dir: str,
    lookup_dir: str,
    folder: str,
    released_on: date | None = None,
) -> DataFrame:
    """Replace the menus, reports, chart data and downloads in ``folder``, using only stored facts and the state lookup.

    ``control_totals`` holds row, death and zero-cell counts per product and year. ``status`` holds the release date.
    The previous edition stays current and intact until the new one is fully written. Rerun the job if interrupted.
    """
    with publishing(spark, folder) as edition_dir:
        return _write_edition(spark, facts_dir, lookup_dir, edition_dir, released_on)


def publish_protected_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    least_shown: int = 5,
    facts_dir: str | None = None,
) -> DataFrame:
    """Publish ``protected_counts``: deaths by municipality and main cause, with totals and small-cell suppression.

    There is one table per state, year and death type; total rows have a null municipality or cause. Counts below
    ``least_shown`` are flagged ``small``. They are marked ``hidden``, along with just enough complementary cells to
    prevent recovery by subtraction. Files are semicolon-delimited and partitioned by state and year, with NA for
    suppressed counts. The returned DataFrame contains the unsuppressed counts and must not be published.
    """
    deaths = Mart(spark, data_dir, facts_dir=facts_dir).placed_deaths()
    cells = materialize(
        suppression.suppress_cells(suppression.build_sheet_cells(deaths, least_shown))
    )
    masked_df = cells.withColumn(
        "obitos", F.when(~F.col("hidden"), F.col("obitos"))
    ).drop("small")
    # Sort by label: the input is ordered by count, which would leak information about suppressed values.
    partition_cols = ["uf", "ano"]
    label_cols = ["tipo_do_obito", "municipio", "grupo_principais"]
    sorted_df = repartition_for_write(masked_df, partition_cols).sortWithinPartitions(
        *partition_cols, *label_cols
    )
    with publishing(
        spark, f"{resolve_output_folder(spark, output_dir)}/protected_counts"
    ) as publication_dir:
        write_csv(sorted_df, publication_dir, sep=";", partition_by=partition_cols)
    return cells


def _write_edition(
    spark: SparkSession,
    facts_dir: str,
    lookup_dir: str,
    folder: str,
    released_on: date | None,
) -> DataFrame:
    def write_product(product: partial) -> DataFrame:
        name = product.func.__name__
        df = product(spark, lookup_dir, facts_dir=facts_dir)
        is_stored = product.func is reports.icd_reports_all_states
        return _control_totals(
            name, df if is_stored else store_table(df, f"{folder}/{name}")
        )

    writers = (
        partial(job, output_dir=folder)
        for job in (reports.icd_reports_all_states, *_EXPORTS)
    )
    write_records(spark, [(released_on, False)], _STATUS_SCHEMA, f"{folder}/status")
    totals = union_by_name(
        run_concurrently(spark, write_product, [*writers, *map(partial, _TABLES)])
    )
    stored_df = store_table(
        totals.withColumn("released_on", F.lit(released_on).cast("date")),
        f"{folder}/control_totals",
    )
    write_records(spark, [(released_on, True)], _STATUS_SCHEMA, f"{folder}/status")
    return stored_df


def _control_totals(product: str, rows: DataFrame) -> DataFrame:
    column_types = {"ano": "int", "obitos": "bigint", "porc_obitos": "double"}
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in rows.columns
    }
    return (
        rows.withColumns(missing_cols)
        .groupBy(F.lit(product).alias("product"), "ano")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("obitos").alias("obitos"),
            F.expr("count_if(obitos = 0 OR porc_obitos = 0) AS n_zero"),
        )
    )
