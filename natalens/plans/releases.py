"""Jobs that apply the registry's monthly change releases to the stored certificates and facts."""

from datetime import MAXYEAR, date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.domain import FINALIZED_YEARS, PRELIMINARY_YEARS
from natalens.operators import facts, updates
from natalens.operators.joins import materialize_if_large
from natalens.plans.fact_store import PLACE_SORT_KEYS, FactStore
from natalens.plans.mart import Mart
from natalens.sources import files, published_years
from natalens.sources.merged_table import MergedTable
from natalens.sources.registry import CONTENT_FIELDS, DEATH_TABLES
from natalens.sources.scratch import resolve_output_folder
from natalens.sources.tables import local_frame, read_table, replace_years, write_table


class YearClosing(NamedTuple):
    """The last finalized year and the cutoff date for the releases applied to it."""

    year: int
    closed_on: date


def merge_certificate_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge all releases, or those up to ``through``, into the stored table ``certificates`` and return it.

    The table consists of the original certificates plus the latest change per certificate. The originals are
    partitioned by year and rewritten only if their source files have changed. The merge is incremental and
    idempotent: it writes only new changes, and a rerun gives the same table, even after an interrupted run.
    """
    mart = Mart(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/certificates"
    originals_df = mart.certificates_of(F.lit(True)).select(
        *updates.CERTIFICATE_KEY, *CONTENT_FIELDS, "ano"
    )
    input_fingerprint = files.fingerprint(spark, map(mart.path, DEATH_TABLES.values()))
    originals_path = f"{folder}/originals"
    files.write_if_stale(
        spark,
        originals_path,
        input_fingerprint,
        partial(write_table, originals_df, originals_path, ["ano"], rebalance=False),
    )

    latest_changes_df = updates.latest_changes(_get_released_updates(mart, through))
    changes_table = MergedTable(
        spark, f"{folder}/changes", latest_changes_df.schema, updates.latest_changes
    )
    changes_table.merge(
        latest_changes_df.join(changes_table.read(), "update_id", "left_anti"),
        changes_table.next_number(),
    )
    return updates.apply_changes(
        read_table(spark, originals_path, originals_df.schema), changes_table.read()
    )


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
    places_dir: str | None = None,
    certificates_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Refresh the table ``current_facts`` with all releases, or those up to ``through``, and return it.

    Years after ``last_closed_year`` up to ``last_year`` are preliminary. Once ``close_preliminary_year`` has run on
    this folder, its log takes precedence and all years after the closed one are preliminary. Other years are written
    once, from the original certificates, and their files stay untouched. Every run recomputes the preliminary years,
    so it is safe to retry; it never rolls back past the date from ``read_last_release_date``. ``places_dir`` points to
    a stored municipality dimension to use instead of the births. ``certificates_dir`` points to the
    ``certificates/originals`` of the latest ``merge_certificate_updates``, letting a refresh prune closed years.

    By default, year partitions are overwritten in place, one at a time. With ``publish``, a single pointer swap
    replaces them all, so reports read the complete previous release during the write and after an interrupted run.
    Later runs on the table then also use pointer swaps.
    """
    mart = Mart(
        spark, data_dir, places_dir=places_dir, certificates_dir=certificates_dir
    )
    folder = resolve_output_folder(spark, output_dir)
    closing = read_last_closing(spark, folder)
    preliminary_years = (
        _years_after(closing.year)
        if closing
        else range(last_closed_year + 1, last_year + 1)
    )
    return _refresh_facts(mart, folder, preliminary_years, through, publish)


def close_preliminary_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PRELIMINARY_YEARS[0],
    closing_day: date = date(2026, 6, 26),
    last_closed_year: int = FINALIZED_YEARS[-1],
    places_dir: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Freeze the years up to ``year`` in ``current_facts`` as of ``closing_day``, and refresh all later years.

    The closing is logged, and later runs use that log instead of ``last_closed_year``. Returns the stored death
    counts per year, state, type and main cause with the year's ``status``; ``withheld`` is the net revision left
    unapplied because the year is closed. See ``monthly_refresh`` for ``publish``.
    """
    mart = Mart(spark, data_dir, places_dir=places_dir)
    folder = resolve_output_folder(spark, output_dir)
    closing = YearClosing(year, closing_day)
    previous_closing = read_last_closing(spark, folder)
    if previous_closing != closing:
        years_to_close = range(
            (previous_closing.year if previous_closing else last_closed_year) + 1,
            year + 1,
        )
        if not years_to_close:
            raise ValueError(f"{year} is already closed")
        _store_years(
            mart,
            folder,
            years_to_close,
            _get_released_updates(mart, closing_day),
            publish,
        )
        local_frame(spark, [closing], "year int, closed_on date").write.mode(
            "append"
        ).parquet(f"{folder}/closing_log")
    stored_df = _refresh_facts(
        mart, folder, _years_after(year), through=None, publish=publish
    )

    # Later years were just refreshed, so only closed years need recomputing for the comparison.
    is_closed = ~_is_death_year_in(_years_after(year))
    latest_counts_df = facts.sum_deaths(
        _get_updated_deaths(mart, _get_released_updates(mart, None), is_closed),
        *facts.DEATH_KEYS,
    )
    return updates.compute_withheld_revisions(
        stored_df, facts.with_place(latest_counts_df, mart.municipalities), year
    )


def read_last_closing(spark: SparkSession, folder: str) -> YearClosing | None:
    """Return the latest closing logged by ``close_preliminary_year`` in this output folder, if any."""
    log_path = f"{folder}/closing_log"
    return (
        YearClosing(*spark.read.parquet(log_path).orderBy(F.desc("year")).first())
        if files.is_write_complete(spark, log_path)
        else None
    )


def read_last_release_date(spark: SparkSession, folder: str) -> date | None:
    """Return the date of the latest release applied to this folder by a completed ``monthly_refresh``, if any."""
    log_path = f"{folder}/refresh_log"
    return (
        spark.read.parquet(log_path).agg(F.max("released_on")).first()[0]
        if files.is_write_complete(spark, log_path)
        else None
    )


def compare_fact_releases(
    spark: SparkSession,
    data_dir: str,
    through: date | None = None,
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
    places_dir: str | None = None,
) -> DataFrame:
    """Preview a refresh by showing which fact rows it would keep, remove and add.

    Each distinct row has ``in_old`` and ``in_new`` flags, so a changed count produces two rows. See
    ``monthly_refresh`` for the options.
    """
    mart = Mart(spark, data_dir, places_dir=places_dir)
    is_preliminary = _is_death_year_in(range(last_closed_year + 1, last_year + 1))
    before_df = facts.classify_deaths(mart.certificates_of(is_preliminary))
    after_df = _get_updated_deaths(
        mart, _get_released_updates(mart, through), is_preliminary
    )
    diff_df = updates.compare_counts(before_df, after_df, facts.COUNT_KEYS)
    closed_counts_df = facts.sum_deaths(
        facts.classify_deaths(mart.certificates_of(~is_preliminary)), *facts.COUNT_KEYS
    )
    counts_df = diff_df.unionByName(
        closed_counts_df.selectExpr("*", "true AS in_old", "true AS in_new")
    )
    return facts.label_counts(counts_df, mart.municipalities, mart.icd)


def counts_as_of_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificates per system and year as of each release, to explain previously reported figures."""
    mart = Mart(spark, data_dir)
    return updates.counts_by_release(mart.certificates(), mart.table("death_updates"))


def _get_released_updates(mart: Mart, through: date | None) -> DataFrame:
    updates_df = mart.table("death_updates")
    return (
        updates_df
        if through is None
        else updates_df.filter(F.col("released_on") <= through)
    )


def _refresh_facts(
    mart: Mart, folder: str, years: range, through: date | None, publish: bool
) -> DataFrame:
    if through and (last_release_date := read_last_release_date(mart.spark, folder)):
        through = max(through, last_release_date)
    updates_df = _get_released_updates(mart, through)
    _store_years(mart, folder, years, updates_df, publish)
    log_entry_df = updates_df.agg(
        F.max("released_on").alias("released_on"),
        F.current_timestamp().alias("refreshed_at"),
    )
    log_entry_df.write.mode("append").parquet(f"{folder}/refresh_log")
    table_path = f"{folder}/current_facts"
    if published_years.is_initialized(mart.spark, table_path):
        return FactStore(mart.spark, table_path).all_years
    return read_table(mart.spark, table_path, facts.build_fact_schema())


def _store_years(
    mart: Mart, folder: str, years: range, updates_df: DataFrame, publish: bool
) -> None:
    """Rewrite ``years`` with the updates applied. A new table also gets all other years, without any updates."""
    table_path = f"{folder}/current_facts"
    is_open = _is_death_year_in(years)
    deaths_df = _get_updated_deaths(mart, updates_df, is_open)
    to_facts = partial(
        facts.build_facts, municipalities=mart.municipalities, icd=mart.icd
    )
    if publish or published_years.is_initialized(mart.spark, table_path):
        if not published_years.is_readable(mart.spark, table_path):
            published_years.begin(
                to_facts(facts.classify_deaths(mart.certificates_of(~is_open))),
                table_path,
                PLACE_SORT_KEYS,
            )
        published_years.publish(to_facts(deaths_df), table_path, years, PLACE_SORT_KEYS)
    elif files.is_write_complete(mart.spark, table_path):
        replace_years(to_facts(deaths_df), table_path, years, sort_by=PLACE_SORT_KEYS)
    else:
        deaths_df = deaths_df.unionByName(
            facts.classify_deaths(mart.certificates_of(~is_open)),
            allowMissingColumns=True,
        )
        write_table(to_facts(deaths_df), table_path, ["ano"], sort_by=PLACE_SORT_KEYS)


def _get_updated_deaths(
    mart: Mart, updates_df: DataFrame, predicate: Column
) -> DataFrame:
    """Return the deaths matching ``predicate`` after the updates, which can change whether a certificate matches."""
    changes_df = materialize_if_large(updates.latest_changes(updates_df))
    return facts.classify_deaths(
        updates.apply_changes(mart.certificates_of(predicate), changes_df)
    ).filter(predicate)


def _is_death_year_in(years: range) -> Column:
    """Build a predicate for a death year within ``years``. A null year evaluates to false."""
    return F.coalesce(F.col("ano").between(years.start, years.stop - 1), F.lit(False))


def _years_after(year: int) -> range:
    return range(year + 1, MAXYEAR + 1)
