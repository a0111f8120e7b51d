"""Streaming jobs that incrementally update death and certificate counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalens.domain import INFANT_SYSTEM
from natalens.functions.fields import state_code, to_utc_date, parse_year
from natalens.functions.ratios import rounded_percent
from natalens.operators import facts
from natalens.plans.mart import Mart
from natalens.sources.registry import DEATH_TABLES, as_certificates, union_by_name
from natalens.sources.scratch import resolve_output_folder
from natalens.streaming.sinks import FILES_PER_BATCH, STATE_PARTITIONS, merge_stream

_SHARE_KEYS = ("tipo_do_obito", "ano", "grupo_principais")


def stream_mortality_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    places_dir: str | None = None,
) -> DataFrame:
    """Merge incoming fetal and infant certificates into the ``live_facts`` fact table."""
    mart = Mart(spark, data_dir, places_dir=places_dir)
    municipalities = mart.municipalities
    icd = mart.icd
    certificates = union_by_name(
        as_certificates(mart.stream(table, files_per_batch), system)
        for system, table in DEATH_TABLES.items()
    )
    return merge_stream(
        facts.classify_deaths(certificates).select(*facts.DEATH_KEYS, "obitos"),
        f"{resolve_output_folder(spark, output_dir)}/live_facts",
        summarise=lambda deaths: facts.build_facts(deaths, municipalities, icd),
        combine=lambda rows: facts.sum_deaths(rows, *facts.FACT_KEYS),
    )


def stream_cause_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = STATE_PARTITIONS,
) -> DataFrame:
    """Update ``live_shares`` with each main cause's national share of infant deaths by death type and year."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_shares"
    stream = Mart(spark, data_dir).stream("infant_deaths", files_per_batch)
    deaths = facts.classify_deaths(as_certificates(stream, INFANT_SYSTEM)).dropna(
        subset=["tipo_do_obito", "racacor"]
    )
    return merge_stream(
        facts.sum_deaths(deaths, *_SHARE_KEYS),
        folder,
        summarise=lambda counts: _get_latest_shares(facts.with_cause_labels(counts)),
        combine=_get_latest_shares,
        output_mode="complete",
        state_partitions=state_partitions,
    )


def stream_intake_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = STATE_PARTITIONS,
) -> DataFrame:
    """Count infant certificates received per state in four-week sliding windows that start each Friday.

    Results are stored in ``intake_windows``. A drop indicates that a state has stopped reporting;
    ``earlier_years`` indicates that it is clearing a backlog.
    """
    stream = Mart(spark, data_dir).stream("infant_deaths", files_per_batch)
    is_late = parse_year("dtobito") < F.year(to_utc_date("received_at"))
    receipts = stream.select(
        "received_at",
        state_code("codmunres").alias("state_code"),
        is_late.alias("is_late"),
    )
    # Windows are aligned to the Unix epoch, a Thursday, so a one-day offset starts them on Friday.
    sliding_window = F.window("received_at", "28 days", "7 days", startTime="1 day")
    counts = receipts.groupBy(sliding_window, "state_code").agg(
        F.count("*").alias("certificates"), F.count_if("is_late").alias("earlier_years")
    )
    return merge_stream(
        counts,
        f"{resolve_output_folder(spark, output_dir)}/intake_windows",
        summarise=lambda updates: updates.selectExpr(
            "window.start AS window_start", "*"
        ).drop("window"),
        combine=_get_latest_window_counts,
        output_mode="update",
        state_partitions=state_partitions,
    )


def _get_latest_shares(counts: DataFrame) -> DataFrame:
    """Return each key's latest (maximum) running count and its percentage of the total for its death type and year."""
    share = rounded_percent(
        "obitos", F.sum("obitos").over(Window.partitionBy("tipo_do_obito", "ano"))
    )
    return (
        counts.groupBy(*_SHARE_KEYS)
        .agg(F.max("obitos").alias("obitos"))
        .withColumn("br_porc_obitos", share)
    )


def _get_latest_window_counts(rows: DataFrame) -> DataFrame:
    """Return the latest counts per window and state. Running counts never decrease, so the maximum is the latest."""
    return rows.groupBy("window_start", "state_code").agg(
        F.max("certificates").alias("certificates"),
        F.max("earlier_years").alias("earlier_years"),
    )
