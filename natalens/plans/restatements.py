"""Jobs that update the place attributes of stored facts without re-aggregating the certificates."""

from pyspark.sql import DataFrame, SparkSession

from natalens.operators import restatement
from natalens.operators.facts import build_facts
from natalens.plans.fact_store import FactStore, store_facts
from natalens.plans.mart import Mart
from natalens.sources.scratch import materialize, resolve_output_folder


def restate_fact_places(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    facts_dir: str | None = None,
    backslash_quotes: bool = False,
) -> DataFrame:
    """Publish ``restated_facts``, taking each municipality code's place attributes from the latest saved response.

    Deaths stored under multiple spellings are deduplicated, and missing places are backfilled; rows for the affected
    codes are flagged ``restated``. Codes without complete place attributes in any response are left unchanged.

    ``facts_dir`` holds the facts, partitioned by year or as one gzipped CSV file per system, and ``data_dir`` then
    needs only ``place_responses``. Without ``facts_dir``, the facts are built first. Set ``backslash_quotes`` for files
    that escape quotes with a backslash instead of doubling them. The output can be passed as ``facts_dir`` to any job,
    including this one.
    """
    mart = Mart(spark, data_dir)
    if facts_dir:
        facts_df = FactStore(spark, facts_dir, backslash_quotes).all_years
    else:
        facts_df = materialize(
            build_facts(mart.deaths(), mart.municipalities, mart.icd)
        )
    return publish_restated(
        facts_df,
        mart.table("place_responses"),
        f"{resolve_output_folder(spark, output_dir)}/restated_facts",
    )


def publish_restated(
    facts_df: DataFrame, responses_df: DataFrame, folder: str
) -> DataFrame:
    """Restate and publish the facts, partitioned by year. The previous version stays fully readable until then."""
    return store_facts(
        restatement.restate(facts_df, restatement.get_latest_places(responses_df)),
        folder,
        publish=True,
    )
