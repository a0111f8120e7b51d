"""Process the registry's monthly change feed of certificate inserts, updates and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens.functions.fields import parse_year
from natalens.operators.joins import materialize_if_large, lookup_join
from natalens.sources.registry import CONTENT_FIELDS, union_by_name

CERTIFICATE_KEY = ("sistema", "numerodo")
_PRECEDENCE_COLUMNS = ("changed_at", "update_id")
_DELETE_ACTION = "E"


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each certificate, regardless of the release it arrived in.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore the certificate.
    """
    change = F.struct("update_id", "acao", "changed_at", "released_on", *CONTENT_FIELDS)
    latest = updates.groupBy(*CERTIFICATE_KEY).agg(
        F.max_by(change, F.struct(*_PRECEDENCE_COLUMNS)).alias("change")
    )
    return latest.select(*CERTIFICATE_KEY, "change.*")


def apply_changes(certificates: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one upsert or delete per changed certificate, replacing or removing all of its existing rows."""
    stored = certificates.select(*CERTIFICATE_KEY, *CONTENT_FIELDS)
    unchanged = lookup_join(
        stored, changes.select(*CERTIFICATE_KEY), CERTIFICATE_KEY, "left_anti"
    )
    upserts = changes.filter(F.col("acao") != _DELETE_ACTION).select(
        *CERTIFICATE_KEY, "update_id", *CONTENT_FIELDS
    )
    return union_by_name([upserts, unchanged])


def counts_by_release(certificates: DataFrame, updates: DataFrame) -> DataFrame:
    """Count certificates per system and year as of each release, with the net change from the baseline.

    Instead of merging each release, this reduces it to count deltas and takes their cumulative sum.
    """
    baseline = certificates.select(*CERTIFICATE_KEY, parse_year("dtobito").alias("ano"))
    versions = materialize_if_large(_versions_by_release(updates))
    first_changes = versions.filter(F.isnull("previous")).select(
        *CERTIFICATE_KEY, "released_on"
    )
    superseded = lookup_join(baseline, first_changes, CERTIFICATE_KEY, "inner")
    delta_expr = "stack(2, current.ano, current.rows, previous.ano, -previous.rows) AS (ano, step)"
    deltas = union_by_name(
        [
            baseline.selectExpr("sistema", "ano", "1 AS original"),
            superseded.selectExpr("sistema", "ano", "released_on", "-1 AS step"),
            versions.selectExpr("sistema", "released_on", delta_expr),
        ]
    )
    per_release = deltas.fillna(0, ["original", "step"]).groupBy(
        "sistema", "ano", "released_on"
    )
    release_totals = per_release.agg(
        F.sum("original").alias("original"), F.sum("step").alias("step")
    )

    # Both collected arrays hold only one entry per release date.
    release_dates = updates.agg(F.collect_set("released_on")).scalar()
    histories = release_totals.groupBy("sistema", "ano").agg(
        F.sum("original").alias("original"),
        F.collect_list(F.struct("released_on", "step")).alias("steps"),
    )
    net_change = F.expr(
        "aggregate(steps, 0L, (net, s) -> net + if(s.released_on <= released_on, s.step, 0))"
    )
    return (
        histories.withColumn("days", release_dates)
        .withColumn("released_on", F.explode("days"))
        .withColumn("net_change", net_change)
        .selectExpr(
            "released_on",
            "sistema",
            "ano",
            "original + net_change AS certificates",
            "net_change",
        )
        .filter("certificates > 0")
    )


def compare_counts(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two count tables on their keys and ``obitos``, flagging each row with ``in_old`` and ``in_new``.

    Equivalent to a null-safe full outer join on all columns, implemented as a single aggregation.
    A key whose count changed produces two rows.
    """
    combined = union_by_name(
        [old.selectExpr(*keys, "obitos AS old"), new.selectExpr(*keys, "obitos AS new")]
    )
    aligned = combined.groupBy(*keys).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    rows = aligned.withColumn(
        "obitos", F.explode(F.array("old", F.nullif("new", "old")))
    ).dropna(subset="obitos")
    return rows.selectExpr(
        *keys, "obitos", "obitos <=> old AS in_old", "obitos <=> new AS in_new"
    )


def compute_withheld_revisions(
    stored: DataFrame, recounted: DataFrame, closed_year: int
) -> DataFrame:
    """Return stored deaths per year, state, type and main cause, with recounted minus stored for closed years."""
    keys = ["ano", "uf", "tipo_do_obito", "grupo_principais"]
    year = F.col("ano")
    status = (
        F.when(year > closed_year, "preliminary")
        .when(year == closed_year, "newly closed")
        .otherwise("closed")
    )
    combined = union_by_name(
        [
            stored.select(*keys, "obitos"),
            recounted.selectExpr(*keys, "obitos AS recounted"),
        ]
    )
    groups = combined.fillna(0, ["obitos", "recounted"]).groupBy(
        *keys, status.alias("status")
    )
    withheld = F.when(year > closed_year, 0).otherwise(
        F.col("recounted") - F.col("obitos")
    )
    return groups.agg(
        F.sum("obitos").alias("obitos"), F.sum(withheld).alias("withheld")
    )


def _versions_by_release(updates: DataFrame) -> DataFrame:
    """Return each certificate's ``current`` and ``previous`` effective version for every release that includes it."""
    row_count = (F.col("acao") != _DELETE_ACTION).cast("int").alias("rows")
    version = F.struct(
        *_PRECEDENCE_COLUMNS, parse_year("dtobito").alias("ano"), row_count
    )
    per_release = updates.groupBy(*CERTIFICATE_KEY, "released_on").agg(
        F.max(version).alias("version")
    )
    window = Window.partitionBy(*CERTIFICATE_KEY).orderBy("released_on")
    current = per_release.select(
        *CERTIFICATE_KEY, "released_on", F.max("version").over(window).alias("current")
    )
    return current.withColumn("previous", F.lag("current").over(window))
