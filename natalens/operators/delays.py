"""Reporting delay statistics and nowcasts of certificates that have not yet reached the registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.functions.fields import parse_date, state_code, to_utc_date


def delay_quantiles(certificates: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of the days from death to receipt, per system, year and state.

    Quantiles come from a histogram with one row per delay, so no task has to sort all certificates of a large state.
    """
    keys = ["sistema", "ano", "state_code"]
    dated = certificates.withColumn("died_on", parse_date("dtobito")).dropna(
        subset="died_on"
    )
    histogram = dated.groupBy(
        "sistema",
        F.year("died_on").alias("ano"),
        state_code("codmunres").alias("state_code"),
        F.datediff(to_utc_date("received_at"), "died_on").alias("days"),
    ).agg(F.count("*").alias("n"))
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("days")),
            "total": F.sum("n").over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("certificates"),
        F.expr("min(days) FILTER (WHERE 2 * up_to >= total) AS median_days"),
        F.expr("min(days) FILTER (WHERE 10 * up_to >= 9 * total) AS p90_days"),
        F.expr("sum(if(days < 0, n, 0)) AS n_negative"),
    )


def nowcast(
    certificates: DataFrame, closed_years: range, preliminary_years: range
) -> DataFrame:
    """Estimate each preliminary month's final count from the reporting completeness of closed years at the same lag."""
    monthly_counts = certificates.groupBy(
        "sistema",
        _month_number(parse_date("dtobito")).alias("died"),
        _month_number(to_utc_date("received_at")).alias("received"),
    ).agg(F.count("*").alias("n"))

    # The windows below are small: one row per system, month of death and month of receipt.
    system_window = Window.partitionBy("sistema")
    valid_counts = monthly_counts.withColumn(
        "now", F.max("received").over(system_window)
    ).filter("received >= died")
    valid_counts = valid_counts.withColumn("ano", F.expr("int(died div 12)"))
    is_closed = F.col("ano").isin(*closed_years)

    # Order closed months by reporting lag and open months by age, so a single running sum gives the completeness.
    elapsed = F.when(is_closed, F.col("received")).otherwise(F.col("now")) - F.col(
        "died"
    )
    closed_count = F.sum(F.when(is_closed, F.col("n")).otherwise(0))
    completeness = F.try_divide(
        closed_count.over(system_window.orderBy(elapsed)),
        closed_count.over(system_window),
    )
    return (
        valid_counts.withColumn("completeness", completeness)
        .filter(F.col("ano").isin(*preliminary_years))
        .groupBy("sistema", "ano", F.expr("died % 12 + 1").alias("mes"))
        .agg(F.sum("n").alias("reported"), F.max("completeness").alias("completeness"))
        .withColumn("expected", F.try_divide("reported", "completeness"))
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1
