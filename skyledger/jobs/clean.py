"""Publish a cleaned table with one row per station and day for exploratory analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, when, year

from skyledger.operators.cleaning import merge_reports, with_rule_violations
from skyledger.operators.selection import to_readings
from skyledger.plans.reuse import checkpoint_bounded_partitions
from skyledger.schema import MEASURES, STATION_DAY_KEYS
from skyledger.session import held_default
from skyledger.sources.observations import get_quarantine_table, write_rejects
from skyledger.sources.tables import YearTable


def publish_clean_table(observations: DataFrame, table: str) -> DataFrame:
    """Overwrite the year table with the merged reports (see ``cleaning``) and return its contents.

    Rows with a missing station or date, or with inconsistent values, are written to the table's
    ``clean`` quarantine, once per ``problem``.
    """
    spark = observations.sparkSession
    input_df = observations.select(
        *STATION_DAY_KEYS, *MEASURES, expr("string(obs_date) AS date_text")
    )
    missing_key_reason = when(isnull("station"), "no_station").when(
        isnull("obs_date"), "no_date"
    )
    reject_reasons = when(missing_key_reason.isNull(), col("faults")).otherwise(
        array(missing_key_reason)
    )
    year_table = YearTable(spark, table)
    validated_df = checkpoint_bounded_partitions(
        with_rule_violations(to_readings(input_df))
    )
    rejects_df = validated_df.withColumn("problem", explode(reject_reasons)).drop(
        "faults"
    )
    write_rejects(rejects_df, get_quarantine_table(spark, table, "clean"))
    # Merge tasks are only roughly balanced. Two per file keep each within one file's row count.
    num_tasks = max(
        2 * len(validated_df.inputFiles()), spark.sparkContext.defaultParallelism
    )
    daily_df = merge_reports(
        validated_df.filter(missing_key_reason.isNull()), tasks=num_tasks
    )
    columns = [
        *STATION_DAY_KEYS,
        year("obs_date").alias("year"),
        "n_rows",
        "n_faulty",
        *MEASURES,
    ]
    # The reports are already sorted, so sort aggregation buffers only one day's values at a time.
    with held_default(spark, "spark.sql.execution.replaceHashWithSortAgg", "true"):
        year_table.replace(daily_df.select(columns))
    return year_table.read()
