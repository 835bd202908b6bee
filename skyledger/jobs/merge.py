"""Merge reissued files and delivered corrections into the year-partitioned table.

A merge rewrites only the affected year partitions and publishes them in a single commit. It is
atomic and idempotent: a failure leaves no partial update, and merging the same input is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct, when

from skyledger.functions.parsing import parse_iso_date
from skyledger.operators.deliveries import get_latest_deliveries
from skyledger.operators.selection import to_readings
from skyledger.operators.station_files import (
    accepted,
    get_accepted_files,
    split_into_lines,
    rejected,
    parse_lines,
)
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import cached
from skyledger.schema import STATION_DAY_KEYS
from skyledger.sources.archive import read_files
from skyledger.sources.observations import (
    to_storage_schema,
    repartition_by_year,
    get_quarantine_table,
    write_rejects,
)
from skyledger.sources.tables import YearTable


def merge_archive(
    spark: SparkSession, source: str, table_path: str, by_name: bool = False
) -> DataFrame:
    """Merge all archive files under ``source`` into the table; see ``merge_files``."""
    return merge_files(read_files(spark, source), table_path, by_name)


def merge_files(files: DataFrame, table_path: str, by_name: bool = False) -> DataFrame:
    """Replace all rows for each file's ``url`` with its complete, dated lines; return the table.

    If a file's new content is rejected, its existing rows are retained. Rejected files and invalid
    lines are written to the table's ``merge`` quarantine.
    """
    spark = files.sparkSession
    snapshot = YearTable(spark, table_path).pinned()
    existing_rows = snapshot.read()
    with cached(parse_lines(split_into_lines(files, by_name))) as lines:
        write_rejects(rejected(lines), get_quarantine_table(spark, table_path, "merge"))
        reissued_urls = LookupTable(
            get_accepted_files(lines).select("url").distinct(), ["url"]
        )
        new_rows = to_storage_schema(accepted(lines))
        # A file may contain dates from other years, so include the partitions of its existing rows.
        affected_years = _collect_distinct_years(
            new_rows.unionByName(reissued_urls.join(existing_rows, "left_semi"))
        )
        unchanged_rows = reissued_urls.unmatched(
            existing_rows.filter(col("year").isin(affected_years))
        )
        snapshot.replace_years(
            repartition_by_year(new_rows).unionByName(unchanged_rows), affected_years
        )
    return YearTable(spark, table_path).read()


def upsert_deliveries(feed: DataFrame, table_path: str) -> DataFrame:
    """Upsert the latest delivery for each station-day and return the updated table.

    Previously merged deliveries are included when selecting the latest, so feeds can be merged in
    any order. Feed rows without a station or date are written to the table's ``upsert`` quarantine.
    """
    spark = feed.sparkSession
    snapshot = YearTable(spark, table_path).pinned()
    existing_rows = snapshot.read()
    reject_reason = when(col("station").isNull(), "no_station").when(
        parse_iso_date("obs_date").isNull(), "no_date"
    )
    # Keep the raw values of rejected rows for the quarantine, so the feed is read only once.
    raw_record = when(col("problem").isNotNull(), struct("*")).alias("unplaced")
    common_columns = [name for name in feed.columns if name in existing_rows.columns]
    flagged_rows = feed.withColumn("problem", reject_reason).select(
        *common_columns, raw_record
    )

    with cached(to_readings(flagged_rows)) as readings:
        invalid_rows = readings.filter("unplaced IS NOT NULL").select("unplaced.*")
        write_rejects(invalid_rows, get_quarantine_table(spark, table_path, "upsert"))
        updates = to_storage_schema(readings.filter("unplaced IS NULL"))
        update_keys = LookupTable(
            updates.select(*STATION_DAY_KEYS).distinct(), STATION_DAY_KEYS
        )
        partition_rows = existing_rows.filter(
            col("year").isin(_collect_distinct_years(updates))
        )
        candidate_rows = update_keys.candidates(partition_rows)
        existing_deliveries = update_keys.join(
            candidate_rows.filter("delivery_id IS NOT NULL"), "left_semi"
        )
        latest_deliveries = get_latest_deliveries(
            updates.unionByName(existing_deliveries)
        )
        unchanged_rows = update_keys.unmatched(partition_rows, candidate_rows)
        snapshot.replace_years(
            to_storage_schema(
                unchanged_rows.unionByName(repartition_by_year(latest_deliveries))
            )
        )
    return YearTable(spark, table_path).read()


def _collect_distinct_years(df: DataFrame) -> list[int]:
    return df.agg(collect_set("year")).first()[0]
