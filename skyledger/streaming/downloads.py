"""Streaming jobs that track download progress and ingest files arriving in the year folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, substring, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.station_files import (
    accepted,
    split_into_lines,
    rejected,
    parse_lines,
)
from skyledger.plans.literals import create_literal_df
from skyledger.plans.reuse import cached
from skyledger.sources.archive import CONTENT_SCHEMA, decode_files
from skyledger.sources.fetching import HTTP_OK
from skyledger.sources.observations import (
    to_storage_schema,
    repartition_by_year,
    get_quarantine_table,
)
from skyledger.sources.tables import YearTable
from skyledger.streaming.inputs import DEFAULT_FILES_PER_BATCH, ArchiveStream
from skyledger.streaming.outputs import (
    create_checkpointed_writer,
    read_latest_rows,
    start_changelog_sink,
)


def start_download_metrics(
    attempts: DataFrame,
    target: str,
    window: str = "10 minutes",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of successes, failures, timeouts and bytes per ``answered_at`` window.

    ``attempts`` is a stream such as the one returned by ``read_download_log_stream``. Responses can
    arrive hours late, so there is no watermark and windows never close.
    """
    status = col("http_status")
    counts = attempts.groupBy(F.window("answered_at", window)).agg(
        count_if(status == HTTP_OK).alias("n_ok"),
        count_if(status != HTTP_OK).alias("n_failed"),
        count_if(status.isNull()).alias("n_timeout"),
        F.sum(when(status == HTTP_OK, col("n_bytes")).otherwise(0)).alias("n_bytes"),
    )
    # Use a cast because date_format would convert this timestamp_ntz via the session time zone.
    window_start = substring(
        col("window.start").cast("string"), 1, len("yyyy-MM-dd HH:mm")
    )
    progress = counts.select(
        window_start.alias("window_start"), *counts.drop("window").columns
    )
    return start_changelog_sink(progress, ["window_start"], target, trigger_interval)


def read_progress(spark: SparkSession, target: str) -> DataFrame:
    return read_latest_rows(spark, target, ["window_start"]).orderBy("window_start")


def start_file_ingest(
    spark: SparkSession,
    root: str,
    table_path: str,
    trigger_interval: str | None = None,
    by_name: bool = False,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append complete, dated lines from new files under ``root`` to the year table exactly once.

    Rejected input, including empty files, goes to the ``stream`` quarantine table. Both tables
    record their last committed batch ID, so a replayed batch is written only where it is missing.
    """
    year_table = YearTable(spark, table_path)
    quarantine = get_quarantine_table(spark, table_path, "stream")
    source = ArchiveStream(spark, root, f"{table_path}/_arrivals", files_per_batch)
    if (
        max(year_table.last_batch(), quarantine.last_batch())
        > source.ledger.last_batch()
    ):
        raise ValueError(
            f"{table_path} holds streamed files that its ledger lacks; use a new table"
        )

    def parse_files(contents: DataFrame) -> DataFrame:
        return parse_lines(split_into_lines(decode_files(contents, root), by_name))

    empty_df = parse_files(create_literal_df(spark, [], CONTENT_SCHEMA))
    year_table.create_if_absent(to_storage_schema(accepted(empty_df)).schema)
    quarantine.create_if_absent(rejected(empty_df).schema)

    def process_pending_batches(*_) -> None:
        for contents, batch_id in source.batches_after(year_table.last_batch()):
            with cached(parse_files(contents)) as lines:
                if batch_id > quarantine.last_batch():
                    quarantine.append(rejected(lines), batch_id)
                year_table.append(
                    repartition_by_year(to_storage_schema(accepted(lines))), batch_id
                )

    return (
        create_checkpointed_writer(source.triggers(), table_path, trigger_interval)
        .foreachBatch(process_pending_batches)
        .start()
    )
