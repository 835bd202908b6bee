"""Sinks that write the results of streaming aggregations to tables.

A stream's checkpoint is stored inside its ``target`` folder, so both are moved or deleted together.
Starting the same job on the same target resumes it. With a ``trigger_interval`` such as
``"1 minute"``, a job keeps running; without one, it processes all available data and stops.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.storage import Folder
from skyledger.sources.tables import Table

_SETTINGS_FILE = "_settings.json"


def create_checkpointed_writer(
    stream: DataFrame, target: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer for ``stream`` with its checkpoint location and trigger configured."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{target}/_checkpoint")
    return writer.trigger(**trigger)


def start_snapshot_sink(
    aggregate: DataFrame, target: str, trigger_interval: str | None
) -> StreamingQuery:
    """Overwrite the table with the complete result after each batch. Use for bounded results."""
    Table(aggregate.sparkSession, target).create_if_absent(aggregate.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        Table(batch_df.sparkSession, target).replace(batch_df.repartition(1), batch_id)

    return (
        create_checkpointed_writer(aggregate, target, trigger_interval)
        .outputMode("complete")
        .foreachBatch(write_batch)
        .start()
    )


def start_changelog_sink(
    aggregate: DataFrame, keys: Sequence[str], target: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the rows updated by each batch. Use for results that grow with the data.

    The cost of a batch is proportional to the rows it updates, and superseded rows are dropped
    during compaction. Read the table with ``read_latest_rows``.
    """
    Table(aggregate.sparkSession, target).create_if_absent(
        _with_batch_id(aggregate, 0).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart appends duplicate rows, which are deduplicated on read.
        table = Table(batch_df.sparkSession, target)
        table.append(
            _with_batch_id(batch_df, batch_id), batch_id, lambda df: _latest(df, keys)
        )

    return (
        create_checkpointed_writer(aggregate, target, trigger_interval)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )


def read_latest_rows(
    spark: SparkSession, target: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key in a table written by ``start_changelog_sink``."""
    return _latest(Table(spark, target).read(), keys).drop("batch")


def compact_changelog(spark: SparkSession, target: str, keys: Sequence[str]) -> None:
    """Rewrite a changelog table without its superseded rows. Its stream must not be running."""
    table = Table(spark, target)
    table.replace(_latest(table.read(), keys))


def get_or_create_settings(
    spark: SparkSession, target: str, compute: Callable[[], Mapping]
) -> dict:
    """Return a stream's settings, computing and saving them on the first run.

    Restarts reuse the saved settings, because state built with one set of bins or regression
    coefficients must not be resumed with another.
    """
    folder = Folder(spark, target)
    if not folder.has(_SETTINGS_FILE):
        folder.create_text(_SETTINGS_FILE, json.dumps(compute()))
    return read_settings(spark, target)


def read_settings(spark: SparkSession, target: str) -> dict:
    """Read the settings saved by ``get_or_create_settings`` for the stream at ``target``."""
    return json.loads(Folder(spark, target).read_text(_SETTINGS_FILE))


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("bigint"))


def _latest(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_row = max_by(struct(*changelog.drop(*keys).columns), "batch")
    latest_df = (
        changelog.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")
    )
    return latest_df.select(*changelog.columns)
