"""Update yearly statistics incrementally from new deliveries, without rereading observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.operators.moments import (
    merge_moments,
    moments_from_readings,
    moments_from_value_counts,
    statistics_from_moments,
)
from skyledger.operators.selection import to_readings, with_dates, with_periods
from skyledger.operators.tally import tally
from skyledger.schema import MEASURES
from skyledger.sources.tables import Table

KEYS = ("measure", "year")


class YearlySummary:
    """Persisted moments per measure and year, with a ledger of ingested deliveries.

    An update first appends new deliveries to the ledger as a numbered batch, then merges all
    pending batches into the moments. Each step is an atomic commit, so retrying an interrupted
    update neither loses nor double-counts a delivery.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._moments = Table(spark, f"{path}/moments")
        self._ledger = Table(spark, f"{path}/ledger")

    def create(self, observations: DataFrame) -> None:
        """Build the initial summary from the observations, which are never read again."""
        if self._moments.exists():
            raise FileExistsError(f"there is already a summary at {self._path}")
        value_counts = tally(with_periods(with_dates(observations)), keys=["year"])
        self._moments.replace(moments_from_value_counts(value_counts, KEYS))

    def update(self, feed: DataFrame) -> None:
        """Add new deliveries to the summary, deduplicated by ``delivery_id`` across all updates."""
        stored_moments = self._moments.read()
        last_merged_batch = self._moments.last_batch()
        deliveries = to_readings(feed.select("delivery_id", "obs_date", *MEASURES))
        new_deliveries = deliveries.dropDuplicates(["delivery_id"])
        if self._ledger.exists():
            new_deliveries = new_deliveries.join(
                self._ledger.read(), "delivery_id", "left_anti"
            )
        batch_id = self._ledger.last_batch() + 1
        self._ledger.append(new_deliveries.withColumn("batch", lit(batch_id)), batch_id)

        pending = self._ledger.read().filter(col("batch") > last_merged_batch)
        new_moments = moments_from_readings(with_periods(pending), ["year"])
        self._moments.replace(
            merge_moments(stored_moments.unionByName(new_moments), KEYS), batch_id
        )

    def statistics(self) -> DataFrame:
        """Return the seven summary statistics per measure and year; undated rows have a null year."""
        return statistics_from_moments(self._moments.read(), KEYS).orderBy(*KEYS)
