"""Log of all download attempts for an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from skyledger.plans.lookup import LookupTable
from skyledger.plans.ordering import with_running_totals
from skyledger.sources.fetching import ATTEMPT_SCHEMA
from skyledger.sources.storage import Folder

LOG_SCHEMA = f"run string, url string, {ATTEMPT_SCHEMA}, n_listed bigint"


class DownloadLog:
    """Append-only Parquet log, so ``path`` can be read as a streaming source."""

    def __init__(self, spark: SparkSession, archive: str) -> None:
        self._spark = spark
        log_dir = Folder(spark, f"{archive}/_download/tries")
        log_dir.create()
        self.path = log_dir.path

    def append(self, responses_df: DataFrame, run_id: str, n_listed: int) -> None:
        """Append one row per attempt in the ``log`` column of a fetcher's responses."""
        n_listed_col = lit(n_listed).cast("long").alias("n_listed")
        attempts_df = responses_df.select(
            lit(run_id).alias("run"), "url", inline("log"), n_listed_col
        )
        attempts_df.write.parquet(self.path, "append")

    def read(self) -> DataFrame:
        return self._spark.read.schema(LOG_SCHEMA).parquet(self.path)


def with_progress(attempts_df: DataFrame) -> DataFrame:
    """Add ``n_fetched``, the running count of successful attempts as of ``answered_at``."""
    by_timestamp = attempts_df.filter("answered_at IS NOT NULL").groupBy("answered_at")
    success_counts_df = by_timestamp.agg(expr("count_if(http_status = 200) AS n"))
    running_totals_df = with_running_totals(success_counts_df, [], "answered_at", ["n"])
    progress_df = running_totals_df.select(
        "answered_at", col("running_n").alias("n_fetched")
    )
    return LookupTable(progress_df, ["answered_at"]).join(attempts_df)
