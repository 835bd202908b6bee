"""Streaming statistics over a feed of daily summary deliveries.

Each ``start_`` function takes the feed as a streaming DataFrame and returns the running query; see
``streaming.outputs`` for ``target`` and ``trigger_interval``. Late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    regr_count,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.bins import DEFAULT_BINS, Bins, bin_range
from skyledger.operators.deliveries import get_latest_deliveries
from skyledger.operators.regression import fit_line
from skyledger.operators.selection import (
    select_complete_pairs,
    select_complete_rows,
    to_readings,
    with_periods,
)
from skyledger.operators.summary import describe_groups
from skyledger.schema import STATION_DAY_KEYS, require_measures
from skyledger.sources.tables import Table
from skyledger.streaming.inputs import deduplicate_deliveries
from skyledger.streaming.outputs import (
    create_checkpointed_writer,
    read_latest_rows,
    get_or_create_settings,
    start_changelog_sink,
    start_snapshot_sink,
    read_settings,
)

_SCORES_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, x double, y double, predicted double"


def start_monthly_statistics(
    feed: DataFrame, measure: str, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a measure's summary statistics per year and month over deduplicated deliveries."""
    require_measures(measure)
    deliveries = deduplicate_deliveries(
        to_readings(feed.select("delivery_id", "obs_date", measure))
    )
    statistics = describe_groups(with_periods(deliveries), measure, ["year", "month"])
    return start_snapshot_sink(statistics, target, trigger_interval)


def read_monthly_statistics(spark: SparkSession, target: str) -> DataFrame:
    return Table(spark, target).read().orderBy("year", "month")


def start_station_regressions(
    feed: DataFrame, x: str, y: str, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a least-squares fit of ``y`` on ``x`` per station over deduplicated deliveries."""
    require_measures(x, y)
    pairs = select_complete_pairs(to_readings(feed), x, y, ["delivery_id", "station"])
    deliveries = deduplicate_deliveries(pairs.filter("station IS NOT NULL"))
    return start_changelog_sink(
        fit_line(deliveries, "x", "y", ["station"]),
        ["station"],
        target,
        trigger_interval,
    )


def read_station_lines(spark: SparkSession, target: str) -> DataFrame:
    return read_latest_rows(spark, target, ["station"])


def start_latest_deliveries(
    feed: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest delivery per station and date; corrections supersede earlier rows."""
    return start_changelog_sink(
        get_latest_deliveries(to_readings(feed)),
        STATION_DAY_KEYS,
        target,
        trigger_interval,
    )


def read_latest_deliveries(spark: SparkSession, target: str) -> DataFrame:
    return read_latest_rows(spark, target, STATION_DAY_KEYS)


def read_corrected_means(spark: SparkSession, target: str, measure: str) -> DataFrame:
    """Aggregate the latest deliveries by year: station-day count, measure count and mean."""
    return (
        with_periods(read_latest_deliveries(spark, target))
        .groupBy("year")
        .agg(
            count("*").alias("n_station_days"),
            count(measure).alias("n"),
            avg(measure).alias("mean"),
        )
    )


def start_histogram(
    feed: DataFrame,
    archive: DataFrame,
    measure: str,
    target: str,
    bins: int = DEFAULT_BINS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a histogram of the deliveries, with bin edges derived from the ``archive`` readings.

    Values below the archive's range go in bin -1, and values above it go in bin ``bins``.
    """
    require_measures(measure)
    settings = get_or_create_settings(
        archive.sparkSession,
        target,
        lambda: archive.agg(bin_range(measure)).first()[0].asDict() | {"bins": bins},
    )
    lo, hi = (lit(settings[bound]).cast("double") for bound in ("lo", "hi"))
    bin_spec = Bins(lo, hi, settings["bins"])
    value = col(measure)
    bin_index = (
        when(value < lo, -1)
        .when(value > hi, bin_spec.count)
        .otherwise(bin_spec.index_of(value))
    )
    deliveries = deduplicate_deliveries(
        select_complete_rows(to_readings(feed), "delivery_id", measure)
    )
    counts = deliveries.groupBy(bin_index.alias("bin")).agg(count("*").alias("n"))
    return start_snapshot_sink(counts, target, trigger_interval)


def read_histogram(spark: SparkSession, target: str) -> DataFrame:
    """Return every ``bin`` with its count ``n``, or no rows if the archive had no values."""
    settings = read_settings(spark, target)
    bins = spark.range(-1, settings["bins"] + 1, numPartitions=1).selectExpr(
        "int(id) AS bin"
    )
    counts = bins.join(broadcast(Table(spark, target).read()), "bin", "left").fillna(
        0, "n"
    )
    return counts.filter(lit(settings["lo"] is not None))


def start_scoring(
    feed: DataFrame,
    archive: DataFrame,
    x: str,
    y: str,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write deduplicated deliveries with ``y`` predicted by a linear fit on ``archive``."""
    require_measures(x, y)
    model = get_or_create_settings(
        archive.sparkSession, target, lambda: fit_line(archive, x, y).first().asDict()
    )
    intercept, slope = (
        lit(model[name]).cast("double") for name in ("intercept", "slope")
    )
    deliveries = to_readings(feed).selectExpr(
        "delivery_id", "received_at", f"{x} x", f"{y} y"
    )
    scored = deduplicate_deliveries(deliveries).withColumn(
        "predicted", intercept + slope * col("x")
    )
    return create_checkpointed_writer(scored, target, trigger_interval).start(
        f"{target}/scores", "parquet"
    )


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_SCORES_SCHEMA).parquet(f"{target}/scores")


def read_daily_errors(spark: SparkSession, target: str) -> DataFrame:
    """Return the delivery count, complete (x, y) pair count, bias and RMSE per delivery date."""
    return (
        read_scores(spark, target)
        .selectExpr(
            "date(received_at) AS received_on", "x", "y", "y - predicted AS error"
        )
        .groupBy("received_on")
        .agg(
            count("*").alias("n_deliveries"),
            regr_count("y", "x").alias("n_scored"),
            avg("error").alias("bias"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
