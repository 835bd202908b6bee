"""Command-line interface. Run with ``python -m skyledger COMMAND`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.bins import DEFAULT_BINS
from skyledger.jobs import explore
from skyledger.jobs.clean import publish_clean_table
from skyledger.jobs.download import download_archive
from skyledger.jobs.load import load_archive, open_observations
from skyledger.jobs.merge import merge_archive, upsert_deliveries
from skyledger.jobs.reconcile import reconcile_archive
from skyledger.jobs.report import (
    read_report,
    report_overview,
    write_prediction,
    write_report,
)
from skyledger.operators.coverage import summarise_year_table
from skyledger.operators.listings import FIRST_YEAR, LAST_YEAR
from skyledger.operators.selection import PERIOD_KEYS
from skyledger.plans.literals import create_literal_df
from skyledger.schema import HEADER_NAMES, MEASURES
from skyledger.sources.datasets import SCHEMAS
from skyledger.sources.fetching import HttpFetcher
from skyledger.sources.tables import Table

# Results have at most one row per month, bin or listing, so they are safe to print in full.
_ALL_ROWS = 2**31 - 2


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark_conf = {"spark.app.name": "skyledger", "spark.ui.enabled": "false"}
    spark = SparkSession.builder.config(map=spark_conf).getOrCreate()
    try:
        result_df = args.run(spark, args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    result_df.show(_ALL_ROWS, truncate=False)


def _run_download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download remote archives into year folders; fail if a listing request goes unanswered."""
    summary_df = download_archive(
        _build_base_urls_df(spark, args),
        args.archive,
        args.first_year,
        args.last_year,
        resume=args.resume,
        plain=args.plain,
        reports=args.reports,
        fetch=HttpFetcher(args.concurrency, args.timeout),
    ).summary()
    if not summary_df.filter("unanswered > 0").isEmpty():
        summary_df.show(_ALL_ROWS, truncate=False)
        raise SystemExit("some listings went unanswered; download again with --resume")
    return summary_df


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile year folders with the remote listings, without downloading data files."""
    fetcher = HttpFetcher(args.concurrency, args.timeout)
    summary_df, discrepancies_df = reconcile_archive(
        _build_base_urls_df(spark, args),
        args.archive,
        args.first_year,
        args.last_year,
        fetcher,
    )
    if args.output:
        Table(spark, args.output).replace(discrepancies_df)
    return summary_df.orderBy("base_url", "year")


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a table with one row per station and day, excluding inconsistent readings."""
    clean_df = publish_clean_table(open_observations(spark, args.source), args.table)
    return clean_df.groupBy("year").count().orderBy("year")


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an archive's files into a typed year table, overwriting existing rows."""
    return _summarise_year_table(
        load_archive(spark, args.archive, args.table, args.by_name)
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge an archive's files into a year table, file by file."""
    return _summarise_year_table(
        merge_archive(spark, args.archive, args.table, args.by_name)
    )


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a Parquet feed of corrections into a year table, keyed by station and day."""
    feed_df = spark.read.schema(SCHEMAS["observation_feed"]).parquet(args.feed)
    return _summarise_year_table(upsert_deliveries(feed_df, args.table))


def _run_describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a measure's count, mean, range, skewness, kurtosis and standard deviation."""
    df = open_observations(spark, args.source)
    return explore.describe_measure(df, args.measure, args.by, args.interval)


def _run_means(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a measure's mean per period."""
    df = open_observations(spark, args.source)
    return explore.chart_means(df, args.measure, args.by, args.interval)


def _run_histogram(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count a measure's values in equal-width bins."""
    df = open_observations(spark, args.source)
    return explore.chart_histogram(df, args.measure, args.bins, args.interval)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict a measure from a value of another using least-squares linear regression."""
    if args.output:
        prediction_args = (args.measure, args.predictor, args.value)
        write_prediction(
            spark,
            args.source,
            *prediction_args,
            args.output,
            args.interval,
            by_name=True
        )
        return read_report(spark, args.output, "prediction")
    df = open_observations(spark, args.source)
    chart = explore.chart_prediction(
        df, args.measure, args.predictor, args.value, args.interval
    )
    return chart.line


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the results of describe, means, histogram and predict as tables."""
    df = open_observations(spark, args.source)
    write_report(
        df, args.interval, args.measure, args.predictor, args.value, args.target
    )
    return report_overview(spark, args.target).orderBy("section", "item")


def _build_base_urls_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return create_literal_df(
        spark, [(url.rstrip("/") + "/",) for url in args.urls], "base_url string"
    )


def _summarise_year_table(table_df: DataFrame) -> DataFrame:
    return summarise_year_table(table_df, "temp_mean").drop("n", "mean").orderBy("year")


def _resolve_measure(name: str) -> str:
    """Map a CSV header name such as ``TEMP`` to its column name; return other names unchanged."""
    return {header: column for column, header in HEADER_NAMES.items()}.get(name, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="Explore daily weather summaries."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    download = add_command("download", _run_download)
    reconcile = add_command("reconcile", _run_reconcile)
    for crawl_parser in (download, reconcile):
        crawl_parser.add_argument("archive", help="folder for the year folders")
        crawl_parser.add_argument(
            "urls", nargs="+", help="base URLs, each with one listing per year"
        )
        crawl_parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
        crawl_parser.add_argument("--last-year", type=int, default=LAST_YEAR)
        crawl_parser.add_argument(
            "--concurrency", type=int, default=HttpFetcher.concurrency
        )
        crawl_parser.add_argument(
            "--timeout", type=float, default=HttpFetcher.timeout, help="in seconds"
        )
    download.add_argument(
        "--resume", action="store_true", help="skip files that are complete"
    )
    download.add_argument(
        "--plain", action="store_true", help="store files as <year>/<name>"
    )
    download.add_argument(
        "--reports", type=int, default=20, help="how often to report progress"
    )
    reconcile.add_argument("--output", help="folder for a table of the files at fault")

    clean = add_command("clean", _run_clean)
    clean.add_argument("source", help="year table, folder of year folders, or Parquet")
    clean.add_argument("table", help="folder of the cleaned table")

    for load_parser in (
        add_command("load", _run_load),
        add_command("merge", _run_merge),
    ):
        load_parser.add_argument("archive", help="folder of year folders")
        load_parser.add_argument("table", help="folder of the year table")
        load_parser.add_argument(
            "--by-name", action="store_true", help="accept other headers too"
        )

    upsert = add_command("upsert", _run_upsert)
    upsert.add_argument("feed", help="Parquet file or folder of deliveries")
    upsert.add_argument("table", help="folder of the year table")

    describe = add_command("describe", _run_describe)
    means = add_command("means", _run_means)
    histogram = add_command("histogram", _run_histogram)
    predict = add_command("predict", _run_predict)
    report = add_command("report", _run_report)
    measure_kwargs = {"type": _resolve_measure, "choices": MEASURES}
    for explore_parser in (describe, means, histogram, predict, report):
        explore_parser.add_argument(
            "source", help="year table, folder of year folders, or Parquet"
        )
        explore_parser.add_argument("measure", **measure_kwargs)
        explore_parser.add_argument(
            "--interval", help="1929-1930 or, day first, 1/1/1929-3/3/1930"
        )
    for explore_parser in (predict, report):
        explore_parser.add_argument(
            "--from", dest="predictor", required=True, **measure_kwargs
        )
        explore_parser.add_argument(
            "--at", dest="value", required=True, help="the predictor's value"
        )
    describe.add_argument("--by", choices=PERIOD_KEYS, default="all")
    means.add_argument("--by", choices=PERIOD_KEYS, default="year")
    histogram.add_argument("--bins", type=int, default=DEFAULT_BINS)
    predict.add_argument(
        "--output", help="folder for the chart's points, line and prediction"
    )
    report.add_argument("target", help="folder for the report's tables")
    return parser
