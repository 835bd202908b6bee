"""Tests for the query plan properties needed to scale to large datasets."""

import re
import subprocess
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat, spark_partition_id

from skyledger.jobs.clean import publish_clean_table
from skyledger.jobs.explore import describe_measure
from skyledger.jobs.load import load_observations
from skyledger.operators import requests
from skyledger.operators.station_files import accepted, split_into_lines, parse_lines
from skyledger.plans import lookup
from skyledger.plans.lookup import LookupTable
from skyledger.plans.ordering import with_running_totals, with_positions
from skyledger.plans.reuse import create_scratch_dir, get_checkpoint_dir
from skyledger.queries.inputs import observations, load_readings
from skyledger.sources.datasets import read_dataset
from skyledger.sources.tables import YearTable
from tests.builders import collect_sorted_tuples, collect_tuples
from tests.catalogue import QUERIES

# The JVM skips JIT compilation for methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_values",
        "daily_moving_mean",
        "describe_by_year_month",
        "histogram",
        "histogram_by_year",
        "interval_describe",
        "mean_by_year",
        "ols_year_holdout",
        "predict_value",
        "station_coverage",
        "working_set_summary",
    ],
)
def test_query_uses_single_scan_without_python_udfs_or_nested_loop_joins(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("listing_links", 0),
        ("mean_by_year", 1),
        ("mean_by_month_of_year", 1),
        ("interval_describe", 1),
        ("describe_all", 3),
        ("describe_by_year_month", 3),
        ("histogram", 4),
    ],
)
def test_summaries_limit_shuffles_and_avoid_windows_and_python_udfs(
    spark, small_dir, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert (
        len(re.findall(r"\bExchange", re.sub("ReusedExchange.*", "", plan))) <= shuffles
    )
    assert not re.search("Window|Python|InArrow", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("ols_fit", ["temp_mean", "dewp"]),
        ("scatter_points", ["temp_mean", "dewp"]),
        ("station_trends", ["station", "obs_date", "temp_mean"]),
    ],
)
def test_columns_are_pruned_and_parsed_once(spark, small_dir, name, columns):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert re.findall(r"(\w+):string", plan.split("ReadSchema")[1]) == columns
    assert plan.count("RLIKE") == 2


def test_interval_filter_is_pushed_down_for_string_dates(spark, small_dir):
    pushed_filters = get_executed_plan(
        QUERIES["interval_describe"](spark, small_dir)
    ).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(obs_date,1929-01-01)" in pushed_filters
    assert "LessThan(obs_date,1930-12-31" in pushed_filters


def test_interval_filter_prunes_year_partitions_and_is_pushed_down(
    spark, small_dir, tmp_path
):
    df = load_observations(observations(spark, small_dir), str(tmp_path))
    plan = get_executed_plan(describe_measure(df, "dewp", "year", "1/2/1930-3/3/1931"))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 1930[^\]]*<= 1931", plan)
    assert (
        "GreaterThanOrEqual(obs_date,1930-02-01), LessThanOrEqual(obs_date,1931-03-03)"
        in plan
    )
    assert "ReadSchema: struct<obs_date:date,dewp:double>" in plan


def test_cleaning_shuffles_once_before_aggregating(
    spark, small_dir, tmp_path, monkeypatch
):
    plans, original_replace = [], YearTable.replace

    def capture_plan_and_replace(table: YearTable, df: DataFrame) -> None:
        plans.append(get_executed_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(YearTable, "replace", capture_plan_and_replace)
    publish_clean_table(observations(spark, small_dir), str(tmp_path))
    aggregate_stage, *scan_stages = re.split(r"\bExchange", *plans)
    assert ["Aggregate" in stage for stage in scan_stages] == [False]
    assert re.findall(r"\w+Aggregate", aggregate_stage) == ["SortAggregate"]


@pytest.mark.parametrize("by_name", [False, True])
def test_file_parsing_codegen_stays_below_jit_limit(spark, small_dir, capsys, by_name):
    lines_df = split_into_lines(
        read_dataset(spark, small_dir, "station_files"), by_name
    )
    for df in (accepted(lines_df), parse_lines(lines_df)):
        df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third with key 0, a third with a null key, the rest with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(3_000, numPartitions=6).selectExpr(key_expr, "id")


@pytest.fixture
def entries(spark):
    return spark.range(0, 3_000, 2).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_table_lookup_matches_standard_join(skewed, entries, as_if_large, how):
    expected = collect_sorted_tuples(skewed.join(entries, "key", how))
    assert (
        collect_sorted_tuples(LookupTable(entries, ["key"]).join(skewed, how))
        == expected
    )


def test_lookup_spreads_hot_keys_across_partitions(skewed, entries, as_if_large):
    rows = collect_tuples(
        LookupTable(entries, ["key"]).join(skewed).select(spark_partition_id(), "label")
    )
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 500


def test_lookup_scans_input_once_and_counts_keys_on_sample(
    skewed, entries, as_if_large, monkeypatch
):
    lookup_table = LookupTable(entries, ["key"])
    materialize_spy = Mock(wraps=lookup.materialize)
    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    assert (
        get_executed_plan(lookup_table.join(skewed)).count("Range (0, 3000, step=1")
        == 1
    )
    key_count_plan = get_executed_plan(*materialize_spy.call_args.args)
    assert (
        key_count_plan.count("Sample")
        == key_count_plan.count("Range (0, 3000, step=1")
        > 0
    )


def test_yearly_mean_requests_are_deduplicated_and_limited_to_requested_years(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        requests,
        "answer_ranges",
        answer_ranges_spy := Mock(wraps=requests.answer_ranges),
    )
    requests_df = spark.range(500).selectExpr(
        "id AS interval_id",
        "'1930-1931' AS interval_text",
        "'temp_mean' AS measure_name",
    )
    assert (
        requests.compute_request_yearly_means(
            requests_df, load_readings(spark, small_dir)
        ).count()
        == 1000
    )
    assert answer_ranges_spy.call_args.args[0].count() == 2


def test_running_totals_and_positions_preserve_null_key_group(skewed, as_if_large):
    expected_df = skewed.selectExpr("id", "rank() OVER (PARTITION BY key ORDER BY id)")
    totals_df = with_running_totals(
        skewed.withColumn("n", lit(1)), ["key"], "id", ["n"]
    )
    positions_df = with_positions(skewed, ["key"], ["id"]).selectExpr(
        "id", "position + 1"
    )
    assert collect_sorted_tuples(totals_df, "id", "running_n") == collect_sorted_tuples(
        expected_df
    )
    assert collect_sorted_tuples(positions_df) == collect_sorted_tuples(expected_df)


def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(
    spark, entries, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 100_000)
    df = spark.range(20_000).selectExpr("id AS key")
    assert "SortMergeJoin" not in get_executed_plan(
        LookupTable(entries, ["key"]).join(df)
    )
    wide_df = entries.withColumn("label", repeat("label", 100))
    assert "SortMergeJoin" in get_executed_plan(LookupTable(wide_df, ["key"]).join(df))


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark, "test")


def test_checkpoints_are_removed_on_application_exit(tmp_path):
    script = f"""if True:
        from skyledger.plans.reuse import materialize
        from skyledger.session import local_session
        spark = local_session(1, {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
        print(materialize(spark.range(3)).count())"""
    repo_root = Path(__file__).parents[1]
    # Reading the output to EOF also waits for the JVM, which removes checkpoints on shutdown.
    command = [sys.executable, "-c", script]
    result = subprocess.run(command, capture_output=True, cwd=repo_root, timeout=120)
    assert result.stdout == b"3\n" and not list(tmp_path.rglob("rdd-*"))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
