"""Helpers for creating Spark sessions and managing their configuration."""

import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_HOLDERS_LOCK = threading.Lock()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned for single-node data; ``settings`` override defaults."""
    n_cores = os.cpu_count() if cores == "*" else cores
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(n_cores),
        "spark.sql.session.timeZone": "UTC",
        # Weather text compresses well, so even a few megabytes of Parquet justify several tasks.
        "spark.sql.files.openCostInBytes": "512k",
        # Exploration runs many short queries, so planning and codegen are much of the latency.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    builder = SparkSession.builder.master(f"local[{n_cores}]").appName("skyledger")
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def with_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the config of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # Configs that cannot be set at runtime are already shared through the SparkContext.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session config for actions inside the block, restoring it on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def held_default(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a session config key if it is unset.

    The setting is reference-counted and removed when the last overlapping block exits.
    """
    ref_count_key = f"spark.skyledger.holders.{key}"
    with _HOLDERS_LOCK:
        ref_count = int(spark.conf.get(ref_count_key, "0"))
        if is_unset := spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
        if holds_ref := is_unset or ref_count > 0:
            spark.conf.set(ref_count_key, ref_count + 1)
    try:
        yield
    finally:
        if holds_ref:
            with _HOLDERS_LOCK:
                if remaining_refs := int(spark.conf.get(ref_count_key)) - 1:
                    spark.conf.set(ref_count_key, remaining_refs)
                else:
                    spark.conf.unset(key)
                    spark.conf.unset(ref_count_key)
