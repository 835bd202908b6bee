"""Tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes existing data before the write completes, which loses data if the
job fails in between. Instead, every write goes to new folders (``year=1930/write=<id>``), and a
numbered commit file in ``_commits`` then lists the folders that make up the table. Nothing is ever
deleted; ``unused_folders`` lists the folders that a retention job can remove.

A table supports one writer at a time. A write that conflicts with a concurrent commit raises
``FileExistsError`` because its commit number is already taken, and can safely be retried.
"""

import bisect
import copy
import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skyledger.session import held_default
from skyledger.sources.storage import Folder

MERGED_WRITES = 16
MAX_OPEN_YEAR_WRITERS = 32


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    last_batch: int = -1


class Table:
    """A table of Parquet files under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/_commits")
        self._pin: _Commit | None = None

    @property
    def path(self) -> str:
        return self._root.path

    def exists(self) -> bool:
        return self._has_commit(1)

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._latest().last_batch

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for non-Spark readers."""
        return self._absolute(self._latest().folders)

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted folders, safe to delete while no job uses the table."""
        all_folders = self._root.matching("write=*") + self._root.matching(
            "year=*/write=*"
        )
        return self._absolute(sorted(set(all_folders) - set(self._latest().folders)))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._read(commit.folders, schema)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            self._commit(_Commit(), schema, [], [])

    def replace(self, df: DataFrame, batch_id: int = -1) -> None:
        """Overwrite the table with ``df``."""
        base = self._latest()
        self._commit(base, df.schema, [], self._write(df), batch_id)

    def append(
        self,
        df: DataFrame,
        batch_id: int = -1,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``. Writers that pass a ``batch_id`` can skip batches up to ``last_batch``.

        When a level reaches ``MERGED_WRITES`` writes, they are compacted into one write at the next
        level. Their rows pass through ``compact``, which may drop superseded ones. A billion
        appends therefore leave at most about a hundred writes to read, with each row rewritten
        fewer than eight times.
        """
        base = self._latest()
        retained, added, level = base.folders, self._write(df), 0
        while (
            _count_writes(to_compact := _filter_by_level(retained + added, level))
            >= MERGED_WRITES
        ):
            level += 1
            retained = [folder for folder in retained if folder not in to_compact]
            added = self._write(compact(self._read(to_compact, df.schema)), level)
        self._commit(base, df.schema, retained, added, batch_id)

    def pinned(self) -> Self:
        """Return a copy pinned to the current commit, for a single read-modify-write cycle."""
        snapshot = copy.copy(self)
        snapshot._pin = self._latest()
        return snapshot

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self._absolute(folders)).select(*schema.names)

    def _write(self, df: DataFrame, level: int = 0) -> list[str]:
        folder = f"write={_new_write_id(level)}"
        df.write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _commit(
        self,
        base: _Commit,
        schema: StructType,
        retained: list[str],
        added: list[str],
        batch_id: int = -1,
    ) -> None:
        if (
            retained
            and StructType.fromJson(base.schema).simpleString() != schema.simpleString()
        ):
            raise ValueError(f"the rows' columns differ from those of {self.path}")
        last_batch_id = max(batch_id, base.last_batch)
        commit = _Commit(
            base.number + 1, retained + added, schema.jsonValue(), last_batch_id
        )
        self._commits.create_text(f"{commit.number}.json", json.dumps(asdict(commit)))

    def _latest(self) -> _Commit:
        if self._pin is not None:
            return self._pin
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        number = bisect.bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_commit(n)
        )
        if number == 0:
            return _Commit()
        return _Commit(**json.loads(self._commits.read_text(f"{number}.json")))

    def _has_commit(self, number: int) -> bool:
        return self._commits.has(f"{number}.json")

    def _absolute(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]


class YearTable(Table):
    """A table partitioned by ``year``; filters on that column use partition pruning."""

    def replace_years(self, df: DataFrame, years: Iterable[int] = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``years``."""
        base, added = self._latest(), self._write(df)
        replaced = {f"year={year}" for year in years} | set(
            map(posixpath.dirname, added)
        )
        retained = [
            folder
            for folder in base.folders
            if posixpath.dirname(folder) not in replaced
        ]
        self._commit(base, df.schema, retained, added)

    def _write(self, df: DataFrame, level: int = 0) -> list[str]:
        write_id = _new_write_id(level)
        tagged_df = df.withColumn("write", lit(write_id))
        with concurrent_year_writers(df.sparkSession):
            tagged_df.write.parquet(self.path, "append", partitionBy=["year", "write"])
        return self._root.matching(f"year=*/write={write_id}")


def concurrent_year_writers(
    spark: SparkSession, years: int = MAX_OPEN_YEAR_WRITERS
) -> AbstractContextManager:
    """Return a context in which write tasks keep one file open per year instead of sorting.

    A task that exceeds ``years`` open files falls back to sorting its remaining rows. A limit
    already set on the session takes precedence. The limit is shared across threads, because a write
    planned without a sort fails if the setting is removed.
    """
    return held_default(spark, "spark.sql.maxConcurrentOutputFileWriters", years)


def _new_write_id(level: int) -> str:
    # The "w" prefix stops Spark's partition type inference from parsing the ID as a number.
    return f"w{level}-{uuid.uuid4().hex}"


def _count_writes(folders: list[str]) -> int:
    return len(set(map(posixpath.basename, folders)))


def _filter_by_level(folders: list[str], level: int) -> list[str]:
    return [folder for folder in folders if f"write=w{level}-" in folder]
