"""Parquet tables with idempotent micro-batch writes: each batch writes its own partitions."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from cabtrace.operators.relational import first_per_group, union_all
from cabtrace.sources.files import glob_paths
from cabtrace.sources.scratch import COMPACT_PARQUET_OPTIONS
from cabtrace.sources.tables import create_small_df

# A partition is complete once it has a _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class AppendTable:
    """An append-only table. A replayed batch overwrites only its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and read them back."""
        batch_dir = f"{self.folder}/batch_id={batch_id}"
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(batch_dir, mode="overwrite")
        return self.spark.read.schema(self.schema).parquet(batch_dir)

    def read(self) -> DataFrame:
        return self._scan(self._finished_batches()).drop("batch_id")

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writes made outside a streaming query."""
        return max(self._finished_batches(), default=-1) + 1

    def _finished_batches(self) -> list[int]:
        markers = glob_paths(self.spark, f"{self.folder}/batch_id=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch_id=")) for marker in markers
        )

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        if not batch_ids:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *[f"{self.folder}/batch_id={batch_id}" for batch_id in batch_ids]
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Every `SNAPSHOT_EVERY`-th batch writes a full snapshot, so readers merge a bounded number of
    partitions. Partitions older than the latest snapshot are no longer read.
    """

    SNAPSHOT_EVERY = 20

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        prior_ids = [
            prior_id for prior_id in self._finished_batches() if prior_id < batch_id
        ]
        if prior_ids and batch_id % self.SNAPSHOT_EVERY == 0:
            updates_df = df.withColumn("batch_id", lit(batch_id))
            df = self._latest(updates_df.unionByName(self._since_snapshot(prior_ids)))
        return super().write(df, batch_id)

    def read(self) -> DataFrame:
        return self._latest(self._since_snapshot(self._finished_batches()))

    def _since_snapshot(self, batch_ids: Sequence[int]) -> DataFrame:
        snapshot_id = max(
            (n for n in batch_ids if n % self.SNAPSHOT_EVERY == 0), default=0
        )
        return self._scan([n for n in batch_ids if n >= snapshot_id])

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(versions_df, self.key, ["-batch_id"]).drop("batch_id")


class _Run(NamedTuple):
    """A directory holding one day's rows from batches [first, end), at compaction `level`."""

    day: int
    level: int
    first: int
    end: int
    folder: str

    @classmethod
    def at(cls, folder: str) -> "_Run":
        day, run_id = (part.partition("=")[2] for part in folder.split("/")[-2:])
        level_and_range = (
            (0, run_id, int(run_id) + 1) if run_id.isdigit() else run_id.split("-")
        )
        return cls(int(day), *map(int, level_and_range), folder)

    @property
    def written_by(self) -> int:
        return self.end if self.level else self.first


class DailyHistory:
    """The full stream history, partitioned by `day` so that a batch reads only the days it needs.

    A batch's cost depends on the data volume of those days, not the age of the stream. Each batch
    adds one directory (a run) to each of its days. Once a day has `MERGE_AT` runs at one level, its
    next batch compacts them into a single run at the next level. Read and write amplification
    therefore grow only logarithmically with the number of batches for that day.

    A compacted run's name encodes the batch range it covers. Compaction never modifies or deletes
    its inputs, so an interruption loses no data: the replayed batch rewrites the output.
    """

    MERGE_AT = 16

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = f"{schema}, day bigint, batch_id bigint"
        self._merged = f"{folder}-merged"

    def write(
        self, df: DataFrame, batch_id: int, days: DataFrame | None = None
    ) -> None:
        """Append a batch. A replayed batch covers the same days and overwrites its own partitions.

        `days` is an optional DataFrame that has the same days as `df` but is cheaper to scan.
        """
        _overwrite_partitions(
            df.withColumn("batch_id", lit(batch_id)), self.folder, "batch_id"
        )
        if batch_id >= self.MERGE_AT:
            runs = self._runs(df if days is None else days)
            self._merge([run for run in runs if run.written_by < batch_id], batch_id)

    def read(self, days: DataFrame) -> DataFrame:
        """Read all rows for each `day` in `days`.

        The distinct days are collected to the driver; their count is bounded by the date range.
        """
        return self._scan(list(chain(*_get_active_runs(self._runs(days)).values())))

    def superseded(self, committed: int) -> list[str]:
        """List the directories that are obsolete once the stream commits batch ID `committed`."""
        runs = [run for run in self._runs() if run.written_by <= committed]
        return sorted(
            run.folder for run in set(runs).difference(*_get_active_runs(runs).values())
        )

    def _merge(self, runs: Iterable[_Run], batch_id: int) -> None:
        runs_to_compact, output_run_ids = [], []
        for day, active_runs in _get_active_runs(runs).items():
            level_counts, level = Counter(run.level for run in active_runs), 0
            while level_counts[level] >= self.MERGE_AT:
                level += 1
                level_counts[level] += 1
            if lower_level_runs := [run for run in active_runs if run.level < level]:
                runs_to_compact += lower_level_runs
                output_run_ids.append(
                    (day, f"{level}-{lower_level_runs[0].first}-{batch_id}")
                )
        if runs_to_compact:
            run_ids_df = broadcast(
                create_small_df(self.spark, output_run_ids, "day bigint, run string")
            )
            _overwrite_partitions(
                self._scan(runs_to_compact).join(run_ids_df, "day"), self._merged, "run"
            )

    def _runs(self, days: DataFrame | None = None) -> list[_Run]:
        day_values = (
            ["*"] if days is None else chain(*days.select("day").distinct().collect())
        )
        pattern = f"day={{{','.join(map(str, day_values))}}}/*=*"
        roots = (self.folder, self._merged)
        run_dirs = (glob_paths(self.spark, f"{root}/{pattern}") for root in roots)
        return list(map(_Run.at, chain(*run_dirs)))

    def _scan(self, runs: Sequence[_Run]) -> DataFrame:
        empty_df = create_small_df(self.spark, [], self.schema)
        dfs = []
        for root, is_compacted in ((self.folder, False), (self._merged, True)):
            if run_dirs := [
                run.folder for run in runs if bool(run.level) == is_compacted
            ]:
                df = self.spark.read.load(
                    run_dirs, "parquet", self.schema, basePath=root
                )
                dfs.append(df.select(empty_df.columns))
        return union_all(dfs or [empty_df])


def _get_active_runs(runs: Iterable[_Run]) -> dict[int, list[_Run]]:
    """Return each day's runs that have not been compacted into a larger run, oldest first."""
    runs_by_day = defaultdict(list)
    for run in sorted(runs, key=lambda run: (run.first, -run.end)):
        active_runs = runs_by_day[run.day]
        if not active_runs or active_runs[-1].end <= run.first:
            active_runs.append(run)
    return runs_by_day


def _overwrite_partitions(df: DataFrame, root: str, subpartition_col: str) -> None:
    writer = df.hint("rebalance", "day").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
        root, mode="overwrite", partitionBy=["day", subpartition_col]
    )
