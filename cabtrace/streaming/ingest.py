"""Streaming ingestion of trips into a table partitioned by start date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabtrace.functions import polyline
from cabtrace.functions.columns import digest
from cabtrace.functions.times import utc_date
from cabtrace.jobs.normalize import rejection_reason
from cabtrace.operators.relational import first_per_group
from cabtrace.schemas import RECORD_FIELDS
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.files import ensure_directory, glob_paths
from cabtrace.sources.tables import append_parquet, side_by_side
from cabtrace.streaming.base import TripStreamJob


class IngestTrips(TripStreamJob):
    """Appends each distinct record once: to `trips` with its parsed track, or to `quarantine`.

    Each record is stored with a digest of its fields, and each batch is deduplicated against the
    digests in its start date partitions. This drops redelivered records, however late, and makes
    batch replays idempotent without unbounded streaming state.
    """

    def transform(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {
                "start_date": utc_date("start_epoch"),
                "digest": digest(RECORD_FIELDS),
                "refusal": rejection_reason(records),
            }
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = first_per_group(batch_df, ["digest"], ["record_no"]).persist()
        try:
            valid_df = deduped_df.filter("refusal IS NULL")
            rejected_df = deduped_df.filter("refusal IS NOT NULL")
            dates = {
                str(row[0])
                for row in valid_df.select("start_date").distinct().collect()
            }
            writes = [
                partial(self._store, valid_df, dates),
                partial(self._quarantine, rejected_df),
            ]
            side_by_side(self.spark, writes)
        finally:
            deduped_df.unpersist()

    def _store(self, records: DataFrame, dates: set[str]) -> None:
        table_dir = f"{self.folder}/trips"
        partition_dirs = glob_paths(self.spark, f"{table_dir}/start_date=*")
        if matching_dirs := [
            path for path in partition_dirs if path.rpartition("=")[2] in dates
        ]:
            existing_df = self.spark.read.schema("digest binary").parquet(
                *matching_dirs
            )
            records = records.join(existing_df, "digest", "left_anti")
        # Range partitioning writes few files per date but still splits a skewed date across tasks.
        trips_df = (
            records.repartitionByRange(
                get_shuffle_partitions(self.spark), "start_date", "record_no"
            )
            .withColumns({"n_fixes": polyline.fix_count(), "track": polyline.parse()})
            .drop("polyline", "refusal")
        )
        append_parquet(trips_df, table_dir, partition_by="start_date")

    def _quarantine(self, records: DataFrame) -> None:
        new_df = records.join(
            self._read("quarantine", "digest binary"), "digest", "left_anti"
        )
        append_parquet(new_df.hint("rebalance"), f"{self.folder}/quarantine")

    def _read(self, table_name: str, schema: str) -> DataFrame:
        table_dir = f"{self.folder}/{table_name}"
        ensure_directory(self.spark, table_dir)
        return self.spark.read.schema(f"{schema}, start_date date").parquet(table_dir)

    def result(self) -> DataFrame:
        """Count stored trips, their fixes, and quarantined records per start date."""
        trips_df = self._read("trips", "n_fixes bigint")
        rejected_df = self._read("quarantine", "refusal string")
        return (
            trips_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("start_date")
            .agg(
                expr("count(n_fixes) AS stored_trips"),
                expr("coalesce(sum(n_fixes), 0) AS stored_fixes"),
                expr("count(refusal) AS quarantined"),
            )
        )
