"""Streaming source for trip records and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabtrace.schemas import SCHEMAS
from cabtrace.sources.scratch import scratch_scope


def read_trip_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the `raw_trips` schema."""
    reader = spark.readStream.schema(SCHEMAS["raw_trips"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


class TripStreamJob(ABC):
    """Base class for jobs that maintain tables in `folder` from a stream of trip records."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch goes to `save_batch`."""
        return records

    @abstractmethod
    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: Spark can replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. '1 minute'), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(records)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._save_and_tidy_up)
            .trigger(**trigger)
            .start()
        )

    def _save_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.save_batch(batch_df, batch_id)

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(records).awaitTermination()
        return self.result()
