"""Base class for streaming jobs with a file source, a checkpoint and persisted output."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.model import Table
from salesmart.session import clone_session

# State that grows with sales volume must stay off-heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one ``target`` folder.

    On restart, Spark replays the last uncommitted micro-batch, so ``write_batch`` must be
    idempotent.
    """

    feed: Table
    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int = 1000,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume streaming the Parquet files that arrive in ``input_dir``.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without
        one, it terminates after processing the available files. ``state_partitions`` is fixed
        permanently on the first run and defaults to the session's shuffle partition count.
        The query runs in a cloned session, so ``spark.streams`` does not list it.
        """
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        stream_df = (
            clone_session(self.spark, settings)
            .readStream.schema(self.feed.schema)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
            .parquet(input_dir)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, **options: int) -> None:
        """Process the files that arrived since the last run, blocking until complete."""
        self.start(input_dir, **options).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last written micro-batch."""
