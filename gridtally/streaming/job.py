"""Base class for streaming jobs, providing checkpointing and exactly-once table writes."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.common.scratch import temporary_folder, materialize
from gridtally.common.settings import preferring
from gridtally.common.sizing import sized_for
from gridtally.common.storage import Storage, literal_pattern
from gridtally.sources.stored import BatchId

logger = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StreamJob(ABC):
    """Applies a stream to stored tables, which are kept in ``folder`` alongside the checkpoint.

    After a failure, Spark replays the interrupted micro-batch with the same batch ID. The tables
    track committed batch IDs, so a restart neither loses nor duplicates data.

    Meter data arrives days or weeks late and is sometimes future-dated, so no job uses a
    watermark. State that grows with the readings is kept in the tables, not in Spark's state store.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        The query stops once it has caught up, unless a trigger ``interval`` like "1 hour" is given.
        """
        self._require_progress()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the query and wait for it to terminate."""
        self.start(stream, interval).awaitTermination()

    def _require_progress(self) -> None:
        """Raise if the job folder is not empty but has no checkpoint.

        Without a checkpoint, batch IDs restart at 0 and the tables would skip new rows as replays.
        """
        storage = Storage(self.spark)
        existing_path = storage.last_match(f"{literal_pattern(self.folder)}/*")
        if existing_path and not storage.exists(f"{self.folder}/progress"):
            raise ValueError(f"{self.folder} is not empty but holds no saved progress")

    def _take(self, batch_df: DataFrame, batch_number: int) -> None:
        """Materialize the micro-batch and pass it to ``update``, so it is fully evaluated once.

        Spark commits the state of a streaming aggregation only when its output is fully consumed.
        Shuffle files are cleaned up after each step so they do not accumulate across batches.
        """
        with temporary_folder(self.spark, "batch") as temp_dir:
            materialized = materialize(batch_df, temp_dir, self.spark)
            with sized_for(materialized), preferring(
                self.spark, _SHUFFLE_CLEANUP_CONF, True
            ):
                self.update(materialized, BatchId("stream", batch_number))
        logger.info("%s has taken in batch %d", type(self).__name__, batch_number)
