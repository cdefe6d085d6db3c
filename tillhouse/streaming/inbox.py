"""Streaming file source for extracts that arrive in a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import FORMAT_OPTIONS
from tillhouse.storage.folder import Folder
from tillhouse.tasks import limit_split_size


@dataclass(frozen=True)
class Inbox:
    """Stream files from ``path`` and its subdirectories. Files must be placed there atomically.

    ``max_files`` caps the files per micro-batch, so a large backlog is split across batches. If
    ``poll_every`` is set (e.g. "10 minutes"), the query keeps polling instead of stopping when done.
    """

    path: str
    file_format: str = "parquet"
    max_files: int = 10_000
    poll_every: str | None = None

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.max_files,
            # By default Spark ignores files that are a week older than the newest it has seen.
            maxFileAge="36500d",
            **FORMAT_OPTIONS[self.file_format],
        )
        return reader.load(self.path, self.file_format, schema)

    def drain(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_dir: Folder,
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from ``checkpoint_dir``.

        An interrupted micro-batch is replayed on restart, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A micro-batch is split into tasks before ``process_batch`` can inspect its size.
        with limit_split_size(stream_df.sparkSession):
            writer.option(
                "checkpointLocation", checkpoint_dir.path
            ).start().awaitTermination()
