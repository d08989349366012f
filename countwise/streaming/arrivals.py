"""Shared streaming utilities: a file source and exactly-once micro-batch processing.

Spark replays an interrupted micro-batch with the same files and batch ID. Every job tags its
versioned table writes with that ID, so a replay neither loses nor duplicates data. The checkpoint
is stored in the job's output directory, because batch IDs and tables must stay in sync.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countwise.sources import files
from countwise.sources.lines import LINE_SCHEMA

TIMED_LINE_SCHEMA = (
    f"{LINE_SCHEMA}, recorded_at timestamp_ntz, arrived_at timestamp_ntz"
)


@dataclass(frozen=True)
class LineStreamSource:
    """A streaming source that reads lines from a directory, glob or single file.

    Parquet files have ``line_id``, ``line`` and, for the jobs that need them, ``recorded_at`` and
    ``arrived_at``. Jobs that need only ``line`` also accept the ``text`` format.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of lines, reading the oldest files first."""
        schema = "line string" if self.file_format == "text" else TIMED_LINE_SCHEMA
        reader = spark.readStream.format(self.file_format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not files.is_file(spark, self.path):
            return reader.load(self.path)
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent_dir, sep, filename = self.path.rpartition("/")
        return reader.load(f"{parent_dir}{sep}{{{filename}}}")


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, tag)`` for each micro-batch of new or updated rows.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the currently available files and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch {batch_id}")
        )
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
