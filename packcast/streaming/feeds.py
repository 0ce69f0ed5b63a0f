"""Parquet file stream sources and a runner that writes their micro-batches to a keyed table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from packcast.runtime import session_settings, compute_task_count
from packcast.sources import files
from packcast.sources.keyed_table import KeyedTable
from packcast.sources.tables import fingerprint

BACKLOG_BATCHES = 3
BYTES_PER_STATE_PARTITION = 128 * 2**20

# Late data is always accepted, so there is no watermark and state is unbounded. Keep it on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source over a directory of Parquet files that share a schema.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped.
    Without one, it processes the available files and exits; the next run resumes from there.

    Spark fixes the number of state partitions on the first run. The default is based on the
    backlog size at that time, so set ``state_partitions`` for a source that starts small.
    """

    spark: SparkSession
    folder: str
    schema: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def of_table(
        cls, spark: SparkSession, path: str, schema: str, staging_dir: str
    ) -> ParquetStreamSource:
        """Create a source that streams an existing table in a few micro-batches.

        A directory is streamed in place. Spark cannot stream a single file, so its rows are first
        staged, unchanged and in order, as several files under ``staging_dir``. If the file has
        changed since it was staged, its new rows cannot be identified and ``ValueError`` is raised.
        """
        if not files.is_folder(spark, path):
            path = _stage_rows(spark.read.schema(schema).parquet(path), staging_dir)
        n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
        return cls(spark, path, schema, max(math.ceil(n_files / BACKLOG_BATCHES), 1))

    def rows(self) -> DataFrame:
        """Return the source as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def run(
        self,
        updates_df: DataFrame,
        table: KeyedTable,
        write_batch: Callable[[DataFrame, str], None],
        also_writes: Sequence[KeyedTable] = (),
    ) -> None:
        """Call ``write_batch(batch_df, load_id)`` for each micro-batch of ``updates_df``.

        ``updates_df`` must be a stream derived from this source. A batch replayed after a failure
        keeps its load ID, so the table can detect it. The checkpoint is stored inside the table's
        directory to keep the two in sync.

        While running, the query must be the only writer of ``table`` and of ``also_writes``, the
        tables that ``write_batch`` writes before it. Their files are listed once at startup rather
        than per batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = f"batch{batch_id}"
            if table.has(load_id):
                # Already committed, but the batch must still run for the streaming state to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, load_id)

        n_partitions = self.state_partitions or compute_task_count(
            self.spark,
            files.size_in_bytes(self.spark, self.folder),
            BYTES_PER_STATE_PARTITION,
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            updates_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            **_ROCKSDB_STATE_CONFIG,
            "spark.sql.shuffle.partitions": str(n_partitions),
        }
        with ExitStack() as stack:
            for target_table in (table, *also_writes):
                stack.enter_context(target_table.held())
            with session_settings(self.spark, settings):
                query = writer.start()
            stack.callback(query.stop)
            query.awaitTermination()


def _stage_rows(df: DataFrame, staging_dir: str) -> str:
    spark = df.sparkSession
    content_hash = fingerprint(df)
    for name in files.list_child_names(spark, staging_dir):
        if files.is_write_complete(spark, f"{staging_dir}/{name}"):
            if not name.startswith(content_hash):
                raise ValueError(
                    "The streamed file has changed. Deliver new rows as new files in a folder,"
                    " or start again with another output folder."
                )
            return f"{staging_dir}/{name}"
    staged_path = f"{staging_dir}/{content_hash}-{uuid.uuid4().hex}"
    rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
    df.write.options(
        maxRecordsPerFile=rows_per_file, **files.SUCCESS_MARKER_OPTIONS
    ).parquet(staged_path)
    return staged_path
