"""Shared streaming utilities: file sources, micro-batch execution and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clickledger.operators.joins import without_keys
from clickledger.operators.ordering import first_per_key
from clickledger.scratch import materialize
from clickledger.session import run_concurrently
from clickledger.sources import storage
from clickledger.sources.tables import Table
from clickledger.sources.versions import VersionedDirectory
from clickledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamConfig:
    """A stream's landing zone, target for tables and checkpoints, and trigger settings.

    If ``every`` is set to an interval such as ``"5 minutes"``, the stream runs until stopped.
    Otherwise it processes the available files and exits. Restarts resume from the checkpoint.
    """

    landing: Warehouse
    target: Warehouse
    every: str | None = None
    files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that runs the stream."""
        return self.target.spark

    def reader(self) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.options(**options)

    def read(self, table: Table) -> DataFrame:
        """Stream a table's Parquet files from the landing zone using its declared schema."""
        df = self.reader().schema(table.schema).parquet(self.landing.path(table))
        return table.with_day(df.select(*table.schema.names))

    def start(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self._progress(name)}/checkpoint")

    def is_retry(self, name: str, batch_id: int) -> bool:
        """Record that a batch has started and return whether this may be a retry."""
        marker_path = f"{self._progress(name)}/begun"
        last_started = (
            storage.read_small_file(self.spark, marker_path)
            if storage.exists(self.spark, marker_path)
            else None
        )
        storage.write_note(self.spark, marker_path, f"{batch_id}\n")
        return last_started not in (None, f"{batch_id - 1}\n")

    def versions(self, table: Table) -> VersionedDirectory:
        """Return the versioned directory of a result table, with a new version per batch."""
        return VersionedDirectory(self.spark, f"{self.target.root}/{table.name}")

    def _progress(self, name: str) -> str:
        return f"{self.target.root}/_streams/{name}"


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate table that merges each input row exactly once, however late duplicates arrive.

    ``key`` is the deduplication key. ``run`` is the run date column, which a row shares with its
    duplicates. ``merge`` takes the stored aggregates and new rows and returns updated aggregates.
    """

    table: Table
    key: str
    run: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    def add(self, stream: StreamConfig, batch_df: DataFrame, batch_id: int) -> None:
        """Merge rows not seen in earlier batches and record their keys for deduplication."""
        key_type = batch_df.schema[self.key].dataType.simpleString()
        schema_ddl = f"{self.key} {key_type}, {self.run} date, batch bigint"
        seen_table = Table(f"{self.table.name}_seen", schema_ddl, day=self.run)
        # Ignore keys recorded by a failed attempt at this batch, or a retry would drop its rows.
        seen_keys = stream.target.read_near(seen_table, batch_df, self.key).filter(
            F.col("batch") < batch_id
        )
        new_df = materialize(
            without_keys(first_per_key(batch_df, [self.key]), seen_keys, [self.key])
        )
        versions = stream.versions(self.table)
        run_concurrently(
            stream.spark,
            lambda: stream.target.append(
                seen_table, new_df.withColumn("batch", F.lit(batch_id))
            ),
            lambda: versions.apply(
                batch_id, self.table, lambda stored: self.merge(stored, new_df)
            ),
        )

    def read(self, stream: StreamConfig) -> DataFrame:
        """Read the aggregates as of the last completed batch."""
        return stream.versions(self.table).read(self.table)
