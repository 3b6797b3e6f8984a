"""Read and write Parquet tables under a common root directory."""

import dataclasses
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from clickledger.errors import LayoutError
from clickledger.operators.calendar import date_literal, date_partition_filter
from clickledger.operators.joins import without_keys
from clickledger.scratch import new_scratch_path, materialize
from clickledger.session import overriding, run_concurrently
from clickledger.sources import storage
from clickledger.sources.runs import Runs
from clickledger.sources.tables import Table

# By default Spark starts one listing task per partition; one per core is several times faster.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables stored at ``<root>/<name>.parquet``, each a file or a directory.

    Assumes a single writer job. Writes return their row count, observed during the write.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def working_copy(self, label: str, *tables: Table) -> "Warehouse":
        """Copy the given tables to a new scratch warehouse, for testing a job in isolation."""
        scratch_warehouse = Warehouse.scratch(self.spark, label)
        scratch_warehouse.take_over(self, *tables)
        return scratch_warehouse

    def take_over(self, source: "Warehouse", *tables: Table) -> list[int]:
        """Overwrite the given tables with those in ``source``, regardless of the source layout."""
        return run_concurrently(
            self.spark, *[partial(self.replace, t, source.read(t)) for t in tables]
        )

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return storage.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema and partition column. Raise if it is missing."""
        return self._read(table, [self.path(table)])

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_row = F.lit(None).cast(table.schema.simpleString()).alias("row")
        return table.with_day(
            self.spark.range(1).select(null_row).select("row.*").limit(0)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read(table) if self.has(table) else self.empty(table)

    def days(self, table: Table) -> set[date]:
        """Return the dates of the table's partition directories."""
        names = storage.list_dir(self.spark, self.path(table))
        prefix = f"{table.day}="
        return {
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        }

    def read_days(self, table: Table, dates: Sequence[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any other partition."""
        root = self.path(table)
        partition_dates = self.days(table)
        if not partition_dates:
            return self.read_or_empty(table).filter(
                date_partition_filter(table.day, dates)
            )
        paths = [
            f"{root}/{table.day}={day}" for day in partition_dates.intersection(dates)
        ]
        return self._read(table, paths, basePath=root) if paths else self.empty(table)

    def runs(self, table: Table) -> Runs:
        """Return the run metadata of a table with IDs, scanning only if it is missing or stale."""
        cached_runs = Runs.parse(
            storage.read_small_file(self.spark, self._runs_path(table))
        )
        if cached_runs and storage.is_newest(self.spark, self._runs_path(table)):
            return cached_runs
        if not self.has(table):
            return Runs()
        df = self.read(table).withColumn(table.ids.number_column, table.ids.number())
        return Runs.parse(df.agg(Runs.measure(table)).first()[0])

    def read_runs(self, table: Table, start: date, end: date) -> DataFrame:
        """Read rows loaded from ``start`` to ``end`` inclusive, scanning only their partitions."""
        df = self.read_days(table, self.runs(table).days_of(start, end))
        return df.filter(
            F.col("loaded_on").between(date_literal(start), date_literal(end))
        )

    def settle(self, table: Table) -> None:
        """Mark all of the table's partitions as fully processed in its run metadata."""
        updated_runs = dataclasses.replace(self.runs(table), unsettled=frozenset())
        storage.write_note(self.spark, self._runs_path(table), updated_runs.text())

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the whole table with ``df``, leaving it unchanged on failure.

        The data is written to a staging directory and then swapped in. The previous version is
        kept under ``_replaced``, to be expired by a storage retention policy.
        """
        if not self.has(table):
            return self._write(table, df, "error")
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging = Warehouse(self.spark, f"{self.root}/_incoming/{write_id}")
        backup = Warehouse(self.spark, f"{self.root}/_replaced/{write_id}")
        row_count = staging._write(table, df, "error")
        storage.make_dirs(self.spark, backup.root)
        storage.move(self.spark, self.path(table), backup.path(table))
        try:
            storage.move(self.spark, staging.path(table), self.path(table))
        except BaseException:
            storage.move(self.spark, backup.path(table), self.path(table))
            raise
        return row_count

    def replace_days(self, table: Table, df: DataFrame) -> int:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        self._require_own_layout(table)
        return self._write(table, df, "overwrite", partitionOverwriteMode="dynamic")

    def empty_day(self, table: Table, day: date) -> None:
        """Truncate one date partition, which :meth:`replace_days` cannot do."""
        self._require_own_layout(table)
        empty_df = self.read(table).drop(table.day).limit(0)
        empty_df.write.parquet(
            f"{self.path(table)}/{table.day}={day}", mode="overwrite"
        )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows without modifying existing data files."""
        self._require_own_layout(table)
        if table.day is None and self.has(table):
            # Spark would write an empty file on every empty append to an unpartitioned table.
            df = materialize(df)
            if df.isEmpty():
                return 0
        return self._write(table, df, "append")

    def read_near(self, table: Table, df: DataFrame, column: str) -> DataFrame:
        """Read candidate duplicates of ``df``: rows in the same partitions and ``column`` range.

        If ``column`` increases over time, as IDs do, Parquet data skipping also prunes most files.
        """
        dates_expr = F.collect_set(table.day) if table.day else F.lit(None)
        low, high, dates = (
            table.with_day(df).agg(F.min(column), F.max(column), dates_expr).first()
        )
        existing_df = (
            self.read_days(table, dates) if table.day else self.read_or_empty(table)
        )
        return existing_df.filter(F.col(column).between(low, high))

    def unseen(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` against existing rows in the same partitions. Keys must not be null."""
        if not self.has(table):
            return df
        return without_keys(df, self.read_near(table, df, keys[0]), keys)

    def append_unseen(self, table: Table, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only rows whose keys are not already stored, making the write idempotent."""
        return self.append(table, self.unseen(table, df, keys))

    def _require_own_layout(self, table: Table) -> None:
        """Reject single-file tables (not appendable) and files outside partitions (Spark ignores them)."""
        names = storage.list_dir(self.spark, self.path(table))
        root_files = [
            name for name in names if not name.startswith((f"{table.day}=", "_", "."))
        ]
        if names == [f"{table.name}.parquet"] or (table.day and root_files):
            raise LayoutError(
                f"cannot add to {self.path(table)}; import it into a new warehouse"
            )

    def _read(self, table: Table, paths: Sequence[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(table.schema).options(**options)
        num_cores = self.spark.sparkContext.defaultParallelism
        with overriding(self.spark, {_LISTING_PARALLELISM_KEY: str(num_cores)}):
            return table.with_day(reader.parquet(*paths))

    def _runs_path(self, table: Table) -> str:
        return f"{self.path(table)}/_runs.json"

    def _write(self, table: Table, df: DataFrame, mode: str, **options: str) -> int:
        observation = Observation()
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = (
            _build_clustered_writer(table, df, observation)
            .mode(mode)
            .options(compression=codec, **options)
        )
        previous_runs = self.runs(table) if table.ids else None
        if previous_runs and self.has(table):
            # Invalidate the run metadata so that the next job rescans after a partial write.
            storage.write_note(self.spark, self._runs_path(table), "")
        writer.parquet(self.path(table))
        if previous_runs:
            runs = previous_runs | Runs.parse(observation.get["runs"])
            storage.write_note(self.spark, self._runs_path(table), runs.text())
        return observation.get["rows"]


def _build_clustered_writer(
    table: Table, df: DataFrame, observation: Observation
) -> DataFrameWriter:
    """Build a writer that rebalances by date, or else by clustering columns, and sorts by both.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Spark
    splits by compressed size, so writes that may contain duplicates get an incompressible padding
    column for the shuffle; otherwise a heavily duplicated partition's size would be underestimated.
    """
    partition_cols = [table.day] if table.day else []
    sort_cols = [*partition_cols, *table.cluster_by]
    df = table.conform(df)
    metrics = [
        F.count("*").alias("rows"),
        *([Runs.measure(table)] if table.ids else []),
    ]
    if not sort_cols:
        return df.observe(observation, *metrics).write
    padding = (
        F.lit(0)
        if table.distinct_writes
        else F.xxhash64(F.monotonically_increasing_id())
    )
    rebalanced_df = (
        df.withColumn("noise", padding)
        .hint("rebalance", *(partition_cols or sort_cols))
        .observe(observation, *metrics, F.max("noise").alias("noise"))
        .drop("noise")
    )
    return rebalanced_df.sortWithinPartitions(*sort_cols).write.partitionBy(
        partition_cols
    )


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from the warehouse at ``root``."""
    warehouse = Warehouse(spark, root)
    return [warehouse.read(table) for table in tables]
