"""Versioned snapshots of a set of tables, for results that must be published atomically."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources import storage
from clickledger.sources.tables import Table
from clickledger.sources.warehouse import Warehouse

_VERSION_DIR_PATTERN = re.compile(r"v([0-9]+)")
_PUBLISHED_MARKER = "_PUBLISHED"
_LATEST_MARKER = "_NEWEST"


@dataclass(frozen=True)
class VersionedDirectory:
    """Version directories (``<root>/v1``, ``v2``, ...) visible to readers only once published.

    A failed write therefore leaves the previous version current. Old versions are retained; expire
    them with a storage retention policy.
    """

    spark: SparkSession
    root: str

    def at(self, version: int) -> Warehouse:
        """Return the warehouse for the given version."""
        return Warehouse(self.spark, f"{self.root}/v{version}")

    def latest(self) -> int | None:
        """Return the current published version, or None. Usually avoids a directory listing."""
        marker_text = storage.read_small_file(
            self.spark, f"{self.root}/{_LATEST_MARKER}"
        )
        if marker_text.endswith("\n") and storage.exists(
            self.spark, self._marker(int(marker_text))
        ):
            return int(marker_text)
        for version in sorted(self._started(), reverse=True):
            if storage.exists(self.spark, self._marker(version)):
                return version
        return None

    def current(self) -> Warehouse:
        """Return the warehouse for the current published version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing is published at {self.root}")
        return self.at(version)

    def next_number(self) -> int:
        """Return the next version number after all existing versions, published or not."""
        return max(self._started(), default=0) + 1

    def publish(self, version: int) -> None:
        """Publish a fully written version, making it current."""
        storage.write_note(self.spark, f"{self.root}/{_LATEST_MARKER}", f"{version}\n")
        storage.touch(self.spark, self._marker(version))

    def read(self, table: Table) -> DataFrame:
        """Read a table from the current version; the result is empty if nothing is published."""
        version = self.latest()
        return (
            self.at(0).empty(table) if version is None else self.at(version).read(table)
        )

    def apply(
        self, batch_id: int, table: Table, update: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply ``update`` to the table and publish it as version ``batch_id``, idempotently.

        Batches must arrive in ascending order. Returns False if this one was already applied.
        """
        if storage.exists(self.spark, self._marker(batch_id)):
            return False
        if batch_id < (self.latest() or 0):
            raise ValueError(
                f"batch {batch_id} is older than the version in force at {self.root}"
            )
        self.at(batch_id).replace(table, update(self.read(table)))
        self.publish(batch_id)
        return True

    def _started(self) -> list[int]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, storage.list_dir(self.spark, self.root)
        )
        return [int(match[1]) for match in matches if match]

    def _marker(self, version: int) -> str:
        return f"{self.at(version).root}/{_PUBLISHED_MARKER}"
