"""Per-table run metadata that lets incremental runs avoid scanning the table's history."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.sources.tables import Table

_EPOCH = date(1970, 1, 1)


def _epoch_days_to_dates(epoch_days: Iterable[int]) -> list[date]:
    return [_EPOCH + timedelta(epoch_day) for epoch_day in sorted(set(epoch_days))]


@dataclass(frozen=True)
class Runs:
    """A run summary whose size depends on the number of dates, not rows. Dates are epoch days.

    ``highest`` is the numeric ID high-water mark. ``touched`` holds the (run date, partition date)
    pairs written. ``unsettled`` holds the partition dates with rows pending downstream processing.
    """

    highest: int = 0
    touched: frozenset[tuple[int, int]] = frozenset()
    unsettled: frozenset[int] = frozenset()

    @staticmethod
    def measure(table: Table) -> Column:
        """Build an aggregate expression that summarizes rows of the table as JSON for ``parse``."""
        aggregates = [F.zeroifnull(F.max(table.ids.number_column)).alias("highest")]
        if table.day:
            partition_day = F.unix_date(table.day)
            aggregates += [
                F.collect_set(F.array(F.unix_date("loaded_on"), partition_day)).alias(
                    "touched"
                ),
                F.collect_set(F.when(F.expr(table.unsettled), partition_day)).alias(
                    "unsettled"
                ),
            ]
        return F.to_json(F.struct(*aggregates)).alias("runs")

    @classmethod
    def parse(cls, text: str) -> "Runs | None":
        """Parse a JSON summary, returning None if the text is empty or truncated."""
        try:
            fields = json.loads(text)
        except ValueError:
            return None
        run_partitions = fields.get("touched", ())
        pending_days = fields.get("unsettled", ())
        return cls(
            fields["highest"],
            frozenset(map(tuple, run_partitions)),
            frozenset(pending_days),
        )

    def text(self) -> str:
        """Serialize the summary to JSON."""
        return json.dumps(vars(self), default=sorted)

    def __or__(self, other: "Runs") -> "Runs":
        max_id = max(self.highest, other.highest)
        return Runs(
            max_id, self.touched | other.touched, self.unsettled | other.unsettled
        )

    def dates(self) -> list[date]:
        """Return the distinct run dates in ascending order."""
        return _epoch_days_to_dates(run_day for run_day, _ in self.touched)

    def days_of(self, start_date: date, end_date: date) -> list[date]:
        """Return the partition dates written by runs in the inclusive date range."""
        run_days = range((start_date - _EPOCH).days, (end_date - _EPOCH).days + 1)
        return _epoch_days_to_dates(
            day for run_day, day in self.touched if run_day in run_days
        )

    def unsettled_days(self) -> list[date]:
        """Return the partition dates with rows pending downstream processing."""
        return _epoch_days_to_dates(self.unsettled)
