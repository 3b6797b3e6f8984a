"""String IDs made of a prefix and a zero-padded number."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdFormat:
    """The prefix and padding width of an ID column."""

    column: str
    prefix: str
    width: int

    @property
    def number_column(self) -> str:
        """Name of the column that holds the ID's numeric part, such as ``session_no``."""
        return self.column.removesuffix("_id") + "_no"

    def spell(self, number: Column) -> Column:
        """Format a number as an ID. Numbers longer than ``width`` are never truncated."""
        digits = number.cast("string")
        padding = F.repeat(F.lit("0"), self.width - F.length(digits))
        return F.concat(F.lit(self.prefix), padding, digits)

    def number(self) -> Column:
        """Parse the numeric part of the ID column; null if the ID does not match the format."""
        id_col = F.col(self.column)
        digits = F.substr(id_col, F.lit(len(self.prefix) + 1))
        return F.when(
            id_col.rlike(rf"\A{self.prefix}[0-9]+\z"), digits.try_cast("long")
        )


CAMPAIGN_IDS = IdFormat("campaign_id", "CMP", 4)
SESSION_IDS = IdFormat("session_id", "S", 7)
ORDER_IDS = IdFormat("order_id", "ORD", 7)
