"""Assign sequential ids that continue from a table's high-water mark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ids import IdFormat
from clickledger.operators.ordering import number_rows


def get_high_water_mark(df: DataFrame, id_format: IdFormat) -> int:
    """Return the highest id number in ``df``, or 0 if there is none."""
    return df.agg(F.max(id_format.number())).first()[0] or 0


def assign_ids(
    df: DataFrame, id_format: IdFormat, order_by: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Add consecutive id numbers and formatted ids in the given order, starting at ``after + 1``."""
    numbered = number_rows(df, order_by, id_format.number_column, after)
    return numbered.withColumn(
        id_format.column, id_format.spell(F.col(id_format.number_column))
    )
