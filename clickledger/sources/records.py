"""Assemble complete, numbered CSV records from text lines read in parallel input splits.

A quoted field may contain line breaks. Such a record spans from one line with an odd number of
quotes to the next, but two stray quotes produce the same pattern. Lines are therefore merged only
if they form a valid record; otherwise they stay separate, so a malformed line affects no others.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.errors import ReconciliationError
from clickledger.operators.joins import join_lookup
from clickledger.operators.totals import union_by_name
from clickledger.scratch import materialize, stage_as_parquet
from clickledger.sources.exports import DATASETS, validate_lines, filter_valid_lines

_FILE_KEYS = ("dataset", "file_name")
_SPLIT_KEYS = (*_FILE_KEYS, "piece")
_POSITION_COLUMNS = ("line_id", *_FILE_KEYS, "line_no")


def to_records(
    text_df: DataFrame, with_dataset: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Convert raw lines (text, file_name, piece, dataset), still in read order, to export lines.

    Each record is numbered by its first line in the source file. If the input has no ``dataset``
    column, ``with_dataset`` adds it after the line order has been persisted.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    tracking_columns = {
        "place": F.monotonically_increasing_id(),
        "toggles": quote_count % 2,
    }
    lines_df = with_dataset(
        stage_as_parquet(text_df.withColumns(tracking_columns), "export-text")
    )
    offsets_df = materialize(_compute_split_offsets(lines_df))
    quote_toggles, noncontiguous_splits = offsets_df.agg(
        F.sum("file_toggles"), F.count_if("jumbled")
    ).first()
    if noncontiguous_splits:
        raise ReconciliationError(
            "the lines of some files cannot be told apart, so none is read"
        )
    lines_df = join_lookup(lines_df, offsets_df, _SPLIT_KEYS).withColumns(
        {"line_id": F.expr("place + id_shift"), "line_no": F.expr("place + line_shift")}
    )
    if not quote_toggles:
        return lines_df.select(
            *_POSITION_COLUMNS, _strip_carriage_return(F.col("text"))
        )
    lines_df = join_lookup(
        lines_df, materialize(_find_multiline_record_lines(lines_df)), ["line_id"]
    )
    single_line_df = lines_df.filter("record is null").select(
        *_POSITION_COLUMNS, _strip_carriage_return(F.col("text"))
    )
    return union_by_name(
        [
            single_line_df,
            materialize(
                _concat_record_lines(lines_df.filter("record is not null")).select(
                    single_line_df.columns
                )
            ),
        ]
    )


def _strip_carriage_return(text: Column) -> Column:
    stripped = F.left(text, F.length(text) - 1)
    return F.when(text.endswith("\r"), stripped).otherwise(text).alias("line_text")


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute per-split offsets that map consecutive ``place`` values to line IDs and numbers.

    The window functions process only one row per input split.
    """
    line_count = F.count("*")
    max_position = F.max("place")
    quote_toggles = F.sum("toggles")
    file_window = Window.partitionBy(*_FILE_KEYS)
    return lines_df.groupBy(*_SPLIT_KEYS).agg(
        (F.sum(line_count).over(Window.orderBy(*_SPLIT_KEYS)) - max_position).alias(
            "id_shift"
        ),
        (F.sum(line_count).over(file_window.orderBy("piece")) - max_position).alias(
            "line_shift"
        ),
        (F.sum(quote_toggles).over(file_window.orderBy("piece")) - quote_toggles).alias(
            "toggles_before"
        ),
        F.sum(quote_toggles).over(file_window).alias("file_toggles"),
        (max_position - F.min("place") + 1 != line_count).alias("jumbled"),
    )


def _concat_record_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each ``record`` in a file into one export line."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "text")))
    return lines_df.groupBy(*_FILE_KEYS, "record").agg(
        F.min("line_id").alias("line_id"),
        F.max("line_id").alias("last_id"),
        F.min("line_no").alias("line_no"),
        _strip_carriage_return(F.array_join(sorted_lines["text"], "\n")),
    )


def _build_record_outlines(lines_df: DataFrame) -> DataFrame:
    """Build candidate records spanning from each line with an odd quote count to the next.

    Lines entirely inside a field cannot invalidate a record and are omitted. A valid record has
    fewer remaining lines than fields, so a few suffice even if a candidate spans most of a file.
    """
    has_unescaped_quote = F.replace("text", F.lit('""')).contains('"')
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_id")
    record_window = Window.partitionBy(*_FILE_KEYS, "record").orderBy("line_id")
    return _concat_record_lines(
        lines_df.filter((F.col("file_toggles") > 1) & has_unescaped_quote)
        .withColumn(
            "opened", F.col("toggles_before") + F.sum("toggles").over(split_window)
        )
        .withColumn(
            "record", F.explode(F.sequence(F.expr("opened - toggles"), "opened"))
        )
        .filter("record > 0 and record < file_toggles")
        .withColumn("rank", F.row_number().over(record_window))
        .filter(F.col("rank") <= max(len(dataset.schema) for dataset in DATASETS))
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``record`` for each line of a valid multiline record."""
    candidates_df = materialize(_build_record_outlines(lines_df))
    valid_ids_df = union_by_name(
        filter_valid_lines(validate_lines(candidates_df, d)).select("line_id")
        for d in DATASETS
    )
    valid_df = materialize(
        candidates_df.join(valid_ids_df, "line_id", "left_semi").drop("line_text")
    )
    # A line cannot end one record and start the next, so keep alternate records in an overlap chain.
    overlapping_df = valid_df.join(
        valid_df.select(F.col("last_id").alias("line_id")), "line_id", "left_semi"
    )
    chain_id = F.col("record") - F.row_number().over(
        Window.partitionBy(*_FILE_KEYS).orderBy("record")
    )
    chain_position = F.row_number().over(
        Window.partitionBy(*_FILE_KEYS, "chain").orderBy("record")
    )
    discarded_df = (
        overlapping_df.withColumn("chain", chain_id)
        .withColumn("link", chain_position)
        .filter("link % 2 = 1")
    )
    return valid_df.join(discarded_df.select("line_id"), "line_id", "left_anti").select(
        F.explode(F.sequence("line_id", "last_id")).alias("line_id"), "record"
    )
