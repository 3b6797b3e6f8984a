"""Read and write CSV exports at ``<folder>/<dataset>.csv``, a file or a directory of files."""

from collections.abc import Iterator
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StructField, StructType

from clickledger.errors import LayoutError
from clickledger.operators.joins import join_lookup
from clickledger.operators.totals import union_by_name
from clickledger.session import run_concurrently
from clickledger.sources import storage
from clickledger.sources.exports import DATASETS, Dataset
from clickledger.sources.records import to_records
from clickledger.sources.tables import EXPORT_LINES
from clickledger.sources.warehouse import Warehouse

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable in Spark, so limit the file size.
ROWS_PER_FILE = 1_000_000


def csv_path(folder: str, dataset: Dataset) -> str:
    """Return the path of a dataset's CSV export."""
    return f"{folder}/{dataset.name}.csv"


def write_csv(rows: DataFrame, dataset: Dataset, folder: str) -> None:
    """Write rows as CSV with a header, overwriting any existing export of the dataset."""
    columns = [
        _format_field(field).alias(name)
        for field, name in zip(dataset.schema, dataset.header)
    ]
    writer = rows.select(columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(csv_path(folder, dataset), mode="overwrite", emptyValue="")


def export_tables(warehouse: Warehouse, folder: str) -> None:
    """Export a warehouse's campaigns, sessions and orders, overwriting any existing export."""
    tasks = [partial(write_csv, warehouse.read(d.table), d, folder) for d in DATASETS]
    run_concurrently(warehouse.spark, *tasks)


def _format_field(field: StructField) -> Column:
    """Format a field for export, avoiding the scientific notation Spark uses from 1e7 up."""
    value = F.col(field.name)
    if not isinstance(field.dataType, DoubleType):
        return value
    text = value.cast("string")
    fixed_point = F.call_function("format_number", value, F.lit("0.0" + "#" * 30))
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def read_csv(spark: SparkSession, dataset: Dataset, folder: str) -> DataFrame:
    """Read a trusted export with its declared schema, failing on an invalid header or value."""
    header_fields = zip(dataset.header, dataset.schema)
    schema = StructType(
        [StructField(name, field.dataType) for name, field in header_fields]
    )
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    ).csv(csv_path(folder, dataset), schema)
    return dataset.table.with_day(df.toDF(*dataset.schema.names))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read export lines from a directory's ``export_lines`` table, falling back to its CSVs."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has(EXPORT_LINES):
        return warehouse.read(EXPORT_LINES)
    return to_records(read_text(spark, spark.read, folder))


def read_text(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a directory's CSV files as raw text lines, in the schema ``to_records`` expects."""
    existing_datasets = [
        d for d in DATASETS if storage.exists(spark, csv_path(folder, d))
    ]
    if not existing_datasets:
        raise FileNotFoundError(f"no CSV export in {folder}")
    root = storage.qualify_path(spark, folder)
    return union_by_name(
        _read_text_lines(reader, csv_path(folder, d), root).withColumn(
            "dataset", F.lit(d.name)
        )
        for d in existing_datasets
    )


def read_listed_files(folder: str, manifest_df: DataFrame) -> DataFrame:
    """Read export lines from the files in ``manifest_df`` (file_path, dataset), in any layout."""
    spark = manifest_df.sparkSession
    if hidden_file := manifest_df.filter(F.col("file_path").rlike("(^|/)[._]")).first():
        raise LayoutError(
            f"Spark would pass over {hidden_file.file_path}; give it another name"
        )
    text_df = _read_text_lines(spark.read, folder, storage.qualify_path(spark, folder))
    lookup_df = manifest_df.select(F.col("file_path").alias("file_name"), "dataset")
    return to_records(
        text_df, lambda df: join_lookup(df, lookup_df, ["file_name"]).dropna()
    )


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str, root: str
) -> DataFrame:
    """Read lines under ``path`` with their ``root``-relative file path and input split offset."""
    depth = len(PurePosixPath(urlsplit(root).path).parts) - 1
    relative_path_pattern = rf"\A[^/]*+(?://[^/]*+)?+/(?:[^/]++/){{{depth}}}(.*)"
    encoded_path = F.regexp_extract("_metadata.file_path", relative_path_pattern, 1)
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("value").alias("text"),
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("piece"),
    )


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``file_path`` in a shared directory, on the executors."""
    storage.make_dirs(files_df.sparkSession, folder)
    target_uri = storage.qualify_path(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                if file_path.startswith("/") or ".." in file_path.split("/"):
                    raise ValueError(f"{file_path} does not lie inside the data folder")
                output_path = PurePosixPath(root, file_path)
                file_system.create_dir(str(output_path.parent))
                with file_system.open_output_stream(
                    str(output_path), compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_path"])

    files_df.select("file_path", "content").mapInArrow(
        write_batches, "file_path string"
    ).count()
