"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}

# The operators' internal column names, added to every test table as nulls to catch name collisions.
CONFLICTING_COLUMNS = [
    "score",
    "start",
    "spans",
    "fingerprint",
    "rank",
    "host",
    "block",
    "_salt",
    "_row",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ru",
    "sen",
    "tor",
    "vi",
    "pé",
    "zun",
    "gry",
    "wo",
    "ñi",
]


def generate_text(seed, num_words=80):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_edge_case_documents(first_id=9000):
    """Build documents with null, empty, blank, very long, whitespace-free and unusual Unicode text.

    Also includes two ids with identical text and an exact duplicate row.
    """
    texts = [
        None,
        "",
        " \n\t ",
        generate_text("long", 30_000),
        "x" * 70_000,
        "🎈 İß\0\u2028 日本語 " * 9,
    ]
    rows = list(
        enumerate([*texts, generate_text("twin"), generate_text("twin")], first_id)
    )
    return [*rows, rows[-1]]


def write_corpus(output_dir, **tables):
    """Write all corpus tables as Parquet from lists of tuples. Omitted tables are written empty.

    Each non-empty table gets an extra row with a null id, which must not appear in any result.
    """
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = list(tables.get(name, []))
        rows += [(None, rows[0][1])] if rows else []
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.nulls(len(rows), pa.string()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_sorted_rows(df, num_columns=None):
    """Collect a DataFrame as sorted tuples of its first ``num_columns`` columns (default: all)."""
    return sorted(tuple(row)[:num_columns] for row in df.collect())
