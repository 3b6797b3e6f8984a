"""Text findings as arrays of (kind, start, end) spans, with end-exclusive code point offsets."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.joins import broadcast_if_small
from clickledger.llm.tables import identified
from clickledger.scratch import stage_as_parquet

# The key includes the text hash so rows with the same id but different text do not share findings.
TEXT_KEY = ["doc_id", "text_hash"]


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text for use in ``TEXT_KEY``, treating null as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _merge_spans(findings: DataFrame) -> DataFrame:
    """Merge each text's spans into sorted, disjoint ``ranges``, omitting texts with no spans."""
    span_window = Window.partitionBy(TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.select(*TEXT_KEY, F.inline("spans"))
        .select(*TEXT_KEY, "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("range", F.count_if("opens").over(span_window))
        .groupBy(*TEXT_KEY, "range")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    )


def _mask_ranges(text: Column, ranges: Column, mask: str) -> Column:
    """Replace each range with ``mask``, in time linear in the text length.

    Spark locates a character by scanning from the start of the string, once per range. To avoid
    this, the text is sliced in UTF-32, which has a fixed width of four bytes per character.
    """

    def mask_utf32(utf32_text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            encoded = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            # Prepend a BOM so that decoding does not strip a leading U+FEFF from the segment.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded), "UTF-32")

        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, extract_segment), mask)

    # Bind the text to a lambda argument so it is encoded once rather than once per segment.
    return F.transform(F.array(F.encode(text, "UTF-32")), mask_utf32)[0]


def redact(
    documents: DataFrame, findings: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask every text range covered by ``findings`` (doc_id, text_hash, spans).

    All columns and all rows with a ``doc_id`` are preserved. An ``n_chars`` column, if present, is
    updated where the text changes; other texts, including nulls, are left unchanged.
    """
    redactions = stage_as_parquet(_merge_spans(findings), "redactions")
    redactions = broadcast_if_small(redactions, 32 * F.size("ranges"))
    text = documents["text"]
    ranges = redactions["ranges"]
    masked = _mask_ranges(text, ranges, mask)
    updates = {"text": masked, "n_chars": F.length(masked)}

    def build_output_column(name: str) -> Column:
        original = documents[f"`{name.replace('`', '``')}`"]
        if name not in updates:
            return original
        value = updates[name].cast(documents.schema[name].dataType)
        return F.when(ranges.isNull(), original).otherwise(value).alias(name)

    join_condition = (documents["doc_id"] == redactions["doc_id"]) & (
        text_hash(text) == redactions["text_hash"]
    )
    joined = identified(documents).join(redactions, join_condition, "left")
    return joined.select(*map(build_output_column, documents.columns))
