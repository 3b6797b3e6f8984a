"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of (offset, shingle) elements. A document span of the same
length matches when it contains a required number of them. If a match may miss ``m`` elements, it
must contain at least one of any ``m + 1``, so the join only needs a prefix of that size, taken
from the elements rarest in the corpus. Candidates then pass length and positional filters and are
verified against the actual words.

The corpus is scanned twice and never shuffled. A size-capped Bloom filter prunes shingles that
cannot join; a benchmark too large for the filter affects performance but not correctness.
"""

from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.bloom import build_filter, probe_filter
from clickledger.llm.buffers import (
    LOWER_CASE,
    build_byte_classes,
    extract_spans,
    find_words,
    hash_spans,
    mix64,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    iter_slices,
    get_utf8_buffers,
)
from clickledger.llm.joins import broadcast_if_small, exclude_documents
from clickledger.llm.tables import select_texts
from clickledger.scratch import stage_as_parquet

MAX_FILTER_BITS = 1 << 28
_BITS_PER_SHINGLE = 256
_PROBES = 3

_WORD_BYTES = build_byte_classes(
    [*(ascii_lowercase + digits).encode(), *range(0x80, 0x100)]
)


class _Shingler:
    """Builds shingles from lowercased texts, with words indexed across the whole batch."""

    def __init__(self, batch: pa.Array):
        data, offsets = get_utf8_buffers(batch)
        self._data = LOWER_CASE.take(data)
        self._words = find_words(self._data, offsets, _WORD_BYTES)
        self._hashes = hash_spans(self._data, self._words.starts, self._words.ends)
        self.bounds = self._words.bounds

    def tokens(
        self, width: int, bloom: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each shingle's text index, start word index and hash, optionally Bloom-filtered."""
        hashes = self._hashes
        for step in range(1, width):
            hashes = mix64(mix64(hashes[:-1]) + self._hashes[step:])
        starts = (
            np.arange(len(hashes))
            if bloom is None
            else probe_filter(bloom, _PROBES, hashes)
        )
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + width <= self.bounds[text_idx + 1]
        return (
            text_idx[in_bounds],
            starts[in_bounds],
            hashes[starts[in_bounds]].view(np.int64),
        )

    def words(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the list of words in each range of word indices."""
        word_idx, inverse = np.unique(
            concat_ranges(starts, ends - starts), return_inverse=True
        )
        words = extract_spans(
            self._data, self._words.starts[word_idx], self._words.ends[word_idx]
        )
        return to_list_array(
            sizes_to_offsets(ends - starts), words.take(inverse).cast(pa.string())
        )


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Split benchmark items into sliding windows, each with its words and ordered shingle hashes."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            shingler = _Shingler(chunk["text"])
            n_words = np.diff(shingler.bounds)
            for width in range(1, shingle_words + 1):
                selected_idx = np.flatnonzero(
                    np.minimum(n_words, shingle_words) == width
                )
                n_windows = np.maximum(n_words[selected_idx] - window_words, 0) + 1
                item_idx = np.repeat(selected_idx, n_windows)
                starts = concat_ranges(shingler.bounds[selected_idx], n_windows)
                sizes = np.minimum(n_words[item_idx], window_words)
                _, shingle_starts, hashes = shingler.tokens(width)
                tokens = hashes[
                    np.searchsorted(
                        shingle_starts, concat_ranges(starts, sizes - width + 1)
                    )
                ]
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(item_idx),
                        "words": shingler.words(starts, starts + sizes),
                        "tokens": to_list_array(
                            sizes_to_offsets(sizes - width + 1), tokens
                        ),
                        "width": np.full(len(item_idx), width, np.int32),
                    }
                )

    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, words array<string>, tokens array<long>, width int"
    return items.mapInArrow(split_into_windows, schema).withColumn(
        "passage", F.array_join("words", " ")
    )


def _build_bloom_filters(elements: DataFrame) -> Broadcast:
    """Build and broadcast one Bloom filter of shingle hashes per shingle width."""
    counts = dict(
        elements.groupBy("width").agg(F.approx_count_distinct("token")).collect()
    )
    filters = {
        width: build_filter(
            elements.filter(F.col("width") == width).select("token"),
            min(count * _BITS_PER_SHINGLE, MAX_FILTER_BITS // len(counts)),
            _PROBES,
        )
        for width, count in counts.items()
    }
    return elements.sparkSession.sparkContext.broadcast(filters)


def _count_corpus_shingles(corpus: DataFrame, filters: Broadcast) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the Bloom filters."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            shingler = _Shingler(chunk["text"])
            for width, bloom in filters.value.items():
                tokens, counts = np.unique(
                    shingler.tokens(width, bloom)[2], return_counts=True
                )
                yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = corpus.select("text").mapInArrow(
        count_shingles, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _extract_probes(
    corpus: DataFrame, filters: Broadcast, context_words: dict[int, int]
) -> DataFrame:
    """Return each document's word count and its shingles that pass the Bloom filters.

    Each shingle includes up to ``context_words[width]`` words of context on either side.
    """

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            shingler = _Shingler(chunk["text"])
            bounds = shingler.bounds
            doc_idx_arrays, probe_arrays = [], []
            for width, bloom in (filters.value or {1: np.zeros(1, np.uint64)}).items():
                doc_idx, shingle_starts, tokens = shingler.tokens(width, bloom)
                starts = np.maximum(
                    shingle_starts - context_words[width], bounds[doc_idx]
                )
                ends = np.minimum(
                    shingle_starts + width + context_words[width], bounds[doc_idx + 1]
                )
                doc_idx_arrays.append(doc_idx)
                probe_arrays.append(
                    to_struct_array(
                        token=tokens,
                        position=shingle_starts - bounds[doc_idx],
                        context_start=starts - bounds[doc_idx],
                        context=shingler.words(starts, ends),
                    )
                )
            doc_idx = np.concatenate(doc_idx_arrays)
            sorted_probes = pa.concat_arrays(probe_arrays).take(
                np.argsort(doc_idx, kind="stable")
            )
            probes = to_list_array(
                sizes_to_offsets(np.bincount(doc_idx, minlength=len(chunk))),
                sorted_probes,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(bounds),
                    "probes": probes,
                }
            )

    fields = "token: long, position: long, context_start: long, context: array<string>"
    return corpus.mapInArrow(
        probe_batches, f"doc_id long, n_words long, probes array<struct<{fields}>>"
    )


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes, apply length and positional filters, and verify the candidates."""
    start = F.col("position") - F.col("offset")
    size = F.size("words")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    probes = scanned.select("doc_id", "n_words", F.inline("probes"))
    candidates = probes.join(prefixes, "token").filter(in_bounds)

    def is_contained(offset: Column) -> Column:
        context_pos = (start - F.col("context_start") + offset + 1).cast("int")
        return F.slice("context", context_pos, "width") == F.slice(
            "words", offset + 1, "width"
        )

    overlap = F.size(
        F.filter(F.sequence(F.lit(0), size - F.col("width")), is_contained)
    )
    return candidates.filter(F.when(in_bounds, overlap >= F.col("required"))).select(
        "doc_id", "passage", start.alias("start"), (start + size).alias("end")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find where windows of ``benchmark`` (item_id, text) occur in ``documents`` (doc_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches
    where a document has at least the fraction ``min_containment`` of its shingles at the same
    relative offsets; 1.0 requires a word-for-word match.

    Returns one row per document row: ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based
    indices of the words in any match) and ``item_ids`` (sorted). Null and empty texts have no
    words and match nothing. Duplicate items count once, and duplicate documents get identical
    results. An item with a null ID contributes to ``hit_words`` but not ``item_ids``. Long texts
    are not truncated. Other columns and documents with a null ID are ignored. Empty ``documents``
    produce no rows, and an empty ``benchmark`` produces no hits.
    """
    if not 0 < min_containment <= 1 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "containment must be in (0, 1], and a shingle must fit in a window"
        )
    corpus = select_texts(documents)
    windows = stage_as_parquet(
        _build_windows(benchmark, window_words, shingle_words), "benchmark-windows"
    )
    elements = windows.dropDuplicates(["passage"]).select(
        "passage",
        "words",
        "width",
        F.size("tokens").alias("n_elements"),
        F.ceil(F.round(F.size("tokens") * min_containment, 9)).alias("required"),
        F.posexplode("tokens").alias("offset", "token"),
    )

    all_tokens = windows.select("width", F.explode("tokens").alias("token"))
    frequencies = _count_corpus_shingles(corpus, _build_bloom_filters(all_tokens))
    by_frequency = Window.partitionBy("passage").orderBy("frequency", "token", "offset")
    prefixes = stage_as_parquet(
        elements.join(frequencies, "token", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.col("n_elements") - F.col("required") + 1),
        "benchmark-prefixes",
    )

    # A shingle shorter than shingle_words covers a whole item, so it needs no context.
    context_words = dict.fromkeys(range(1, shingle_words), 0) | {
        shingle_words: window_words - shingle_words
    }
    scanned = stage_as_parquet(
        _extract_probes(corpus, _build_bloom_filters(prefixes), context_words),
        "benchmark-probes",
    )
    text_bytes = 2 * F.octet_length("passage") + 16 * F.size("words")
    occurrences = _find_occurrences(scanned, broadcast_if_small(prefixes, text_bytes))
    items = broadcast_if_small(
        windows.select("passage", "item_id"), F.octet_length("passage")
    )
    hit_words = occurrences.selectExpr(
        "doc_id", "explode(sequence(start, end - 1)) as word"
    )
    hit_items = (
        occurrences.select("doc_id", "passage").distinct().join(items, "passage")
    )
    hits = (
        hit_words.unionByName(hit_items, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_set("word").alias("hit_words"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    hit_cols = [
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in hits.columns[1:]
    ]
    return (
        scanned.drop("probes")
        .join(hits, "doc_id", "left")
        .select("doc_id", "n_words", *hit_cols)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all columns."""
    contamination = find_contamination(documents, benchmark, **match_options)
    return exclude_documents(documents, contamination.filter(F.size("hit_words") > 0))
