"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickledger.llm.buffers import (
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    get_utf8_buffers,
)
from clickledger.llm.tables import select_texts

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 22
_MAX_CACHE_BYTES = 12 << 20
_SLOT_BITS = 22
_WORDS_PER_CALL = 256
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never cross word boundaries."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token["content"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, plus spaces and line feeds known to follow a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes = data[1:-1]
    # Two-byte characters from U+00C0 on (lead byte 0xC3 or higher) are never whitespace.
    follows_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F) | (data[:-2] >= 0xC3)
    is_boundary[2:-1] = follows_visible & ((data[2:] == 0x20) | (data[2:] == 0x0A))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """A tokenizer that caches token ids per word when doing so cannot change the output.

    Words are looked up in a hash table. The whole cache is cleared when it exceeds its size limit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_byte_level_bpe(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens."""
        if not self._by_word:
            yield from (np.array(self._ids(text.as_py()), ID_TYPE) for text in texts)
            return
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        entries = self._entries(words.dictionary)
        starts = self._firsts[entries]
        sizes = self._firsts[entries + 1] - self._firsts[entries]
        for word_indices in np.split(
            words.indices.to_numpy(), np.searchsorted(boundaries, offsets[1:-1])
        ):
            yield self._word_ids.take(
                concat_ranges(starts.take(word_indices), sizes.take(word_indices))
            )

    def _forget(self) -> None:
        """Reset the cache. Entry ``i``'s ids start at ``_firsts[i]``; entry 0 marks a free slot."""
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._word_ids, self._firsts = np.zeros(0, ID_TYPE), np.zeros(2, np.int64)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each unique word, encoding and caching any misses."""
        if len(get_utf8_buffers(self._words)[0]) > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = get_utf8_buffers(unique_words)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) >> np.uint64(
            64 - _SLOT_BITS
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), unique_words))
        self._slots[slots[misses]] = entries[misses] = len(self._words) + np.arange(
            len(misses)
        )

        new_words = unique_words.take(misses)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded = (
            self._ids(new_words.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in batch_starts
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), get_utf8_buffers(new_words)[1][1:]
        )
        self._firsts = np.concatenate([self._firsts, len(self._word_ids) + ends])
        self._word_ids = np.concatenate([self._word_ids, ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return entries

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), append ``eos_id``, and split long ones into pieces.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Every piece after a document's first
    has exactly ``max_length`` ids. Null or empty text yields only the EOS id, and duplicate rows
    yield duplicate pieces. Other columns and rows with a null id are ignored. Empty input produces
    empty output. The tokenizer file is read on the driver and broadcast to the executors.
    """
    sc = documents.sparkSession.sparkContext
    broadcast = sc.broadcast({"definition": Path(tokenizer_path).read_text("utf-8")})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        eos = np.array([eos_id], ID_TYPE)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                rows = []
                encoded = encoder.encode(batch["text"][chunk])
                for doc_id, ids in zip(
                    batch["doc_id"][chunk].to_pylist(), encoded, strict=True
                ):
                    ids = np.concatenate([ids, eos])
                    boundaries = [
                        0,
                        *range(
                            len(ids) % max_length or max_length,
                            len(ids) + 1,
                            max_length,
                        ),
                    ]
                    for piece, (start, end) in enumerate(pairwise(boundaries)):
                        rows.append(
                            (
                                doc_id,
                                piece,
                                start,
                                end - start,
                                ids[start:end].tobytes(),
                            )
                        )
                yield pa.record_batch(list(map(list, zip(*rows))), _PIECE_SCHEMA)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(documents).mapInArrow(tokenize_batches, schema)
