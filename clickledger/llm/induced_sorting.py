"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

A suffix is *L-type* if it is greater than the next suffix, and *S-type* otherwise. An *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending sweep through a priority queue sorts the L-type suffixes and a descending
sweep sorts the S-type ones, since each dequeued suffix determines the rank of its predecessor. The
same two sweeps name the LMS substrings, and recursively sorting the reduced text of those names
orders the LMS suffixes.

This follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory".
Tuples are dequeued in the largest safe batches, and a run of equal symbols is induced in one step.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from clickledger.llm.buffers import mark_run_starts, sliding_uint64_view, concat_ranges
from clickledger.llm.external import PriorityQueue, SpillableArray, allocate_zeros

MAX_LCP = 255

_LCP_BITS = 8
_MIN_BATCH_SIZE = 128


class _Batch(NamedTuple):
    """A batch of suffixes in sweep order.

    Suffixes that compare equal so far have the same rank. ``shared`` is the LCP of each suffix
    with the previous one.
    """

    positions: np.ndarray
    ranks: np.ndarray | int
    shared: np.ndarray | int


def _compute_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP in bytes of each pair of suffixes, capped at ``max_lcp``."""
    words = sliding_uint64_view(text if len(text) >= 8 else np.pad(text, (0, 8)))

    def load_words(positions: np.ndarray) -> np.ndarray:
        clamped = np.minimum(positions, len(words) - 1)
        return words[clamped] >> (8 * (positions - clamped)).view(np.uint64)

    limits = np.minimum(len(text) - np.maximum(left, right), max_lcp)
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, max_lcp, 8):
        diff_bits = load_words(left[active] + offset) ^ load_words(
            right[active] + offset
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[diff_bits == 0]
        if not len(active):
            break
    return np.minimum(lcp, limits)


class _LcpInducer:
    """Derives the LCPs of induced suffixes from those of the suffixes that induce them.

    The LCP of two adjacent suffixes in a bucket is the length of their leading run plus the
    minimum LCP among the suffixes swept between their inducers.
    """

    def __init__(self, num_buckets: int, max_lcp: int):
        self._least_since_last = np.zeros(num_buckets, np.uint8)
        self._cap = max_lcp

    def induce(
        self, lcp: np.ndarray, inducers: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return the minimum LCP between each inducer and the previous one for its bucket.

        ``inducers`` are indices into the batch's ``lcp``, sorted by bucket and then by index.
        """
        padded = np.append(lcp, self._cap).astype(np.uint8)
        suffix_min = np.minimum.accumulate(padded[::-1])[::-1]
        starts = np.flatnonzero(mark_run_starts(buckets))
        min_lcp = np.roll(np.minimum.reduceat(padded, inducers + 1), 1)
        prefix_min = np.minimum.accumulate(padded)[inducers[starts]]
        min_lcp[starts] = np.minimum(
            self._least_since_last[buckets[starts]], prefix_min
        )
        np.minimum(self._least_since_last, suffix_min[0], out=self._least_since_last)
        self._least_since_last[buckets[starts - 1]] = suffix_min[
            inducers[starts - 1] + 1
        ]
        return min_lcp


class _Level:
    """One recursion level. Its text is bytes at the top level and LMS substring names below."""

    def __init__(self, text: np.ndarray, alphabet_size: int, memory: int):
        self._text = text
        self._symbols = alphabet_size
        self._memory = memory
        self._index = np.int32 if len(text) < 1 << 31 else np.int64
        self._runs, self._longest_run, self._valleys = self._survey()
        # Key layout: symbol, run length (seeds sort last), rank.
        self._rank_bits = (len(text) + 1).bit_length()
        self._run_bits = self._longest_run.bit_length()
        if alphabet_size.bit_length() + self._run_bits + self._rank_bits > 63:
            raise ValueError("the text is too long for 64-bit keys; use smaller shards")

    def _chunks(self, size: int) -> Iterator[np.ndarray]:
        step = max(self._memory // 64, 1)
        return (
            np.arange(start, min(start + step, size)) for start in range(0, size, step)
        )

    def _survey(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Return the run length ending at each position, its maximum, and the LMS positions."""
        text, run_start, longest_run = self._text, 0, 1
        run_lengths = SpillableArray(self._index, self._memory)
        lms_positions = SpillableArray(self._index, self._memory)
        for positions in self._chunks(len(text)):
            symbols = text[positions[0] : positions[-1] + 1]
            is_run_start = symbols != text.take(positions - 1, mode="clip")
            starts = np.maximum.accumulate(np.where(is_run_start, positions, run_start))
            lengths = positions - starts + 1
            run_lengths.append(lengths)
            run_start = starts[-1]
            longest_run = max(longest_run, int(lengths.max()))
            s_starts = starts[symbols < text.take(positions + 1, mode="clip")]
            lms_positions.append(
                s_starts[text.take(s_starts - 1, mode="clip") > text[s_starts]]
            )
        return run_lengths.finish(), longest_run, lms_positions.finish()

    def _sweep(
        self, seeds: Iterable[_Batch], descending: bool, max_lcp: int
    ) -> Iterator[tuple[_Batch, np.ndarray, np.ndarray]]:
        """Drain a priority queue of the seeds and all suffixes they induce.

        Each batch is yielded with two masks: the suffixes that were induced, and those whose
        predecessor can only be induced by the opposite sweep.
        """
        text = self._text
        rank_bits = self._rank_bits
        run_bits = self._run_bits
        queue = PriorityQueue(self._memory)
        lcp_inducer = (
            _LcpInducer(self._symbols << run_bits, max_lcp) if max_lcp else None
        )

        def get_symbols(positions: np.ndarray) -> np.ndarray:
            symbols = text.take(positions, mode="clip").astype(np.int64)
            return self._symbols - 1 - symbols if descending else symbols

        def induce(batch: _Batch, inducers: np.ndarray, symbols: np.ndarray) -> None:
            """Enqueue the suffixes in the run of equal symbols before each inducer."""
            lengths = self._runs.take(batch.positions.take(inducers) - 1)
            steps = 1
            if lengths.sum() > len(lengths):
                inducers = inducers.repeat(lengths)
                symbols = symbols.repeat(lengths)
                steps = concat_ranges(1, lengths)
            buckets = symbols << run_bits | steps - 1
            fits_uint16 = self._symbols << run_bits <= 1 << 16
            order = (buckets.astype(np.uint16) if fits_uint16 else buckets).argsort(
                kind="stable"
            )
            values = (batch.positions.take(inducers) - steps).take(order) << _LCP_BITS
            inducers = inducers.take(order)
            buckets = buckets.take(order)
            if lcp_inducer:
                run_lengths = (buckets & (1 << run_bits) - 1) + 1
                values |= np.minimum(
                    run_lengths + lcp_inducer.induce(batch.shared, inducers, buckets),
                    max_lcp,
                )
            queue.push(buckets << rank_bits | batch.ranks.take(inducers), values)

        for positions, ranks, lcp in seeds:
            buckets = get_symbols(positions) << run_bits | self._longest_run
            values = positions.astype(np.int64) << _LCP_BITS | lcp
            queue.push(buckets << rank_bits | ranks, values)
        if not descending:
            sentinel = np.array([len(text)])
            zero = np.zeros(1, np.int64)
            induce(_Batch(sentinel, zero, zero), zero, get_symbols(sentinel - 1))

        peek_size = _MIN_BATCH_SIZE
        last_key = -1
        last_rank = 0
        last_position = len(text)
        while queue:
            keys, values = queue.peek(peek_size).T
            positions, symbols = values >> _LCP_BITS, keys >> rank_bits + run_bits
            prev_symbols = get_symbols(positions - 1)
            is_inducer = prev_symbols > symbols
            # Limit the batch so that every suffix it induces sorts after the whole batch.
            size = int(
                symbols.searchsorted(
                    prev_symbols.min(where=is_inducer, initial=self._symbols)
                )
            )
            queue.discard(size)
            peek_size = (4 if size == len(keys) else 2) * size + _MIN_BATCH_SIZE

            keys, positions, is_inducer = (
                keys[:size],
                positions[:size],
                is_inducer[:size],
            )
            is_new_key = mark_run_starts(keys)
            is_new_key[0] = keys[0] != last_key
            buckets, lcp = keys >> rank_bits, values[:size] & MAX_LCP
            if max_lcp:
                bucket_starts = np.flatnonzero(
                    np.diff(buckets, prepend=last_key >> rank_bits)
                )
                prev_positions = np.where(
                    bucket_starts, positions[bucket_starts - 1], last_position
                )
                lcp[bucket_starts] = _compute_lcp(
                    text, prev_positions, positions[bucket_starts], max_lcp
                )
            batch = _Batch(positions, last_rank + is_new_key.cumsum(), lcp)
            last_key = keys[-1]
            last_rank = batch.ranks[-1]
            last_position = positions[-1]
            inducers = is_inducer.nonzero()[0]
            induce(batch, inducers, prev_symbols.take(inducers))
            is_type_boundary = prev_symbols[:size] < symbols[:size]
            yield batch, buckets & (
                1 << run_bits
            ) - 1 != self._longest_run, is_type_boundary

    def _induced(
        self, lms_batches: Iterable[_Batch], max_lcp: int, complete: bool
    ) -> Iterator[tuple[_Batch, np.ndarray, np.ndarray]]:
        """Run both sweeps. Unless ``complete``, omit L-type suffixes that induce no S-type ones."""
        buffers = [
            SpillableArray(dtype, self._memory)
            for dtype in (self._index, self._index, np.uint8)
        ]
        for batch, is_l_type, is_type_boundary in self._sweep(
            lms_batches, False, max_lcp
        ):
            seed_indices = (
                is_l_type if complete else is_l_type & is_type_boundary
            ).nonzero()[0]
            for buffer, values in zip(buffers, batch):
                buffer.append(values.take(seed_indices))
        positions, ranks, lcp = (buffer.finish()[::-1] for buffer in buffers)
        seeds = (
            _Batch(positions[chunk], len(self._text) - ranks[chunk], lcp[chunk - 1])
            for chunk in self._chunks(len(positions))
        )
        return self._sweep(seeds, True, max_lcp)

    def _valleys_descending(self) -> np.ndarray:
        """Sort LMS suffixes in descending order, recursing unless all substrings are distinct."""
        lms_positions = self._valleys
        memory = self._memory
        order = SpillableArray(self._index, memory)
        names = allocate_zeros(len(self._text) // 2 + 1, self._index, memory)
        num_distinct, last_rank = 0, -1
        unsorted = (
            _Batch(lms_positions[chunk], 0, 0)
            for chunk in self._chunks(len(lms_positions))
        )
        for batch, is_s_type, is_type_boundary in self._induced(
            unsorted, 0, complete=False
        ):
            lms_indices = (is_s_type & is_type_boundary).nonzero()[0]
            if len(lms_indices):
                positions = batch.positions.take(lms_indices)
                ranks = batch.ranks.take(lms_indices)
                batch_names = mark_run_starts(ranks).cumsum() + (
                    num_distinct - int(ranks[0] == last_rank)
                )
                names[positions >> 1] = batch_names
                order.append(positions)
                num_distinct = int(batch_names[-1])
                last_rank = ranks[-1]
        substring_order = order.finish()
        if num_distinct == len(lms_positions):
            return substring_order

        reduced_text = SpillableArray(self._index, memory)
        order = SpillableArray(self._index, memory)
        for chunk in self._chunks(len(lms_positions)):
            reduced_text.append(num_distinct - names[lms_positions[chunk] >> 1])
        del names, substring_order
        for positions, _ in _Level(
            reduced_text.finish(), num_distinct, memory
        ).descending(0):
            order.append(lms_positions.take(positions))
        return order.finish()

    def descending(self, max_lcp: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all suffixes in descending order, with their LCPs if ``max_lcp`` is nonzero."""
        sorted_lms = self._valleys_descending()[::-1]

        def iter_seeds() -> Iterator[_Batch]:
            for chunk in self._chunks(len(sorted_lms)):
                current = sorted_lms[chunk].astype(np.int64)
                previous = sorted_lms[chunk - 1].astype(np.int64)
                yield _Batch(
                    current,
                    chunk,
                    max_lcp and _compute_lcp(self._text, current, previous, max_lcp),
                )

        for batch, _, _ in self._induced(iter_seeds(), max_lcp, complete=True):
            yield batch.positions, batch.shared


def iter_suffixes_descending(
    text: np.ndarray, max_lcp: int, memory: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stream the suffixes of the byte array ``text`` in descending lexicographic order.

    Each batch holds the suffix positions and each suffix's LCP with the previous one, capped at
    ``max_lcp`` bytes. Each array and queue spills to disk beyond roughly ``memory`` bytes.
    """
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(f"common prefixes can be measured up to 1 to {MAX_LCP} bytes")
    return _Level(text, 256, memory).descending(max_lcp) if len(text) else iter(())
