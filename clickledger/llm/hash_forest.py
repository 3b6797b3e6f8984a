"""An LSH forest for approximate nearest-neighbour search over the vectors in one task.

Each tree is a sorted array of 32-bit hashes. Each bit records which side of a random hyperplane
through the centroid a vector lies on, so nearby vectors share long prefixes. A search starts at the
longest prefix matching any hash, then shortens the prefix in all trees simultaneously.
"""

import math

import numpy as np

from clickledger.llm.buffers import concat_ranges

MAX_TREES = 127

_HASH_BITS, _ROW_BITS = 32, 24
_BATCH_ROWS = 512
_SEED = 11
# Width of the key range covered by each prefix length, from the full hash to the empty prefix.
_PREFIX_SPANS = 1 << (_ROW_BITS + np.arange(_HASH_BITS + 1))


class HashForest:
    """An LSH forest stored as one sorted array of packed (tree index, hash, row index) entries."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self._vectors = vectors
        self._trees = trees
        self._centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._inner = float(radii.min())
        self._outer = float(radii.max())
        shape = vectors.shape[1], trees * _HASH_BITS
        self._planes = np.random.default_rng(_SEED).normal(size=shape)
        self._entries = np.sort(
            self.strings(vectors) | np.arange(len(vectors))[:, None], axis=None
        )
        self._rows = self._entries & (1 << _ROW_BITS) - 1

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash key in each tree."""
        batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
        sign_bits = [
            np.packbits((batch - self._centre) @ self._planes > 0, axis=1)
            for batch in batches
        ]
        hashes = np.concatenate(sign_bits).view(np.uint32).astype(np.int64)
        return (np.arange(self._trees) << _HASH_BITS | hashes) << _ROW_BITS

    def _chance_to_miss(
        self, query_radius: float, distance: float, prefix_length: int
    ) -> float:
        """Upper-bound the probability that every tree misses a vector within ``distance``."""
        tangent_sq = query_radius**2 - distance**2
        worst_radius = min(max(math.sqrt(max(tangent_sq, 0)), self._inner), self._outer)
        cosine = (tangent_sq + worst_radius**2) / max(
            2 * query_radius * worst_radius, math.ulp(0)
        )
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - collision_prob**prefix_length) ** self._trees

    def search(
        self,
        query: np.ndarray,
        query_keys: np.ndarray,
        k: int,
        radius: float | None,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the ``k`` nearest vectors found.

        Ties go to the lower row index. The search stops once a true neighbour within ``radius``
        has been seen with probability ``recall``. Without a radius, it stops after seeing at least
        as many candidates as there are trees, and at least ``k``.
        """
        lower_bounds = query_keys[:, None] & -_PREFIX_SPANS
        starts = self._entries.searchsorted(lower_bounds[:, ::-1])[:, ::-1]
        sizes = self._entries.searchsorted(lower_bounds + _PREFIX_SPANS) - starts
        query_radius = math.dist(query, self._centre)
        seen = np.zeros(len(self._vectors), bool)
        rows = np.zeros(0, int)
        distances = np.zeros(0)
        for masked_bits in range(sizes.any(axis=0).argmax(), _HASH_BITS + 1):
            prev_seen = seen.copy()
            seen[
                self._rows.take(
                    concat_ranges(starts[:, masked_bits], sizes[:, masked_bits])
                )
            ] = True
            new_rows = np.flatnonzero(seen > prev_seen)
            deltas = self._vectors.take(new_rows, axis=0) - query
            rows = np.concatenate([rows, new_rows])
            distances = np.append(
                distances, np.sqrt(np.square(deltas, out=deltas).sum(axis=1))
            )
            kth_distance = (
                np.partition(distances, k - 1)[k - 1] if len(rows) >= k else np.inf
            )
            rows = rows[distances <= kth_distance]
            distances = distances[distances <= kth_distance]
            if radius is None:
                should_stop = np.count_nonzero(seen) >= max(self._trees, k)
            else:
                max_distance = min(radius, float(kth_distance))
                should_stop = (
                    self._chance_to_miss(
                        query_radius, max_distance, _HASH_BITS - masked_bits
                    )
                    < 1 - recall
                )
            if should_stop:
                break
        top_k = np.lexsort((rows, distances))[:k]
        return rows[top_k], distances[top_k]
