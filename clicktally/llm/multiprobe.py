"""Multiprobe p-stable LSH over one shard of vectors (Datar et al., 2004; Lv et al., 2007).

Vectors are scaled into the unit ball and augmented with one coordinate that puts them on the unit
sphere. This reduces maximum inner product search to Euclidean nearest neighbour search (Bachrach
et al., 2014).
"""

import numpy as np

from clicktally.llm.batches import lengths_to_offsets, concat_ranges

NUM_HASH_TABLES = 24
PROBES_PER_TABLE = 512
# With more hashes per table, even the full probe sequence would be unlikely to find a neighbour.
MAX_HASHES = 14
# Target rows per bucket, and bucket width as a multiple of the typical neighbour distance.
BUCKET_ROWS, BUCKET_WIDTH = 0.5, 2.5
MAX_TUNING_QUERIES = 32
FIRST_PROBES, PROBE_GROWTH = 8, 8
SLOTS_PER_ENTRY = 4
CACHE_BLOCK_ROWS = 1024


class ShardIndex:
    """LSH index over all rows of ``vectors``, tuned to find a query's ``depth`` nearest neighbours.

    The bucket width is tuned on at most ``MAX_TUNING_QUERIES`` of the ``queries``.
    """

    def __init__(
        self, vectors: np.ndarray, queries: np.ndarray, depth: int, seed: int
    ) -> None:
        self._vectors, self._depth = vectors, depth
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))

        sample = np.array(
            [_l2_normalize(query) for query in queries[:MAX_TUNING_QUERIES]]
        )
        distances = np.sort(np.sqrt(np.maximum(0, 2 - 2 * sample @ scaled.T)))
        neighbour_distance = max(
            np.quantile(distances[:, min(depth, len(vectors) - 1)], 0.75), 0.05
        )
        self._width = BUCKET_WIDTH * neighbour_distance
        sigma = max(np.median(distances), neighbour_distance) / self._width
        collision_prob = _probe_probabilities(np.linspace(0, 1, 33), sigma)[0].mean()
        required_hashes = np.ceil(
            np.log(BUCKET_ROWS / len(vectors)) / np.log(collision_prob)
        )
        num_hashes = int(np.clip(required_hashes, 2, MAX_HASHES))

        rng = np.random.default_rng(seed)
        self._scaled = scaled.astype(np.float32)
        self._lines = (
            rng.standard_normal((NUM_HASH_TABLES, num_hashes, vectors.shape[1] + 1))
            / self._width
        )
        self._shifts = rng.random((NUM_HASH_TABLES, num_hashes))
        # A bucket's key is linear in its coordinates, so a perturbation is just an additive offset.
        self._factors = rng.integers(2**40, size=(NUM_HASH_TABLES, num_hashes))
        self._table_keys = rng.integers(2**62, size=NUM_HASH_TABLES)
        self._perturbations = _perturbations(num_hashes)

        augmented = np.column_stack([scaled, extra_coordinate])
        tables = zip(self._lines, self._shifts, self._factors, self._table_keys)
        keys = np.concatenate(
            [
                np.floor(augmented @ a.T + b).astype(np.int64) @ f + table_key
                for a, b, f, table_key in tables
            ]
        )
        # All tables share one slot array. Collisions between buckets only add extra candidates.
        self._slots = SLOTS_PER_ENTRY * len(keys)
        keys %= self._slots
        self._members = (np.argsort(keys) % len(vectors)).astype(np.int32)
        self._starts = lengths_to_offsets(
            np.bincount(keys, minlength=self._slots)
        ).astype(np.int32)

    def search(
        self, query: np.ndarray, k: int, recall: float, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate top ``k`` row indices and their exact inner products.

        Each table's hashes are sorted by the query's distance to a bucket boundary, and its buckets
        are probed in order of their expected probability of holding a neighbour. Probing stops once
        a row as close as the current ``depth``-th best would have been found with probability
        ``recall``. If the probes run out first, the remaining rows are scanned exhaustively. Ties
        go to the lower row index.
        """
        unit_query = _l2_normalize(query)
        bucket_coords, offsets = np.divmod(
            self._lines[..., :-1] @ unit_query + self._shifts, 1
        )
        boundary_distance = np.minimum(offsets, 1 - offsets)
        hash_order = np.argsort(boundary_distance, axis=1)
        boundary_distance = np.take_along_axis(boundary_distance, hash_order, 1)
        steps = np.take_along_axis(
            np.where(offsets < 0.5, -1, 1) * self._factors, hash_order, 1
        )
        base_keys = (bucket_coords.astype(np.int64) * self._factors).sum(
            axis=1
        ) + self._table_keys
        key_deltas = (
            np.hstack([0 * steps, steps, -steps]).astype(float) @ self._perturbations
        )
        keys = base_keys[:, None] + key_deltas.astype(np.int64)

        def estimate_required_probes(distance: float) -> int:
            step_log_probs = np.log(
                np.hstack(
                    _probe_probabilities(boundary_distance, distance / self._width)
                )
            )
            hit_probs = np.exp(step_log_probs @ self._perturbations).cumsum(axis=1)
            return 1 + np.count_nonzero(
                np.maximum(1 - hit_probs, 0).prod(axis=0) >= 1 - recall
            )

        seen = excluded.copy()
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        num_probed, required_probes = 0, keys.shape[1] + 1
        while num_probed < required_probes and not seen.all():
            probes = keys[
                :,
                num_probed : min(
                    required_probes, max(FIRST_PROBES, PROBE_GROWTH * num_probed)
                ),
            ]
            candidate_mask = (
                self._rows_in(probes.ravel()) if probes.size else np.ones_like(seen)
            )
            new_rows = self._contenders(
                np.flatnonzero(candidate_mask & ~seen), unit_query, k
            )
            seen |= candidate_mask
            num_probed += probes.shape[1]
            # Unlike matmul, einsum rounds identical rows identically, so they tie exactly.
            exact_scores = np.einsum("ij,j->i", self._vectors[new_rows], query)
            rows, scores = _top_k(
                np.append(rows, new_rows), np.append(scores, exact_scores), k
            )
            if len(rows) == k:
                farthest = self._scaled[rows[: self._depth][-1]]
                required_probes = estimate_required_probes(
                    np.sqrt(max(2 - 2 * farthest @ unit_query, 1e-12))
                )
        return rows, scores

    def _rows_in(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets, across all tables."""
        slots = keys % self._slots
        starts = self._starts[slots]
        mask = np.zeros(len(self._vectors), bool)
        mask[self._members[concat_ranges(starts, self._starts[slots + 1] - starts)]] = (
            True
        )
        return mask

    def _contenders(
        self, rows: np.ndarray, unit_query: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune candidates by float32 score, allowing for the worst-case rounding error."""
        if len(rows) <= k:
            return rows
        chunks = np.array_split(rows, len(rows) // CACHE_BLOCK_ROWS + 1)
        query_f32 = unit_query.astype(np.float32)
        approx_scores = np.concatenate(
            [self._scaled.take(chunk, axis=0) @ query_f32 for chunk in chunks]
        )
        error_bound = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        return rows[approx_scores >= np.partition(approx_scores, -k)[-k] - error_bound]


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[top_mask], scores[top_mask]
    top_indices = np.lexsort((rows, -scores))[:k]
    return rows[top_indices], scores[top_indices]


def _probe_probabilities(
    boundary_distance: np.ndarray, sigma: float
) -> list[np.ndarray]:
    """Return the probabilities that a neighbour hashes to the same, near or far adjacent bucket.

    ``boundary_distance`` is the query's distance to the nearer boundary of its bucket and ``sigma``
    is the neighbour's distance from the query, both in bucket widths. By 2-stability the projected
    offset is normally distributed.
    """

    def approx_normal_cdf(offset: np.ndarray) -> np.ndarray:
        z = offset / sigma
        return (1 + np.tanh(np.sqrt(2 / np.pi) * z * (1 + 0.044715 * z * z))) / 2

    near_outer, near, far, far_outer = (
        approx_normal_cdf(boundary - boundary_distance) for boundary in (-1, 0, 1, 2)
    )
    return [
        np.maximum(prob, 1e-12)
        for prob in (far - near, near - near_outer, far_outer - far)
    ]


def _perturbations(num_hashes: int) -> np.ndarray:
    """Return the most probable perturbation vectors for hashes sorted by boundary distance.

    Each column one-hot encodes a step per hash: stay, cross the near boundary or cross the far one.
    """
    expected_distances = np.arange(1, num_hashes + 1) / (2 * num_hashes + 2)
    beam, likelihood = np.zeros((1, 0), np.int64), np.ones(1)
    for step_probs in np.transpose(
        _probe_probabilities(expected_distances, 1 / BUCKET_WIDTH)
    ):
        joint_probs = np.outer(likelihood, step_probs).ravel()
        top_indices = np.argsort(-joint_probs)[:PROBES_PER_TABLE]
        beam, likelihood = (
            np.column_stack([beam[top_indices // 3], top_indices % 3]),
            joint_probs[top_indices],
        )
    return np.vstack([beam.T == step for step in range(3)]).astype(float)
