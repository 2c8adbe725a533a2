"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), trained on Spark.

Each region is split into segments: single non-entity tokens, which score 0, and candidate entities,
which score the sum of their span-level feature weights for the label. Adjacent segments add a
transition weight for their label pair. Dynamic programming selects boundaries and labels jointly.

Training uses iterative parameter mixing (McDonald et al., 2010): in each epoch, tasks update the
weights on shards of bounded size, and Spark averages the resulting deltas.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import lengths_to_offsets, make_document_udf
from clicktally.llm.columns import to_valid_text
from clicktally.llm.pii.candidates import (
    Token,
    generate_candidates,
    find_cue_regions,
    slot_of,
)
from clicktally.llm.pii.patterns import ENTITY_TYPES, Span
from clicktally.sources.scratch import materialize

OUTSIDE_LABEL = 0
IMPOSSIBLE_SCORE = -1e6
LABELS = ("outside", *ENTITY_TYPES)
TRANSITION_FEATURES = [slot_of(f"after {label}") for label in LABELS]

EPOCHS, PASSES_PER_EPOCH = 3, 3
REGIONS_PER_SHARD, REGIONS_PER_STEP = 2000, 48
STEP_SIZE, DAMPING = 0.6, 0.3
MIN_CHANGE = 0.05
LATTICE_TYPE = (
    "array<struct<n_tokens: int, first: array<int>, stop: array<int>, label: array<int>, "
    "features: array<int>>>"
)

# Maps each active feature slot to its per-label weights. The number of slots is bounded.
Weights = dict[int, np.ndarray]


def fit_tagger(examples: DataFrame, epochs: int = EPOCHS) -> Weights:
    """Fit weights by maximum likelihood on the ``spans`` (``kind``, ``start``, ``end``) of each ``text``.

    Spans that match no candidate segment or have an unknown kind are treated as non-entity text.
    Regions with identical features and labels are deduplicated.
    """
    spark = examples.sparkSession
    lattices_col = make_document_udf(_build_lattices, LATTICE_TYPE)(
        to_valid_text("text"), "spans"
    )
    lattices = materialize(
        examples.select(lattices_col.alias("found"))
        # With plain inline, Spark would evaluate the UDF a second time to filter out empty arrays.
        .select(F.inline_outer("found"))
        .dropna()
        .distinct()
        .withColumn("order", F.xxhash64("n_tokens", "first", "label", "features"))
    )
    num_shards = max(1, math.ceil(lattices.count() / REGIONS_PER_SHARD))
    sharded = lattices.withColumn(
        "shard", F.pmod("order", F.lit(num_shards)).cast("int")
    )

    weights: Weights = {}
    for _ in range(epochs):
        broadcast_weights = spark.sparkContext.broadcast(weights)
        mean_deltas = (
            sharded.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _train_shard(shard, broadcast_weights.value),
                "slot int, by array<double>",
            )
            .groupBy("slot")
            .agg(
                F.array(
                    *(F.avg(F.col("by")[label]) for label in range(len(LABELS)))
                ).alias("by")
            )
            .toArrow()
        )
        deltas = (
            mean_deltas["by"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(LABELS))
        )
        updates = zip(mean_deltas["slot"].to_pylist(), deltas)
        weights = weights | {
            slot: weights.get(slot, 0) + delta for slot, delta in updates
        }
    return weights


def predict_spans(text: str, weights: Weights) -> Iterator[Span]:
    """Yield the entity spans in the highest-scoring segmentation of ``text``."""
    for tokens in find_cue_regions(text):
        yield from _viterbi(text, tokens, weights)


def _viterbi(text: str, tokens: list[Token], weights: Weights) -> Iterator[Span]:
    zero_weights = np.zeros(len(LABELS))
    transitions = np.array(
        [weights.get(slot, zero_weights) for slot in TRANSITION_FEATURES]
    )
    # Indexed by position and label: the best score for starting a segment here, a backpointer to
    # the previous label, and the start position of the best segment that ends here.
    entry_scores = np.zeros((len(tokens) + 1, len(LABELS)))
    prev_labels, starts = np.zeros((2, *entry_scores.shape), np.int32)
    entry_scores[0] = transitions[OUTSIDE_LABEL]

    candidates_by_stop = groupby(generate_candidates(text, tokens), attrgetter("stop"))
    next_stop, candidates = next(candidates_by_stop, (None, ()))
    for stop in range(1, len(tokens) + 1):
        best_scores = np.full(len(LABELS), -np.inf)
        if stop == next_stop:
            candidate_starts, _, features = zip(*candidates)
            feature_weights = np.array(
                [
                    [weights.get(slot, zero_weights) for slot in slots]
                    for slots in features
                ]
            )
            scores = entry_scores[list(candidate_starts)] + feature_weights.sum(axis=1)
            best_scores, starts[stop] = scores.max(axis=0), np.take(
                candidate_starts, scores.argmax(axis=0)
            )
            next_stop, candidates = next(candidates_by_stop, (None, ()))
        best_scores[OUTSIDE_LABEL], starts[stop, OUTSIDE_LABEL] = (
            entry_scores[stop - 1, OUTSIDE_LABEL],
            stop - 1,
        )
        next_scores = best_scores[:, None] + transitions
        entry_scores[stop], prev_labels[stop] = next_scores.max(
            axis=0
        ), next_scores.argmax(axis=0)

    stop = len(tokens)
    label = int(best_scores.argmax())
    while stop:
        first = starts[stop, label]
        if label != OUTSIDE_LABEL:
            yield LABELS[label], tokens[first].start, tokens[stop - 1].end
        stop, label = first, prev_labels[first, label]


def _build_lattices(text: str, spans: list[dict] | None) -> list[dict]:
    """Build a lattice of candidate segments per region, labelled from the gold ``spans``."""
    gold_labels = {
        (s["start"], s["end"]): LABELS.index(s["kind"])
        for s in spans or ()
        if s["kind"] in ENTITY_TYPES
    }
    lattices = []
    for tokens in find_cue_regions(text):
        if candidates := list(generate_candidates(text, tokens)):
            char_ranges = (
                (tokens[c.first].start, tokens[c.stop - 1].end) for c in candidates
            )
            lattices.append(
                {
                    "n_tokens": len(tokens),
                    "first": [c.first for c in candidates],
                    "stop": [c.stop for c in candidates],
                    "label": [
                        gold_labels.get(char_range, OUTSIDE_LABEL)
                        for char_range in char_ranges
                    ],
                    "features": [slot for c in candidates for slot in c.features],
                }
            )
    return lattices


def _train_shard(shard: pa.Table, initial_weights: Weights) -> pa.Table:
    """Run a few AdaGrad passes over one shard and return the weight deltas."""
    shard = shard.sort_by("order").combine_chunks()
    slots = np.union1d(_flatten_column(shard, "features"), TRANSITION_FEATURES)
    initial_matrix = np.array(
        [initial_weights.get(slot, np.zeros(len(LABELS))) for slot in slots.tolist()]
    )
    weights = initial_matrix.copy()
    grad_sq_sum = np.zeros_like(initial_matrix)
    batch_indices = batched(range(len(shard)), REGIONS_PER_STEP)
    batches = [
        _LatticeBatch(shard.slice(indices[0], len(indices)), slots)
        for indices in batch_indices
    ]
    for batch in batches * PASSES_PER_EPOCH:
        gradient = batch.gradient(weights[batch.rows])
        grad_sq_sum[batch.rows] += gradient**2
        weights[batch.rows] += (
            STEP_SIZE * gradient / (DAMPING + np.sqrt(grad_sq_sum[batch.rows]))
        )
    deltas = weights - initial_matrix
    changed_mask = np.abs(deltas).max(axis=1) > MIN_CHANGE
    delta_lists = pa.array(list(deltas[changed_mask]), pa.list_(pa.float64()))
    return pa.table(
        {"slot": pa.array(slots[changed_mask], pa.int32()), "by": delta_lists}
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


class _LatticeBatch:
    """A mini-batch of region lattices, laid out for a vectorised forward-backward pass."""

    def __init__(self, table: pa.Table, slots: np.ndarray) -> None:
        self._lengths = table["n_tokens"].to_numpy()
        self._first, self._stop, self._label = (
            _flatten_column(table, c) for c in ("first", "stop", "label")
        )
        self._region = table["first"].combine_chunks().value_parent_indices().to_numpy()
        active_slots, local_indices = np.unique(
            np.append(TRANSITION_FEATURES, _flatten_column(table, "features")),
            return_inverse=True,
        )
        self.rows = np.searchsorted(slots, active_slots)
        self._transitions = local_indices[: len(LABELS)]
        self._features = local_indices[len(LABELS) :].reshape(len(self._first), -1)
        num_positions = self._lengths.max() + 1
        self._starting = _group_indices_by_value(self._first, num_positions)
        self._ending = _group_indices_by_value(self._stop, num_positions)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: gold feature counts minus expected feature counts."""
        entity_scores = weights[self._features].sum(axis=1)
        gold_entity_scores = np.where(
            self._label[:, None] == np.arange(len(LABELS)), 0, IMPOSSIBLE_SCORE
        )
        entity_scores[:, OUTSIDE_LABEL] = gold_entity_scores[:, OUTSIDE_LABEL] = (
            IMPOSSIBLE_SCORE
        )
        outside_scores = np.where(
            np.arange(self._lengths.max()) < self._lengths[:, None], 0, IMPOSSIBLE_SCORE
        )
        gold_outside_scores = outside_scores.copy()
        for i in np.flatnonzero(self._label):
            gold_outside_scores[self._region[i], self._first[i] : self._stop[i]] = (
                IMPOSSIBLE_SCORE
            )

        transition_potentials = np.exp(weights[self._transitions])
        gold_probs, gold_transitions = self._marginals(
            gold_entity_scores, gold_outside_scores, transition_potentials
        )
        segment_probs, expected_transitions = self._marginals(
            entity_scores, outside_scores, transition_potentials
        )
        residuals = np.repeat(
            (gold_probs - segment_probs).T, self._features.shape[1], axis=1
        )
        label_gradients = [
            np.bincount(self._features.ravel(), row, len(weights)) for row in residuals
        ]
        gradient = np.column_stack(label_gradients)
        gradient[self._transitions] += gold_transitions - expected_transitions
        return gradient

    def _marginals(
        self,
        entity_scores: np.ndarray,
        outside_scores: np.ndarray,
        transition_potentials: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per label, and the expected transition counts."""
        region = self._region
        first = self._first
        stop = self._stop
        # Log-space forward (alpha) and backward (beta) scores at segment starts and ends, indexed
        # by region, position and label.
        shape = (4, len(self._lengths), len(self._ending), len(LABELS))
        alpha_end, alpha_start, beta_start, beta_end = np.full(shape, IMPOSSIBLE_SCORE)
        alpha_end[:, 0, OUTSIDE_LABEL] = 0
        for pos, indices in enumerate(self._ending):
            if pos:
                alpha_end[:, pos, OUTSIDE_LABEL] = (
                    alpha_start[:, pos - 1, OUTSIDE_LABEL] + outside_scores[:, pos - 1]
                )
                path_scores = (
                    alpha_start[region[indices], first[indices]]
                    + entity_scores[indices]
                )
                np.logaddexp.at(alpha_end[:, pos], region[indices], path_scores)
            alpha_start[:, pos] = _log_matmul(alpha_end[:, pos], transition_potentials)
        for pos, indices in reversed(list(enumerate(self._starting))):
            if pos < outside_scores.shape[1]:
                beta_start[:, pos, OUTSIDE_LABEL] = (
                    beta_end[:, pos + 1, OUTSIDE_LABEL] + outside_scores[:, pos]
                )
                path_scores = (
                    beta_end[region[indices], stop[indices]] + entity_scores[indices]
                )
                np.logaddexp.at(beta_start[:, pos], region[indices], path_scores)
            beta_end[:, pos] = _log_matmul(beta_start[:, pos], transition_potentials.T)
            beta_end[self._lengths == pos, pos] = 0
        log_z = beta_end[:, 0, OUTSIDE_LABEL]
        segment_probs = np.exp(
            alpha_start[region, first]
            + entity_scores
            + beta_end[region, stop]
            - log_z[region, None]
        )
        max_alpha = alpha_end.max(axis=2, keepdims=True)
        scaled_beta = np.exp(beta_start + max_alpha - log_z[:, None, None])
        return segment_probs, transition_potentials * np.tensordot(
            np.exp(alpha_end - max_alpha), scaled_beta, ((0, 1), (0, 1))
        )


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - row_max) @ matrix) + row_max


def _group_indices_by_value(
    values: np.ndarray, num_groups: int
) -> Sequence[np.ndarray]:
    """Return the indices at which each integer in ``range(num_groups)`` occurs in ``values``."""
    split_points = lengths_to_offsets(np.bincount(values, minlength=num_groups))[1:-1]
    return np.split(np.argsort(values, kind="stable"), split_points)
