"""Construction and merging of multi-string Burrows-Wheeler transforms (BWTs).

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
also computes the longest common prefix (LCP) array, as in Egidi and Manzini, "Lightweight BWT and
LCP merging via the Gap algorithm" (2017). It reads only the BWTs, not the original strings, and
refines the interleaving of the shards without reordering the rows within a shard. Those papers
advance one symbol per pass; this implementation uses prefix doubling, because repeated substrings
are hundreds of symbols long.

Each row represents one suffix. Symbol 0 is the string terminator, and byte ``b`` is encoded as
symbol ``b + 1``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clicktally.llm.batches import lengths_to_offsets

# The initial interleave sorts on as many leading symbols as fit in a 64-bit integer.
SYMBOL_BITS, OPENING_SYMBOLS = 9, 7


class MergedBWT(NamedTuple):
    """The merged rows of several BWTs, sorted by suffix up to a given depth."""

    # The symbol preceding each suffix, i.e. the BWT of all the strings combined.
    bwt: np.ndarray
    # The length of each suffix's common prefix with the previous suffix, capped at the depth.
    lcp: np.ndarray
    # The index of each suffix's string, numbered across all shards, and the suffix's length.
    string: np.ndarray
    length: np.ndarray


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard. Equal suffixes are ordered by string index."""
    ends = lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[ends] = 0
    size = len(symbols)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    depth = 1
    while True:
        rank_bits = max(1, int(rank.max()).bit_length())
        key = np.zeros(size, np.int64)
        for shift in range(0, depth * (63 // rank_bits), depth):
            key <<= rank_bits
            key[: max(0, size - shift)] |= rank[shift:]
        depth *= 63 // rank_bits
        suffix_array = np.argsort(key)
        is_run_start = _run_start_mask(key[suffix_array])
        if is_run_start.all():
            return symbols[suffix_array - 1]
        rank[suffix_array] = np.cumsum(is_run_start)


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Merge the BWTs in ``shards`` so that suffixes are sorted by their first ``depth`` symbols."""
    bwt = np.concatenate(shards)
    rows = np.arange(len(bwt))
    shard_offsets = lengths_to_offsets([len(shard) for shard in shards])
    # A stable argsort gives psi (inverse LF mapping): the row of the suffix one symbol shorter.
    psi = np.concatenate(
        [
            np.argsort(s, kind="stable") + offset
            for s, offset in zip(shards, shard_offsets)
        ]
    )
    first_symbol = bwt[psi]
    is_end = first_symbol == 0
    psi[is_end] = rows[is_end]

    prefix_key = np.zeros_like(rows)
    jump = rows
    length = np.zeros(len(rows), np.int32)
    for _ in range(OPENING_SYMBOLS):
        symbol = first_symbol[jump]
        prefix_key = prefix_key << SYMBOL_BITS | symbol
        jump = psi[jump]
        length += symbol > 0

    # Rows with equal prefixes form a block, identified by its start index in sorted order.
    # A suffix that has reached its terminator forms a singleton block.
    interleave = np.argsort(prefix_key, kind="stable")
    is_block_start = _run_start_mask(prefix_key[interleave]) | (
        length[interleave] < OPENING_SYMBOLS
    )
    block_ids = np.empty(len(rows), np.int32)
    block_ids[interleave] = np.maximum.accumulate(rows * is_block_start)
    unresolved_rows = _filter_unresolved_rows(rows, interleave, is_block_start)
    passes = []
    sorted_depth = OPENING_SYMBOLS
    while sorted_depth < depth and len(unresolved_rows):
        passes.append((sorted_depth, block_ids.copy(), jump))
        unresolved_rows = _refine_blocks(block_ids, jump, unresolved_rows)
        length = length + length[jump]
        jump = jump[jump]
        sorted_depth = 2 * sorted_depth
    interleave = np.argsort(block_ids, kind="stable")

    # Compute the LCP at block boundaries by binary lifting over the blocks of earlier passes.
    boundaries = np.flatnonzero(_run_start_mask(block_ids[interleave]))[1:]
    left = interleave[boundaries - 1]
    right = interleave[boundaries]
    common_length = np.zeros_like(boundaries)
    for step, pass_block_ids, pass_jump in reversed(passes):
        matches = np.flatnonzero(pass_block_ids[left] == pass_block_ids[right])
        common_length[matches] += step
        left[matches], right[matches] = (
            pass_jump[left[matches]],
            pass_jump[right[matches]],
        )
    while not is_end[jump].all():
        length, jump = length + length[jump], jump[jump]
    prefix_xor = prefix_key[left] ^ prefix_key[right]
    prefix_lcp = sum(prefix_xor < 1 << SYMBOL_BITS * i for i in range(OPENING_SYMBOLS))
    lcp = np.full(len(rows), depth)
    lcp[0], lcp[boundaries] = 0, np.minimum(
        common_length + np.minimum(prefix_lcp, length[left]), depth
    )
    return MergedBWT(
        bwt[interleave], lcp, block_ids[jump[interleave]], length[interleave]
    )


def _refine_blocks(
    block_ids: np.ndarray, jump: np.ndarray, unresolved_rows: np.ndarray
) -> np.ndarray:
    """Split blocks in place by the block of each row's jump target; return the rows still tied."""
    current_ids = block_ids[unresolved_rows]
    key = current_ids.astype(np.int64) << 32 | block_ids[jump[unresolved_rows]]
    # Keys are already sorted within each shard, so this stable sort only merges one run per shard.
    interleave = np.argsort(key, kind="stable")
    current_ids = current_ids[interleave]
    is_block_start = _run_start_mask(key[interleave])
    indices = np.arange(len(unresolved_rows), dtype=np.int32)
    old_starts = np.maximum.accumulate(indices * _run_start_mask(current_ids))
    new_starts = np.maximum.accumulate(indices * is_block_start)
    block_ids[unresolved_rows[interleave]] = current_ids + new_starts - old_starts
    return _filter_unresolved_rows(unresolved_rows, interleave, is_block_start)


def _filter_unresolved_rows(
    rows: np.ndarray, interleave: np.ndarray, is_block_start: np.ndarray
) -> np.ndarray:
    """Return the rows in non-singleton blocks, preserving shard order."""
    is_unresolved = np.empty(len(rows), bool)
    is_unresolved[interleave] = ~(is_block_start & np.append(is_block_start[1:], True))
    return rows.compress(is_unresolved)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))
