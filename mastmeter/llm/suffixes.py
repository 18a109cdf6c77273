"""Build a shard's suffix array and, from its Burrows-Wheeler transform, the longest common prefix (LCP) array."""

import numpy as np

from mastmeter.llm.arrays import run_start_mask, concat_ranges, stable_argsort


def build_suffix_array(symbols: np.ndarray, min_depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least their first `min_depth` symbols. Symbols must be non-negative.

    Uses prefix doubling: each round sorts by a key that packs as many ranks from the previous round as fit in an integer.
    """
    size = len(symbols)
    ranks = symbols.astype(np.uint64) + 1
    sorted_depth = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = max(2, (64 - size.bit_length()) // rank_bits)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = stable_argsort(keys)
        sorted_depth *= ranks_per_key
        if (
            sorted_depth >= min_depth
            or (is_new_key := run_start_mask(keys[order])).all()
        ):
            return order
        ranks[order] = np.cumsum(is_new_key, dtype=np.uint64)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at `max_lcp`.

    `bwt` holds the symbol preceding each sorted suffix of a text that ends in a unique smallest symbol. Suffixes
    that share a prefix form an interval, and backward search gives the intervals for that prefix with any symbol
    prepended. In a breadth-first traversal, an interval end first reached by a prefix of length n + 1 has LCP value n,
    and only intervals with such an unvisited end need extending (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    """
    size = len(bwt)
    symbol_order = bwt.argsort(kind="stable").astype(np.int32)
    is_same_symbol = ~run_start_mask(bwt[symbol_order])[1:]
    lf_mapping = np.empty(size, np.int32)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order[1:]] = np.where(is_same_symbol, symbol_order[:-1], -1)
    next_occurrence[symbol_order[:-1]] = np.where(
        is_same_symbol, symbol_order[1:], size
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last rows in an interval map to a new interval. These are disjoint, so sorting pairs the bounds.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
    return lcp[:-1]
