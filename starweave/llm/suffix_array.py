"""Find repeats in an integer sequence using a suffix array, in worst-case O(n log² n) time and linear memory."""

import numpy as np


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, ends) of the repeated spans in non-negative ``symbols`` that no longer repeated span contains.

    Suffixes with a common prefix form an interval of the suffix array. The longest repeat starting at a suffix comes
    from its innermost interval: the larger of the longest common prefixes (LCP) with its two neighbors. The repeat
    is maximal unless the one starting a position earlier extends just as far. Both arrays are sorted ascending.
    """
    terminated = np.append(symbols, -1)
    suffix_array = build_suffix_array(terminated)
    lcp = build_lcp_array(terminated, suffix_array)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (ends > np.arange(len(ends))) & (np.diff(ends, prepend=0) > 0)
    )
    return starts, ends[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    suffix_array = np.argsort(symbols)
    rank = np.empty_like(suffix_array)
    tied = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    prefix_length = 1
    while True:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return suffix_array
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * len(suffix_array) + rank[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_length = (
            suffixes[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in ``suffix_array``. The last symbol must be the smallest.

    If both suffixes are preceded by the same symbol, their match ends where that of the two longer suffixes does. Only
    the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, CPM 2009), in blocks of doubling width.
    """
    match_ends = np.arange(len(suffix_array))
    suffixes, predecessors = suffix_array[1:], suffix_array[:-1]
    needs_comparison = (symbols[suffixes] == symbols[predecessors]) & (
        symbols[suffixes - 1] != symbols[predecessors - 1]
    )
    suffixes, predecessors, match_length = (
        suffixes[needs_comparison],
        predecessors[needs_comparison],
        1,
    )
    while len(suffixes):
        offsets = np.arange(match_length, 2 * match_length)
        suffix_blocks, predecessor_blocks = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (suffixes, predecessors)
        )
        mismatches = suffix_blocks != predecessor_blocks
        done = mismatches.any(axis=1)
        match_ends[suffixes[done]] += match_length + mismatches[done].argmax(axis=1)
        suffixes, predecessors, match_length = (
            suffixes[~done],
            predecessors[~done],
            2 * match_length,
        )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
