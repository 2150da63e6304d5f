"""Suffix array construction and vectorised search over one shard's words.

Texts are arrays of positive word ids. Every array ends in the sentinel 0, which matches nothing,
not even another 0, so matches never cross document boundaries.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from commonpot.llm.arrays import run_start_mask


class SuffixMatches(NamedTuple):
    """Suffix array ranges `[low, high)` matching the `length` query words from each of `starts`."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    suffix_array = np.argsort(
        text.astype(np.min_scalar_type(text.max())), kind="stable"
    )
    rank = np.empty(size, np.int64)
    tied_idx = np.arange(size)
    is_run_start = run_start_mask(text[suffix_array]) | (text[suffix_array] == 0)
    prefix_length = 1
    while len(tied_idx):
        rank[suffix_array[tied_idx]] = np.maximum.accumulate(
            np.where(is_run_start, tied_idx, 0)
        )
        tied_idx = tied_idx[~(is_run_start & np.append(is_run_start[1:], True))]
        starts = suffix_array[tied_idx]
        sort_keys = rank[starts] * size + rank[starts + prefix_length]
        sort_order = np.argsort(sort_keys)
        suffix_array[tied_idx], is_run_start = starts[sort_order], run_start_mask(
            sort_keys[sort_order]
        )
        prefix_length *= 2
    return suffix_array


def search_suffixes(
    text: np.ndarray, suffix_array: np.ndarray, query: np.ndarray
) -> Iterator[SuffixMatches]:
    """Binary-search all suffixes of `query`, yielding matches of each length until none remain."""
    starts = np.flatnonzero(query)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffix_array))
    for depth in count():
        word_ids = query[starts + depth]
        low = _lower_bound(text, suffix_array, depth, word_ids, low, high)
        high = _lower_bound(text, suffix_array, depth, word_ids + 1, low, high)
        has_match = (low < high) & (word_ids > 0)
        if not has_match.any():
            return
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        yield SuffixMatches(depth + 1, starts, low, high)


def _lower_bound(
    text: np.ndarray,
    suffix_array: np.ndarray,
    depth: int,
    word_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find the next word's lower bound in each range of suffixes sharing a `depth`-word prefix."""
    low, high = low.copy(), high.copy()
    while len(active_idx := np.flatnonzero(low < high)):
        mid = (low[active_idx] + high[active_idx]) // 2
        is_less = text[suffix_array[mid] + depth] < word_ids[active_idx]
        low[active_idx[is_less]] = mid[is_less] + 1
        high[active_idx[~is_less]] = mid[~is_less]
    return low
