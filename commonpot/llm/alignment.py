"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

import numpy as np


def longest_common_subsequence(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the ascending indices in `first` of a longest common subsequence with `second`."""
    return np.flatnonzero(_compute_lcs_mask(first, second))


def _compute_lcs_mask(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS as a mask over `first`. The common prefix and suffix are always included."""
    prefix_len = _common_prefix_length(first, second)
    suffix_len = _common_prefix_length(
        first[prefix_len:][::-1], second[prefix_len:][::-1]
    )
    first = first[prefix_len : len(first) - suffix_len]
    second = second[prefix_len : len(second) - suffix_len]
    mask = _isin(first, second)
    if (num_candidates := np.count_nonzero(mask)) > 1:
        left, right = np.split(first[mask], [num_candidates // 2])
        second = second[_isin(second, first)]
        split_idx = np.argmax(
            _compute_lcs_lengths(left, second)
            + _compute_lcs_lengths(right[::-1], second[::-1])[::-1]
        )
        mask[mask] = np.append(
            _compute_lcs_mask(left, second[:split_idx]),
            _compute_lcs_mask(right, second[split_idx:]),
        )
    return np.concatenate([np.ones(prefix_len, bool), mask, np.ones(suffix_len, bool)])


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    lookup = set(test_values.tolist())
    return np.array([value in lookup for value in values.tolist()], bool)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_len = min(len(first), len(second))
    return int(np.argmin(np.append(first[:min_len] == second[:min_len], False)))


def _compute_lcs_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length between `first` and each prefix of `second`."""
    dp_row = np.zeros(len(second) + 1, np.int32)
    for value in first:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (second == value))
        )
    return dp_row
