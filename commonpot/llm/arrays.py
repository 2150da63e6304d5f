"""NumPy and Arrow array helpers shared by code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Map integers bijectively to 64-bit hashes. Different salts give uncorrelated hashes."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((salt + 1) * int(_GOLDEN_GAMMA) % 2**64)
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's rolling hash with the hash of its next element."""
    return hashes * _GOLDEN_GAMMA + next_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def places(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum values by group id using exact integer arithmetic."""
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64))
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
