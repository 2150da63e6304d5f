"""BPE merging of symbols into pieces using a priority queue of adjacent pairs.

A word's merge candidates are the adjacent symbol pairs that form a vocabulary piece. The
highest-scoring pair is merged (leftmost on ties) and the two resulting pairs are considered in
turn, until no candidates remain. Short words are merged together in a vectorised loop, with one
matrix row of candidates per word. Each long word uses a heap.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from commonpot.llm.arrays import lengths_to_offsets, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max
_MAX_ROW_LENGTH = 48


@dataclass(frozen=True)
class Merges:
    """Merge rules sorted by `pairs`: the rank and resulting piece for each mergeable ID pair."""

    pairs: np.ndarray
    ranks: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> "Merges":
        """Build a rule per split of a piece into two. Equal scores share a rank; 0 is best."""
        rules = sorted(
            (vocab[piece[:split]] << 32 | vocab[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        # Append a sentinel rule that matches nothing to keep binary search results in bounds.
        pairs, pieces = np.array([*rules, (2**62, 0)], np.int64).T
        _, ranks = np.unique(-scores, return_inverse=True)
        return cls(
            pairs.copy(), ranks[pieces].astype(np.int32), pieces.astype(np.int32)
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word and return the pieces with per-word offsets."""
        symbols = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        long_words = np.flatnonzero(lengths > _MAX_ROW_LENGTH)
        self._merge_rows(symbols, starts, lengths)
        for word in long_words:
            word_symbols = symbols[starts[word] :][: lengths[word]]
            pieces = self._merge_by_heap(word_symbols.tolist())
            word_symbols[: len(pieces)], lengths[word] = pieces, len(pieces)
        return symbols[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rule index for each symbol pair, or -1 (the sentinel) if none matches."""
        pairs = left.astype(np.int64) << 32 | right
        rule_idx = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[rule_idx] == pairs, rule_idx, -1).astype(np.int32)

    def _merge_rows(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place. Each merge moves a word to the next shorter length bucket."""
        ranks = np.append(self.ranks[:-1], np.int32(_NO_MERGE))
        max_width = lengths[lengths <= _MAX_ROW_LENGTH].max(initial=1)
        words_by_width = [
            np.flatnonzero(lengths == width) for width in range(max_width + 1)
        ]
        words = words_by_width[0][:0]
        rows, candidates = np.empty((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = symbols[starts[words_by_width[width], None] + np.arange(width)]
            # Column i holds the rule for symbols i and i + 1; the last column has no rule.
            new_candidates = np.full_like(new_rows, -1)
            new_candidates[:, :-1] = self._rule(new_rows[:, :-1], new_rows[:, 1:])
            words = np.concatenate([words, words_by_width[width]])
            rows, candidates = np.vstack([rows, new_rows]), np.vstack(
                [candidates, new_candidates]
            )

            best_pos = ranks[candidates].argmin(axis=1)
            rule_idx = candidates[np.arange(len(words)), best_pos]
            done = rule_idx < 0
            symbols[starts[words[done], None] + np.arange(width)] = rows[done]
            lengths[words[done]] = width

            keep_mask = ~done[:, None] & (np.arange(width) != best_pos[:, None])
            words, best_pos, rule_idx = words[~done], best_pos[~done], rule_idx[~done]
            rows, candidates = (
                matrix[keep_mask].reshape(len(words), width - 1)
                for matrix in (rows, candidates)
            )
            rows[np.arange(len(words)), best_pos] = self.pieces[rule_idx]
            for pos in (best_pos - 1, best_pos):
                row = np.flatnonzero((pos >= 0) & (pos < width - 2))
                candidates[row, pos[row]] = self._rule(
                    rows[row, pos[row]], rows[row, pos[row] + 1]
                )

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.pieces.tolist()))
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        rules = self._by_pair
        heap = []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                pair = symbols[left] << 32 | symbols[right]
                if pair in rules:
                    heapq.heappush(heap, (rules[pair][0], left, right, pair))

        for left in range(size - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = rules[pair][1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol >= 0]
