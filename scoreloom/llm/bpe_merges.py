"""Byte-pair merging of words, pre-split at boundaries that no merge can cross."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from scoreloom.llm.batches import to_list_array
from scoreloom.llm.texts import counts_to_offsets, run_starts

_NO_RANK = 1 << 30
_MERGED_SENTINEL = -1
# Vectorised merging is quadratic in fragment length, so longer fragments use a heap instead.
_MAX_VECTORIZED_BYTES = 64


@dataclass(frozen=True)
class Merges:
    """The merge rules of a byte-level vocabulary, whose alphabet has one character for each byte value."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    joinable: np.ndarray
    pairs: pd.Index
    results: np.ndarray

    @classmethod
    def of(
        cls,
        vocab: dict[str, int],
        rules: list[tuple[str, str]],
        end_of_word_suffix: str,
    ) -> "Merges":
        """Build the merge tables from `rules` in rank order. `end_of_word_suffix` marks word-final tokens, if any."""
        alphabet = [token for token in vocab if len(token) == 1]
        codes = [ord(char) for char in alphabet]
        inner_ids, final_ids = np.zeros((2, max(codes) + 1), np.int64)
        inner_ids[codes] = [vocab[char] for char in alphabet]
        final_ids[codes] = [vocab[char + end_of_word_suffix] for char in alphabet]

        joinable = np.zeros((len(inner_ids), len(inner_ids)), bool)
        chars = _code_points(
            "\0".join(token.removesuffix(end_of_word_suffix) for token in vocab)
        )
        joinable[chars[:-1], chars[1:]] = True

        pair_to_id = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in rules
        }
        return cls(
            inner_ids,
            final_ids,
            joinable,
            pd.Index(list(pair_to_id)),
            np.array(list(pair_to_id.values())),
        )

    def forced_cuts(self, chars: np.ndarray) -> np.ndarray:
        """Flag characters that must start a token because no token contains them right after their predecessor."""
        return np.concatenate([[True], ~self.joinable[chars[:-1], chars[1:]]])[
            : len(chars)
        ]

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Fragments between boundaries are merged independently and in place."""
        chars = _code_points("".join(words))
        offsets = counts_to_offsets([len(word) for word in words])
        symbols = self.inner_ids[chars]
        symbols[offsets[1:] - 1] = self.final_ids[chars[offsets[1:] - 1]]
        is_boundary = self.forced_cuts(chars)
        is_boundary[offsets[:-1]] = True

        starts = np.flatnonzero(is_boundary)
        lengths = np.diff(starts, append=len(chars))
        is_long = lengths > _MAX_VECTORIZED_BYTES
        self._merge_in_lockstep(
            symbols,
            np.cumsum(is_boundary),
            np.flatnonzero(np.repeat(~is_long, lengths)),
        )
        if is_long.any():
            ranks = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
                symbols[start:end] = self._merge_by_heap(
                    symbols[start:end].tolist(), ranks
                )
        is_token = symbols != _MERGED_SENTINEL
        return to_list_array(
            symbols[is_token].astype(np.int32), counts_to_offsets(is_token)[offsets]
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, fragment_ids: np.ndarray, active_indices: np.ndarray
    ) -> None:
        """Merge fragments in place; each iteration merges the leftmost lowest-rank pair of each unfinished fragment."""
        while len(active_indices):
            current = symbols[active_indices]
            is_start = run_starts(fragment_ids[active_indices])
            ranks = self.pairs.get_indexer(current << 32 | np.roll(current, -1))
            ranks[(ranks < 0) | np.roll(is_start, -1)] = _NO_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), np.flatnonzero(is_start)
            )
            has_merge = best >> 32 < _NO_RANK
            rank, pos = np.divmod(best[has_merge], 1 << 32)
            symbols[active_indices[pos]], symbols[active_indices[pos + 1]] = (
                self.results[rank],
                _MERGED_SENTINEL,
            )
            is_active = has_merge[np.cumsum(is_start) - 1]
            is_active[pos + 1] = False
            active_indices = active_indices[is_active]

    def _merge_by_heap(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        count, heap = len(symbols), []
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))

        def get_pair_rank(pos: int) -> int | None:
            is_pair = pos >= 0 and next_pos[pos] < count
            return (
                ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if is_pair
                else None
            )

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(count))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                right = next_pos[pos]
                symbols[pos], symbols[right] = int(self.results[rank]), _MERGED_SENTINEL
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidates(prev_pos[pos], pos)
        return symbols


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
