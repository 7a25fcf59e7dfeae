"""Flat byte-array representation of texts, for vectorised processing of document batches with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


_IN_WORD = ~byte_lookup_table(WHITE_SPACE)
_SENTENCE_TERMINATOR = byte_lookup_table(b".!?")
_PUNCTUATION = byte_lookup_table(punctuation.encode())
_MAX_CLOSERS = 3
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash each integer to a well-distributed 64-bit value with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(
        (salt + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


@dataclass(frozen=True)
class Spans:
    """Half-open ranges in text order. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


@dataclass(frozen=True)
class Texts:
    """A buffer of concatenated, newline-terminated UTF-8 texts. Text `i` starts at `offsets[i]`."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*texts, b""]),
            counts_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def portions(self, chunk_bytes: int = 1 << 17) -> Iterator["Texts"]:
        """Yield chunks of whole texts, about `chunk_bytes` each, so that their arrays fit in the CPU cache."""
        boundaries = [
            *np.flatnonzero(run_starts(self.offsets[:-1] // chunk_bytes)),
            len(self),
        ]
        for start, end in pairwise(boundaries):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.raw[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def mapped(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 one-byte values."""
        return np.frombuffer(self.raw.translate(table.tobytes()), table.dtype)

    def words(self, in_word: np.ndarray = _IN_WORD) -> Spans:
        """Return the byte ranges of all maximal runs of `in_word` bytes."""
        starts, ends = (
            np.flatnonzero(np.diff(self.mapped(in_word), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def sentences(self, words: Spans) -> Spans:
        """Split the texts into sentences, returned as ranges of word indices.

        A sentence ends at a newline, or at a word ending in `.`, `!` or `?` followed by up to three more punctuation
        marks, such as quotes.
        """
        is_boundary = np.zeros(len(words.ends) + 1, bool)
        candidates = np.arange(len(words.ends))
        for lookback in range(1, _MAX_CLOSERS + 2):
            trailing_bytes = self.data[words.ends[candidates] - lookback]
            is_boundary[candidates[_SENTENCE_TERMINATOR[trailing_bytes]] + 1] = True
            candidates = candidates[_PUNCTUATION[trailing_bytes]]
        is_boundary[0] = True
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(self.data == ord("\n")))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, words.bounds)
        )

    def single_spaced(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte stream of all words, each followed by one space, and the word offsets in that stream."""
        in_word = self.mapped(_IN_WORD)
        stream = self.data[in_word | np.roll(in_word, 1)]
        starts = counts_to_offsets(words.lengths + 1)
        stream[starts[1:] - 1] = ord(" ")
        return stream, starts

    def word_strings(self, words: Spans) -> pa.Array:
        """Return the whitespace-delimited words as an Arrow string array."""
        return to_string_array(
            self.raw.translate(None, WHITE_SPACE), counts_to_offsets(words.lengths)
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian 64-bit integer."""
        windows = np.ndarray(
            len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,)
        )
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def feature_hashes(self, words: Spans) -> np.ndarray:
        """Compute a fast hash of each word from its length and its first and last eight bytes."""
        lengths = words.lengths
        suffixes = self.packed(np.maximum(words.starts, words.ends - 8), lengths)
        return splitmix64(
            splitmix64(suffixes)
            + self.packed(words.starts, lengths) * np.uint64(31)
            + lengths.view(np.uint64)
        )


def to_string_array(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap `raw` as a zero-copy Arrow string array, with one string per pair of adjacent offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw)
    )


def digests(
    raw: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    hash_func: Callable = xxhash.xxh3_64_intdigest,
    seed: int = 0,
) -> np.ndarray:
    """Return the 64-bit digest of each byte range of `raw` as a signed integer."""
    hashes = [
        hash_func(raw[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
