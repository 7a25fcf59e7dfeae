"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Two words that
differ in at most two bits are therefore both within distance 4 of the codeword that their midpoint decodes to, and each
word has only one or six codewords that close. A fingerprint is split into three segments. With up to five differing
bits, at most one segment differs in more than two, so two close fingerprints share a key built from the codeword
indices of the other two segments.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 5
KEY_BITS = 26

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1; the top 12 bits of a codeword are its index.
_GENERATOR = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in range(11, -1, -1):
        words = words ^ (words >> shift + 11 & 1) * (_GENERATOR << shift)
    return words


def _error_patterns() -> np.ndarray:
    """Build the syndrome table of error patterns of weight <= 4, sorted by weight; short rows are padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(23), weight)
    ]
    rows = [[] for _ in range(1 << 11)]
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns)).tolist()):
        rows[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in rows], np.int32)


_ERRORS = _error_patterns()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return indices of codewords within distance 4 on a new last axis, nearest first; negative values are padding."""
    return (words[..., None] ^ _ERRORS[_syndromes(words)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a row of keys for each fingerprint, 85 on average; negative values are padding."""
    nearby = nearby_indices(_split_segments(fingerprints))
    keys = [
        _pack_key(
            skipped, nearby[skipped - 1][:, :, None], nearby[skipped - 2][:, None, :]
        )
        for skipped in range(3)
    ]
    return np.stack(keys, axis=1).reshape(len(fingerprints), 3 * 6 * 6)


def canonical_shared_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one key that two close fingerprints are guaranteed to share, so the pair need only be matched once."""
    errors = _split_segments(left ^ right)
    pair_indices = np.arange(len(left))
    weights = np.bitwise_count(errors)
    midpoints = _split_segments(np.minimum(left, right)) ^ np.where(
        weights > 1, errors & -errors, 0
    )
    nearest = (midpoints ^ _ERRORS[_syndromes(midpoints), 0]) >> 11
    skipped = weights.argmax(axis=0)
    return _pack_key(
        skipped, nearest[skipped - 1, pair_indices], nearest[skipped - 2, pair_indices]
    )


def _split_segments(fingerprints: np.ndarray) -> np.ndarray:
    return np.array(
        [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS],
        np.int32,
    )


def _pack_key(
    skipped: int | np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return skipped << 24 | first << 12 | second
