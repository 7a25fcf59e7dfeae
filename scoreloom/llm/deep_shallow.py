"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scoreloom.llm.texts import run_starts

_SHALLOW_BYTES = 32


class _Branch(NamedTuple):
    """An internal trie node that branches on the byte at `depth`. Leaves are lists of indices of equal suffixes."""

    depth: int
    children: dict


def sort_suffixes(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's longest common prefix (LCP) length with the previous entry.

    Multikey quicksort sorts by the leading bytes. Suffixes that still tie have long common prefixes, so they are sorted
    with a blind trie, which needs only one full comparison per suffix.
    """
    prefixes = b"".join(
        suffix[:_SHALLOW_BYTES].ljust(_SHALLOW_BYTES, b"\0") for suffix in suffixes
    )
    prefixes = np.frombuffer(prefixes, np.uint8).reshape(-1, _SHALLOW_BYTES)
    ranks = _multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
    order = np.argsort(ranks, kind="stable")
    lcp = np.zeros(len(order), np.int64)

    starts = np.flatnonzero(run_starts(ranks[order]))
    sizes = np.diff(starts, append=len(order))
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        tied = slice(start, start + size)
        order[tied], lcp[tied] = zip(
            *_traverse_in_order(
                _build_blind_trie(suffixes, order[tied].tolist()), suffixes
            )
        )

    lengths = np.fromiter(map(len, suffixes), np.int64)
    previous = order[starts[1:] - 1]
    current = order[starts[1:]]
    lcp[starts[1:]] = np.minimum(
        (prefixes[previous] != prefixes[current]).argmax(axis=1), lengths[previous]
    )
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the rank of each row of `keys`: the number of rows that are lexicographically smaller.

    Each iteration three-way partitions every unsorted range; only rows equal to the pivot advance to the next key.
    """
    count, width = keys.shape
    start = np.zeros(count, np.int64)
    depth = np.zeros(count, np.int64)
    pivots = np.zeros(count, np.uint64)
    rows = np.random.default_rng(0).permutation(count)
    while len(rows):
        ranges, key = start[rows], keys[rows, depth[rows]]
        pivots[ranges] = key
        partition = (key >= pivots[ranges]).astype(np.int64) + (key > pivots[ranges])
        sizes = np.bincount(3 * ranges + partition, minlength=3 * count).reshape(
            count, 3
        )
        start[rows] += (partition > 0) * sizes[ranges, 0] + (partition > 1) * sizes[
            ranges, 1
        ]
        depth[rows] += partition == 1
        rows = rows[(sizes[ranges, partition] > 1) & (depth[rows] < width)]
    return start


def _build_blind_trie(suffixes: list[bytes], indices: list[int]) -> _Branch | list[int]:
    root_holder = {b"": indices[:1]}
    for index in indices[1:]:
        suffix, node = suffixes[index], root_holder[b""]
        while isinstance(node, _Branch):
            node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        closest = suffixes[node[0]]
        if closest == suffix:
            node.append(index)
            continue
        lcp = _common_prefix_length(suffix, closest)
        siblings, label = root_holder, b""
        while isinstance(node := siblings[label], _Branch) and node.depth < lcp:
            siblings = node.children
            label = suffix[node.depth : node.depth + 1]
        if not isinstance(node, _Branch) or node.depth > lcp:
            node = siblings[label] = _Branch(lcp, {closest[lcp : lcp + 1]: node})
        node.children[suffix[lcp : lcp + 1]] = [index]
    return root_holder[b""]


def _traverse_in_order(
    trie: _Branch | list[int], suffixes: list[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the trie's suffix indices in sorted order, each with its LCP length with the previous suffix."""
    stack = [(trie, 0)]
    while stack:
        node, lcp = stack.pop()
        if isinstance(node, _Branch):
            *other_labels, first_label = sorted(node.children, reverse=True)
            stack += [(node.children[label], node.depth) for label in other_labels]
            stack.append((node.children[first_label], lcp))
        else:
            yield node[0], lcp
            yield from ((index, len(suffixes[index])) for index in node[1:])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8
