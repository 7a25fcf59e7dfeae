"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import accumulate, pairwise
from string import punctuation

import xxhash


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = [word.lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, linking by Hamming distance <= `max_distance`."""
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for key in queue:
            for other, value in fingerprints.items():
                if (
                    other not in component_ids
                    and ((fingerprints[key] ^ value) % 2**64).bit_count()
                    <= max_distance
                ):
                    component_ids[other] = root
                    queue.append(other)
    return component_ids


def repeated_bytes(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal ranges covered by `length`-byte substrings that occur more than once in the corpus."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    result = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        result.append([match.span() for match in re.finditer(b"\1+", mask)])
    return result


def sentences(text: str) -> list[str]:
    """Split a text into sentences, preserving each sentence's trailing whitespace."""
    result = [""]
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        result[-1] += word + whitespace
        if "\n" in whitespace or re.search(
            rf"[.!?][{re.escape(punctuation)}]{{0,3}}\Z", word
        ):
            result.append("")
    return [sentence for sentence in result if sentence]


def split_phrases(sentence: str, run_on_words: int) -> list[str]:
    """Split a sentence of at least `run_on_words` words before the shortest word in each sliding eight-word window."""
    tokens = re.findall(r"\S+\s*", sentence, re.ASCII)
    word_lengths, boundaries = list(map(len, words(sentence))), {0, len(tokens)}
    if len(tokens) >= run_on_words:
        boundaries |= {
            min(range(i, i + 8), key=word_lengths.__getitem__)
            for i in range(len(tokens) - 7)
        }
    return ["".join(tokens[start:end]) for start, end in pairwise(sorted(boundaries))]


def repeated_words(text: str, window_size: int, seen: set) -> set[int]:
    """Return the indices of words in previously seen windows, adding this text's windows to `seen`.

    A window's first or last word is excluded if a sentence boundary separates it from the rest.
    """
    tokens = words(text)
    boundaries = set(accumulate(len(words(part)) for part in sentences(text)))
    indices = set()
    for start in range(len(tokens) - window_size + 1):
        window = b" ".join(tokens[start : start + window_size])
        end = start + window_size
        if window in seen:
            indices.update(
                range(start + (start + 1 in boundaries), end - (end - 1 in boundaries))
            )
        seen.add(window)
    return indices


def without_repeated_sentences(
    texts: dict[int, str],
    min_sentences: int,
    min_words: int,
    long_words: int,
    run_on_words: int,
    passage_words: int,
) -> dict[int, str]:
    """Remove duplicate passages by checking every sentence span, of any length, and every sliding word window."""
    seen_spans = set()
    seen_windows = set()
    result = {}
    for doc_id, text in sorted(texts.items()):
        parts, duplicate_parts = [
            part
            for sentence in sentences(text)
            for part in split_phrases(sentence, run_on_words)
        ], set()
        for first in range(len(parts)):
            for last in range(first, len(parts)):
                span = tuple(tuple(words(part)) for part in parts[first : last + 1])
                n_words = sum(map(len, span))
                if (
                    n_words >= long_words
                    or len(span) >= min_sentences
                    and n_words >= min_words
                ):
                    duplicate_parts |= (
                        set(range(first, last + 1)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
        leading_whitespace = text[: len(text) - len("".join(parts))]
        tokens = [
            (part_idx, word)
            for part_idx, part in enumerate(parts)
            for word in re.findall(r"\S+\s*", part, re.ASCII)
        ]
        duplicate_words = repeated_words(text, passage_words, seen_windows)
        retained_words = (
            word
            for i, (part_idx, word) in enumerate(tokens)
            if part_idx not in duplicate_parts and i not in duplicate_words
        )
        result[doc_id] = leading_whitespace + "".join(retained_words)
    return result


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, int, float]]:
    """Return (token count, in-vocabulary count, training token count, add-0.1 smoothed log10 probability) per text."""

    def tokenize(text: str | None) -> list[bytes | None]:
        return [*(word.lower() for word in words(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for tokens in map(tokenize, texts)
    ]


def mix_targets(sizes: dict, weights: dict, volume: float, max_epochs: int) -> dict:
    targets, budget = {}, volume * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in capped or unallocated
        }
    return targets


def paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
