"""Heuristic quality labellers, and the label model that estimates their accuracies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from scoreloom.llm.descent import logistic
from scoreloom.llm.texts import WHITE_SPACE, Texts, splitmix64

BAD, ABSTAIN, GOOD = -1, 0, 1

_SYMBOL, _SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _WIDE = range(1, 9)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list(WHITE_SPACE)] = _SPACE
_BYTE_CLASSES[list(ascii_lowercase.encode())] = _LOWER
_BYTE_CLASSES[list(ascii_uppercase.encode())] = _UPPER
_BYTE_CLASSES[list(digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".?")] = _STOP
_BYTE_CLASSES[list(b",;:'\"()-")] = _PAUSE
_BYTE_CLASSES[0x80:] = _WIDE


class TextProfile:
    """Per-word hash, shape and repetition features for a batch of texts, shared by the labellers and the scorer."""

    def __init__(self, texts: Texts) -> None:
        self.texts, self.words = texts, texts.words()
        self.owners = self.words.owners
        self.kinds = texts.mapped(_BYTE_CLASSES)
        self.hashes = texts.lower().feature_hashes(self.words)
        salted = self.hashes + splitmix64(np.arange(len(texts)))[self.owners]
        self.word_gaps = _repeat_distances(salted)
        self.phrase_gaps = _repeat_distances(
            splitmix64(salted + 3 * np.roll(salted, 1) + 5 * np.roll(salted, 2))
        )

    def shapes(self) -> np.ndarray:
        """Encode each word's bucketed length and the classes of its first byte and last two bytes."""
        first = self.words.starts
        last = self.words.ends - 1
        suffix = self.kinds[last] << 4 | self.kinds[np.maximum(last - 1, first)]
        return (
            np.minimum(self.words.lengths // 2, 8) << 12
            | self.kinds[first].astype(np.int64) << 8
            | suffix
        )

    def byte_share(
        self, kinds: Sequence[int], among: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return each text's ratio of bytes in the `kinds` classes to bytes in the `among` classes (default: all)."""

        def count(classes: Sequence[int]) -> np.ndarray:
            return sum(
                np.add.reduceat(
                    self.kinds == kind, self.texts.offsets[:-1], dtype=np.int32
                )
                for kind in classes
            )

        return count(kinds) / np.maximum(
            count(among) if among else np.diff(self.texts.offsets) - 1, 1
        )

    def word_share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`."""
        return np.bincount(self.owners[mask], minlength=len(self.texts)) / np.maximum(
            self.words.counts, 1
        )


@dataclass(frozen=True)
class Labeller:
    """Votes GOOD if `flaw` is below `good_below` and BAD if above `bad_above`; abstains otherwise or on short texts."""

    name: str
    flaw: Callable[[TextProfile], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 1

    def votes(self, profile: TextProfile) -> np.ndarray:
        metric = self.flaw(profile)
        conditions = [
            profile.words.counts < self.min_words,
            metric > self.bad_above,
            metric < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


def _symbol_ending_ratio(profile: TextProfile) -> np.ndarray:
    return profile.word_share(profile.kinds[profile.words.ends - 1] == _SYMBOL)


def _nearby_repeat_ratio(profile: TextProfile) -> np.ndarray:
    return profile.word_share((profile.word_gaps > 0) & (profile.word_gaps <= 4))


def _function_word_deficit(profile: TextProfile) -> np.ndarray:
    """Return the fraction of words that do not look like function words.

    Short lower-case words are common in prose in most languages, but rare in lists and keyword spam.
    """
    ends_with_letter = np.isin(profile.kinds[profile.words.ends - 1], (_LOWER, _WIDE))
    return 1 - profile.word_share((profile.words.lengths <= 4) & ends_with_letter)


LABELLERS = (
    Labeller(
        "symbols",
        lambda profile: profile.byte_share([_SYMBOL]),
        0.01,
        0.06,
        min_words=3,
    ),
    Labeller("symbol_endings", _symbol_ending_ratio, 0.05, 0.2, min_words=3),
    Labeller(
        "few_letters",
        lambda profile: 1 - profile.byte_share([_LOWER, _UPPER, _WIDE]),
        0.25,
        0.4,
        min_words=20,
    ),
    Labeller(
        "shouting",
        lambda profile: profile.byte_share([_UPPER], [_UPPER, _LOWER, _WIDE]),
        0.15,
        0.5,
        min_words=3,
    ),
    Labeller(
        "stutter",
        lambda profile: profile.word_share(profile.word_gaps == 1),
        0.05,
        0.3,
        min_words=5,
    ),
    Labeller("nearby_repeats", _nearby_repeat_ratio, 0.15, 0.35, min_words=5),
    Labeller(
        "repeated_phrases",
        lambda profile: profile.word_share(profile.phrase_gaps > 0),
        0.2,
        0.5,
        min_words=10,
    ),
    Labeller("few_function_words", _function_word_deficit, 0.85, 0.95, min_words=30),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, prior_strength: float = 10.0
    ) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on rows of `votes` weighted by `counts`.

        The prior assumes that most documents are good, and that a labeller rarely flags a good one but detects only
        some kinds of bad ones. It initialises the model and smooths the estimates with `prior_strength` pseudo-counts,
        which prevents label switching on a corpus that contains only one class.
        """
        prior = model = cls(
            0.8, np.full(votes.shape[1], 0.98), np.full(votes.shape[1], 0.5)
        )

        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior_rate: np.ndarray | float
        ) -> np.ndarray:
            return (successes + prior_strength * prior_rate) / (trials + prior_strength)

        for _ in range(1000):
            posterior = model.posterior(votes)
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                float(smoothed_rate(good_counts.sum(), counts.sum(), prior.good_share)),
                smoothed_rate(
                    good_counts @ (votes == GOOD),
                    good_counts @ (votes != ABSTAIN),
                    prior.accuracy_on_good,
                ),
                smoothed_rate(
                    bad_counts @ (votes == BAD),
                    bad_counts @ (votes != ABSTAIN),
                    prior.accuracy_on_bad,
                ),
            )
            if np.allclose(model.posterior(votes), posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes. Abstentions are ignored."""
        w_good = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        w_bad = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ w_good
            - (votes == BAD) @ w_bad
        )
        return logistic(log_odds)


def _repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence, or 0 if there is none.

    Only the top 36 bits are compared, which leaves room to pack the position into the sort key.
    """
    packed = np.sort(hashes >> 28 << 28 | np.arange(len(hashes), dtype=np.uint64))
    positions = (packed & np.uint64((1 << 28) - 1)).view(np.int64)
    is_repeat = packed[1:] >> 28 == packed[:-1] >> 28
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[1:]] = np.diff(positions) * is_repeat
    return distances
