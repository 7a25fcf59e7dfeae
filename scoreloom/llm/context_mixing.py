"""Logistic context mixing (Mahoney, 2005), vectorised over batches of bytes.

An *event* is one byte and its prediction context, packed into 64 bits: the four preceding bytes (bits 0 to 31), the
byte itself (32 to 39) and a hash of the current word prefix (40 to 63). Each predictor hashes its part of the event to
one bucket per nibble. A bucket stores the log-odds of that nibble's 15 binary decisions and, in its first slot, a
confidence level based on its observation count.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from scoreloom.llm.descent import logistic
from scoreloom.llm.texts import Texts, counts_to_offsets, splitmix64

# Per predictor: its event bit mask, and the right shift that gives its table size from the largest table size.
_PREDICTORS = (
    (0x00000000FF000000, 7),
    (0x00000000FFFF0000, 4),
    (0x00000000FFFFFF00, 3),
    (0x00000000FFFFFFFF, 1),
    (0xFFFFFF00FF000000, 0),
)
_HIGH_NIBBLE_MASK = 0xF0 << 32
BUCKET_SLOTS = 16
_LEVELS = 16
_MAX_LOGIT = 12
_STEPS_PER_LOGIT = 2048
_KNOTS = 2 * _MAX_LOGIT + 2
_INPUTS = len(_PREDICTORS) + 1

_HISTORY = 4
_POSITION_HASHES = splitmix64(np.arange(32 * 256)).astype(np.uint32)
_NIBBLE_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Lookup tables indexed by bit position (MSB first) and byte value: the bit and its 1-based decision tree node.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(np.float32)
_BYTE_NODES = (256 + np.arange(256)) >> np.arange(8, 0, -1)[:, None]
_NIBBLE_NODES = (16 + np.array(np.divmod(np.arange(256), 16)))[:, None] >> np.arange(
    4, 0, -1
)[:, None]


def events_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed events of all texts and the offsets of each text's events.

    A text is modelled as its lower-cased words, each followed by a space, and a terminating line feed. The history is
    reset at the start of every text, so its score does not depend on adjacent texts.
    """
    words = texts.words()
    chars, starts = texts.lower().single_spaced(words)
    lengths = words.lengths + 1
    ends = starts[words.bounds[1:]]
    positions = np.arange(len(chars)) - np.repeat(starts[:-1], lengths)
    char_hashes = _POSITION_HASHES[(positions & 31) << 8 | chars]
    prefix_sums = np.cumsum(char_hashes, dtype=np.uint32) - char_hashes
    word_hashes = np.insert(
        prefix_sums - np.repeat(prefix_sums[starts[:-1]], lengths), ends, 0
    )

    padded = bytes(_HISTORY) + np.insert(chars, ends, ord("\n")).tobytes() + bytes(8)
    events = np.ndarray(len(word_hashes), "<u8", padded, strides=(1,)) & np.uint64(
        0xFFFFFFFFFF
    )
    events |= word_hashes.astype(np.uint64) << 40
    offsets = counts_to_offsets(np.diff(ends, prepend=0) + 1)
    for pos in range(_HISTORY):
        indices = (offsets[:-1] + pos)[np.diff(offsets) > pos]
        events[indices] &= ~np.uint64((1 << 8 * (_HISTORY - pos)) - 1)
    return events, offsets


def table_bounds(table_bits: int) -> np.ndarray:
    """Return each predictor's first bucket index, followed by the total bucket count."""
    return counts_to_offsets(
        [1 << table_bits - size_shift for _, size_shift in _PREDICTORS]
    )


def event_slots(events: np.ndarray, table_bits: int) -> np.ndarray:
    """Return the counter slots for each event, with one row per predictor and nibble."""
    return (
        _bucket_offsets(events, table_bits) + np.divmod(_event_bytes(events), 16)
    ).reshape(-1, len(events))


def bucket_odds(counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts into the quantised log-odds buckets that `predict` reads."""
    tree = np.zeros((len(counts) // BUCKET_SLOTS, 2 * BUCKET_SLOTS), np.float32)
    tree[:, BUCKET_SLOTS:] = counts.reshape(-1, BUCKET_SLOTS)
    for width in (8, 4, 2, 1):
        tree[:, width : 2 * width] = (
            tree[:, 2 * width : 4 * width : 2] + tree[:, 2 * width + 1 : 4 * width : 2]
        )
    odds = (
        np.log((tree[:, 1::2] + 0.2) / (tree[:, ::2] + 0.2)).clip(
            -_MAX_LOGIT, _MAX_LOGIT
        )
        * _STEPS_PER_LOGIT
    )
    odds[:, 0] = np.minimum(np.ceil(np.log2(1 + tree[:, 1]) / 2), _LEVELS - 1)
    return odds.round().astype(np.int16).ravel()


class Predictions(NamedTuple):
    """Mixer inputs per bit and event: predictor logits plus a bias, weight set index, byte tree node and actual bit."""

    logits: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


def predict(events: np.ndarray, odds: np.ndarray, table_bits: int) -> Predictions:
    """Run all predictors. The bit position and the confidence of the two longest contexts select the weight set."""
    buckets = _bucket_offsets(events, table_bits)
    values = _event_bytes(events)
    paths = _NIBBLE_NODES.take(values, axis=2)
    logits = np.ones((_INPUTS, 8, len(events)), np.float32)
    for offsets, row in zip(buckets, logits):
        np.multiply(
            odds.take(offsets[:, None] + paths).reshape(8, -1),
            np.float32(1 / _STEPS_PER_LOGIT),
            out=row,
        )
    confidence = np.repeat(odds[buckets[-2]] * _LEVELS + odds[buckets[-1]], 4, axis=0)
    gates = confidence * 8 + np.arange(8)[:, None]
    return Predictions(
        logits, gates, _BYTE_NODES.take(values, axis=1), _BITS.take(values, axis=1)
    )


@dataclass(frozen=True)
class Mixer:
    """Gated mixing weights and an adaptive probability map (APM) that corrects their output with a curve per node.

    Both are views into the single `parameters` vector, which makes mixers easy to average.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        mixer = cls(
            np.zeros(256 * _KNOTS + _INPUTS * _LEVELS * _LEVELS * 8, np.float32)
        )
        mixer.weights[:-1] = 1 / len(_PREDICTORS)
        return mixer

    @property
    def corrections(self) -> np.ndarray:
        return self.parameters[: 256 * _KNOTS]

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[256 * _KNOTS :].reshape(_INPUTS, -1)

    def cost(self, predictions: Predictions) -> np.ndarray:
        """Return the coding cost of each event, in bits."""
        refined, _, _ = self._refine(self._mix(predictions), predictions)
        error_logits = (refined * (1 - 2 * predictions.bits)).clip(max=60)
        return np.log1p(np.exp(error_logits)).sum(axis=0, dtype=np.float64) / np.log(2)

    def gradient(self, predictions: Predictions) -> np.ndarray:
        """Return the coding cost gradient, from the mixed output for the weights and the refined output for the APM."""
        mixed = self._mix(predictions)
        refined, knots, fraction = self._refine(mixed, predictions)
        grad = Mixer(np.zeros_like(self.parameters))
        error = logistic(mixed) - predictions.bits
        gates = predictions.gates.ravel()
        for weights, logits in zip(grad.weights, predictions.logits):
            weights += np.bincount(gates, (error * logits).ravel(), len(weights))
        error = logistic(refined) - predictions.bits
        for indices, knot_weight in ((knots, 1 - fraction), (knots + 1, fraction)):
            grad.corrections[:] += np.bincount(
                indices.ravel(), (error * knot_weight).ravel(), len(grad.corrections)
            )
        return grad.parameters

    def _mix(self, predictions: Predictions) -> np.ndarray:
        return sum(
            row.take(predictions.gates) * logits
            for row, logits in zip(self.weights, predictions.logits)
        )

    def _refine(
        self, mixed: np.ndarray, predictions: Predictions
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        position = mixed.clip(-_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT
        lower_knot = np.floor(position)
        knots = predictions.nodes * _KNOTS + lower_knot.astype(np.int64)
        fraction = position - lower_knot
        correction = (
            self.corrections.take(knots) * (1 - fraction)
            + self.corrections.take(knots + 1) * fraction
        )
        return mixed + correction, knots, fraction


def _bucket_offsets(events: np.ndarray, table_bits: int) -> np.ndarray:
    """Return the first slot of each bucket, indexed by predictor, nibble and event."""
    buckets = np.empty((len(_PREDICTORS), 2, len(events)), np.int64)
    for offsets, (mask, size_shift), first_bucket in zip(
        buckets, _PREDICTORS, table_bounds(table_bits)
    ):
        for row, context_mask, multiplier in zip(
            offsets, (mask, mask | _HIGH_NIBBLE_MASK), _NIBBLE_MULTIPLIERS
        ):
            hashes = (events | ~np.uint64(context_mask)) * np.uint64(
                multiplier
            ) >> 64 - table_bits + size_shift
            np.multiply(hashes.view(np.int64) + first_bucket, BUCKET_SLOTS, out=row)
    return buckets


def _event_bytes(events: np.ndarray) -> np.ndarray:
    return (events >> 32).view(np.int64) & 0xFF
