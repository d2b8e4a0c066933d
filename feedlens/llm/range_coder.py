"""An adaptive context-mixing range coder for blocks of token ids.

An id's probability is a weighted sum of three predictions:

- orders 2 and 1 predict the id that last followed the same two ids, or the same id, respectively;
- order 0 uses each id's frequency, and reserves a small probability for unseen ids.

The weights are learned by online expectation maximisation, with one weight set per combination of
the two predictors' hit streaks. The model resets for every block, so blocks decode independently.

A block is split into lanes of consecutive ids, which are coded together with vectorised numpy
operations. Each lane has its own range and context, but all lanes update one shared model, which
therefore adapts quickly and fits in the CPU cache. An encoded block stores the number of 32-bit
words in each lane, followed by the words in lane order.
"""

from __future__ import annotations

from itertools import product

import numpy as np

BLOCK_IDS = 1 << 21

# These values define the format: a change to any of them makes stored blocks unreadable.
LANE_IDS = 512
RECOUNT_STEPS = frozenset({1, 2, 4, 8, 16, 32, 64, 128, 256, 384})
REWEIGHT_INTERVAL = 16
PRIOR_BY_STREAK = (0.0, 0.1, 1.0, 12.0)
COUNT_PRIOR = 3.0
HASH_MULTIPLIER = 0x9E3779B1
PAIR_BITS = 16
PAIR_SLOTS = 1 << PAIR_BITS
MAX_SLOTS = 1 << 16
SLOT_BITS = 4

WORD_BITS = 32
FULL_RANGE = (1 << 64) - 1


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode a non-empty array of token ids, each less than `vocab_size`."""
    if not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"ids must lie within the vocabulary of {vocab_size}")
    model = _MixtureModel(len(ids), vocab_size)
    steps, lanes = model.ids.shape
    model.ids[:] = np.pad(ids, (0, steps * lanes - len(ids))).reshape(lanes, steps).T

    words = np.zeros((steps + 2, lanes), np.uint32)
    cursors = np.arange(lanes)
    flat_words = words.ravel()
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, FULL_RANGE, np.uint64)
    for step in range(steps):
        width //= model.predict(step)
        start, size = model.observe(step)
        new_low = low + width * start
        carry_positions = cursors[new_low < low]
        while len(carry_positions):
            carry_positions -= lanes
            flat_words[carry_positions] += 1
            carry_positions = carry_positions[flat_words[carry_positions] == 0]
        low = new_low
        width *= size
        (renorm_lanes,) = (width < 1 << WORD_BITS).nonzero()
        positions = cursors[renorm_lanes]
        lane_low = low[renorm_lanes]
        flat_words[positions], low[renorm_lanes] = (
            lane_low >> WORD_BITS,
            lane_low << WORD_BITS,
        )
        cursors[renorm_lanes] = positions + lanes
        width[renorm_lanes] <<= WORD_BITS
    flat_words[cursors], flat_words[cursors + lanes] = low >> WORD_BITS, low
    word_counts = cursors // lanes + 2
    lane_words = words[: word_counts.max()].T[
        np.arange(word_counts.max()) < word_counts[:, None]
    ]
    return word_counts.astype("<u2").tobytes() + lane_words.astype("<u4").tobytes()


def decode_block(encoded: bytes, length: int, vocab_size: int) -> np.ndarray:
    """Decode a block of `length` token ids."""
    model = _MixtureModel(length, vocab_size)
    steps, lanes = model.ids.shape
    word_counts = np.frombuffer(encoded, "<u2", lanes).astype(np.intp)
    words = np.frombuffer(encoded[2 * lanes :], "<u4")
    cursors = np.cumsum(word_counts) - word_counts + 2
    offset = words[cursors - 2].astype(np.uint64) << WORD_BITS | words[cursors - 1]
    width = np.full(lanes, FULL_RANGE, np.uint64)
    for step in range(steps):
        width //= model.predict(step)
        model.locate(step, (offset // width).astype(np.int32))
        start, size = model.observe(step)
        offset -= width * start
        width *= size
        (renorm_lanes,) = (width < 1 << WORD_BITS).nonzero()
        positions = cursors[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << WORD_BITS | words.take(
            positions, mode="clip"
        )
        cursors[renorm_lanes] = positions + 1
        width[renorm_lanes] <<= WORD_BITS
    return model.ids.T.ravel()[:length]


class _MixtureModel:
    """Probability model kept in sync by encoder and decoder. `ids` is indexed by step and lane.

    Order 0 assigns each id a cumulative frequency interval: first a number of slots for each
    frequent id, then one unit for every id in the vocabulary. An order-1 or order-2 prediction
    widens the predicted id's interval by its weight in units. Each prediction is packed as
    `id * 4 + streak`.
    """

    def __init__(self, length: int, vocab_size: int) -> None:
        lanes = -(-length // LANE_IDS)
        self.ids = np.empty((-(-length // lanes), lanes), np.int32)
        self._counts = np.zeros(vocab_size, np.int64)
        self._counted_steps = 0
        self._guesses = np.zeros(PAIR_SLOTS + vocab_size, np.int32)
        self._slots = np.repeat([[0], [PAIR_SLOTS]], lanes, axis=1)
        self._last_hash = np.zeros(lanes, np.uint32)
        self._prior = np.array(
            [*product(PRIOR_BY_STREAK, PRIOR_BY_STREAK, [COUNT_PRIOR])]
        ).T
        self._weights = self._prior
        self._recount(0)

    def predict(self, step: int) -> np.ndarray:
        """Look up both predictions and their weights, and return each lane's total frequency."""
        if step in RECOUNT_STEPS:
            self._recount(step)
        entries = self._guesses.take(self._slots)
        self._streaks, self._guessed = entries & 3, self._starts.take(entries >> 2)
        self._sets = (self._streaks[0] * 4 + self._streaks[1]).astype(np.intp)
        self._units = self._units_by_set.take(self._sets, axis=1)
        return (self._units[0] + self._units[1] + self._line_units).astype(np.uint64)

    def locate(self, step: int, targets: np.ndarray) -> None:
        """Set `ids[step]` to the ids whose intervals contain `targets`."""
        pred_offsets = targets - self._guessed
        swap_mask = self._guessed[1] - self._guessed[0] >> 31
        pred_offsets[0] -= self._units[1] & swap_mask
        pred_offsets[1] -= self._units[0] & ~swap_mask
        pred_units = np.minimum(pred_offsets & ~(pred_offsets >> 31), self._units)
        base_targets = targets - pred_units[0] - pred_units[1]
        slots = np.maximum(
            base_targets >> SLOT_BITS,
            base_targets - (self._line_units - len(self._line)),
        )
        self._line.take(slots, out=self.ids[step], mode="clip")

    def observe(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the ids at `step`, and return their interval starts and sizes."""
        ids = self.ids[step]
        indices = ids.astype(np.intp)
        base_start = self._starts.take(indices)
        base_size = self._sizes.take(indices)
        hits = (self._guessed == base_start).astype(np.int32)
        hit_units = self._units * hits
        shifts = self._units & self._guessed - base_start >> 31
        start = base_start + shifts[0] + shifts[1]
        size = base_size + hit_units[0] + hit_units[1]
        if step % REWEIGHT_INTERVAL == 1:
            shares = (component / size for component in (*hit_units, base_size))
            sums = [
                np.bincount(self._sets, share, self._prior.shape[1]) for share in shares
            ]
            self._set_weights(self._weights + sums)

        streaks = self._streaks * hits + 1
        self._guesses.put(self._slots, streaks - (streaks >> 2) | ids << 2)
        pair_hash = (self._last_hash + ids.view(np.uint32)) * HASH_MULTIPLIER
        self._slots[0], self._slots[1] = (
            pair_hash >> 32 - PAIR_BITS,
            indices + PAIR_SLOTS,
        )
        self._last_hash = ids.view(np.uint32) * HASH_MULTIPLIER
        return start.astype(np.uint64), size.astype(np.uint64)

    def _recount(self, step: int) -> None:
        """Rebuild order 0 from all ids before `step`, and decay weights halfway to the prior."""
        vocab_ids = np.arange(len(self._counts), dtype=np.int32)
        new_ids = self.ids[self._counted_steps : step].ravel()
        self._counts += np.bincount(new_ids, minlength=len(vocab_ids))
        self._counted_steps, total = step, max(self._counts.sum(), MAX_SLOTS)
        slot_counts = ((self._counts * MAX_SLOTS + total // 2) // total).astype(
            np.int32
        )
        sizes = slot_counts << SLOT_BITS
        ends = np.cumsum(sizes, dtype=np.int32)
        self._line = np.concatenate([vocab_ids.repeat(slot_counts), vocab_ids])
        self._line_units = int(ends[-1]) + len(vocab_ids)
        self._starts = np.where(slot_counts, ends - sizes, ends[-1] + vocab_ids)
        self._sizes = np.maximum(sizes, 1)
        self._set_weights((self._weights + self._prior) / 2)

    def _set_weights(self, weights: np.ndarray) -> None:
        """Store the weights and scale them to frequency units, capped to avoid 31-bit overflow."""
        self._weights = weights
        units = weights[:2] / weights[2] * self._line_units
        self._units_by_set = np.minimum(units, 1 << 28).astype(np.int32)
