"""An adaptive range coder that mixes order-0, order-1 and order-2 predictions of token ids.

Order 0 counts unigrams, order 1 counts bigrams, and order 2 stores a predicted symbol for each
two-symbol context. The order-1 weight grows with the number of observations (Witten and Bell,
1991), and the order-2 weight is learned from its prediction accuracy. The encoder and decoder start
from an empty model and apply identical integer updates, so no statistics are stored. Floats are
used only to speed up division, and give exact integer quotients for values below 2**53.

The input is split into lanes of consecutive symbols. Each lane has its own range coder. All lanes
share one model and advance in lockstep, so each step takes only a few vectorised operations.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scoremill.llm.ranked_keys import RankedKeys
from scoremill.llm.tasks import lengths_to_offsets

MAX_ALPHABET = 1 << 19

# This chunk size keeps the working arrays in the CPU cache.
_SYMBOLS_PER_CHUNK = 1 << 13
# An order-1 entry packs its symbol, interval end and interval start into one integer.
_FIELD_BITS, _FIELD_MASK = 21, 2**21 - 1

# All constants below are part of the encoded format.
_LANE_SYMBOLS = 1024
_ROUND_STEPS = 16
_REMIX_STEPS = (2, 16, 64, *range(128, _LANE_SYMBOLS, 128))
_ORDER_2_SLOTS = 1 << 18

# Orders 0 and 1 share a total frequency of 2**20. The order-2 weight is in units of 1/64.
_BASE_BITS, _WEIGHT_BITS = 20, 6
_BASE = 1 << _BASE_BITS
_WHOLE_WEIGHT = 1 << _WEIGHT_BITS
_TOTAL_BITS = _BASE_BITS + _WEIGHT_BITS
_CONFIDENCE_LEVELS = 4
# Backoff weights from order 1 to order 0, in units of 1/1024. Each has its own order-0 table.
_ORDER_0_SHARES = np.array(
    [1, 4, 12, 28, 56, 96, 144, 208, 288, 384, 496, 608, 736, 880, 1024]
)

_WORD_BITS, _WORD_MASK = 32, 2**32 - 1
_FULL_RANGE, _LEAST_RANGE = 2**63 - 1, 2**31


class _Prediction(NamedTuple):
    """The order-1 row and the order-2 hash slot, predicted symbol and confidence per position."""

    row: np.ndarray
    slot: np.ndarray
    guess: np.ndarray
    confidence: np.ndarray


class _MixingModel:
    """Adaptive context-mixing model.

    Each symbol has an order-1 row with entries for symbol 0 and every observed successor.
    """

    def __init__(self, alphabet_size: int, *, decoding: bool = False):
        self._alphabet = alphabet_size
        self._decoding = decoding
        self._pairs = np.arange(alphabet_size) * alphabet_size
        self._pair_type = np.uint32 if alphabet_size <= 1 << 16 else np.int64
        self._pair_counts = np.zeros(alphabet_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._guesses = np.zeros(
            _ORDER_2_SLOTS, np.min_scalar_type(alphabet_size * _CONFIDENCE_LEVELS)
        )
        self._weights = np.full(_CONFIDENCE_LEVELS, 8, np.int32)
        self._remix()

    def predict(self, prev2: np.ndarray, prev1: np.ndarray) -> _Prediction:
        slot = (prev2 * 40503 + prev1) & (_ORDER_2_SLOTS - 1)
        entry = self._guesses.take(slot).astype(np.int32)
        return _Prediction(prev1, slot, entry >> 2, entry & 3)

    def interval(
        self, prediction: _Prediction, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and width of each symbol's interval in the mixed distribution."""
        start, width = np.empty((2, len(symbol)), np.int32)
        for chunk in _chunk_slices(len(symbol), _SYMBOLS_PER_CHUNK):
            weight = self._weights.take(prediction.confidence[chunk])
            predicted = prediction.guess[chunk]
            low, high = self._bounds(prediction.row[chunk], symbol[chunk])
            start[chunk], width[chunk] = _mix_interval(
                low, high, weight, symbol[chunk], predicted
            )
        return start, width

    def find(
        self, prediction: _Prediction, target: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the symbol, start and width of the interval containing each target value."""
        row = prediction.row.astype(np.int64)
        weight = self._weights.take(prediction.confidence)
        base_weight = _WHOLE_WEIGHT - weight
        predicted_start = self._bounds(row, prediction.guess)[0] * base_weight
        unmixed = np.minimum(
            target, np.maximum(predicted_start, target - (weight << _BASE_BITS))
        )
        base_target = (unmixed / base_weight).astype(np.int32)

        idx = self._by_start.last_not_above(_row_sort_keys(row, base_target, _BASE))
        entry = self._entries.take(idx)
        symbol, (low, high) = (entry >> 2 * _FIELD_BITS).astype(
            np.int32
        ), _entry_bounds(entry)
        # Targets that fall between two order-1 entries back off to order 0.
        (backoff,) = (base_target >= high).nonzero()
        level = self._levels.take(row[backoff])
        cum_freq = self._units_so_far[idx[backoff]]
        order_0_target = self._first_units.take(level) + (
            base_target[backoff] - cum_freq
        )
        cell = self._by_order_0_start.last_not_above(order_0_target)
        symbol[backoff] = cell - level * (self._alphabet + 1)
        low[backoff], high[backoff] = self._cell_bounds(cell, cum_freq)
        return symbol, *_mix_interval(low, high, weight, symbol, prediction.guess)

    def learn(
        self, prediction: _Prediction, symbol: np.ndarray, width: np.ndarray, step: int
    ):
        """Update the model with the symbols and interval widths of the round ending at ``step``."""
        rows = prediction.row.astype(self._pair_type)
        symbols = symbol.astype(self._pair_type)
        self._uncounted.append(rows * self._alphabet + symbols)
        if step in _REMIX_STEPS:
            self._count_pairs()
            self._remix()

        confidence = prediction.confidence
        (hits,) = (symbol == prediction.guess).nonzero()
        hit_confidence = confidence[hits].astype(np.intp)
        # Move each weight towards order 2's mean share of the observed symbols' probability.
        posterior = np.floor(
            (self._weights * 2.0**_TOTAL_BITS)[hit_confidence] / width[hits]
        )
        posterior_sums = np.bincount(
            hit_confidence, posterior, _CONFIDENCE_LEVELS
        ).astype(np.int64)
        trials = np.array(
            [
                np.count_nonzero(confidence == level)
                for level in range(_CONFIDENCE_LEVELS)
            ]
        )
        mean = (posterior_sums + 16 * self._weights) // (trials + 16)
        self._weights = mean.clip(1, _WHOLE_WEIGHT - 1).astype(np.int32)

        # On a miss, decrement the confidence, or replace the prediction if it is already zero.
        replacement = symbol << 2
        decremented = (prediction.guess << 2) + confidence - 1
        entry = replacement + (decremented - replacement) * (confidence > 0)
        entry[hits] = replacement[hits] | np.minimum(
            hit_confidence + 1, _CONFIDENCE_LEVELS - 1
        )
        self._guesses[prediction.slot.astype(np.intp)] = entry.astype(
            self._guesses.dtype
        )

    def _bounds(
        self, row: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's bounds in the combined order-0 and order-1 distribution."""
        idx, found = self._by_pair.find(_row_sort_keys(row, symbol, self._alphabet))
        low, high = _entry_bounds(self._entries.take(idx))
        (backoff,) = (~found).nonzero()
        cell = _row_sort_keys(
            self._levels.take(row[backoff]), symbol[backoff], self._alphabet + 1
        )
        low[backoff], high[backoff] = self._cell_bounds(
            cell, self._units_so_far[idx[backoff]]
        )
        return low, high

    def _cell_bounds(
        self, cell: np.ndarray, cum_freq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return order-0 interval bounds, offset by the cumulative order-1 frequency."""
        return (
            self._order_0.take(cell) + cum_freq,
            self._order_0[1:].take(cell) + cum_freq,
        )

    def _count_pairs(self) -> None:
        pending_pairs, counts = np.unique(
            np.concatenate(self._uncounted), return_counts=True
        )
        pending_pairs = pending_pairs.astype(np.int64)
        idx, found = self._by_pair.find(pending_pairs)
        (existing,), (new,) = found.nonzero(), (~found).nonzero()
        self._pair_counts[idx[existing]] += counts[existing]
        pairs = np.concatenate([self._pairs, pending_pairs[new]])
        order = pairs.argsort(kind="stable")
        self._pairs = pairs[order]
        self._pair_counts = np.concatenate([self._pair_counts, counts[new]])[order]
        self._uncounted = []

    def _remix(self) -> None:
        """Rebuild the order-0 and order-1 tables, giving every symbol a nonzero frequency."""
        counts = self._pair_counts
        freq_budget = _BASE - self._alphabet
        rows = self._pairs // self._alphabet
        symbols = self._pairs - rows * self._alphabet
        totals = np.bincount(symbols, counts, self._alphabet).astype(np.int64)
        # As in an order-1 row, unseen symbols share a weight of twice the distinct symbol count.
        num_distinct = np.count_nonzero(totals)
        pseudocount = 2 * num_distinct // max(1, self._alphabet - num_distinct)
        cum_counts = lengths_to_offsets(
            2 * np.where(totals > 0, totals, pseudocount) + 1
        )
        order_0_mass = freq_budget * _ORDER_0_SHARES >> 10
        order_0 = order_0_mass[:, None] * cum_counts // cum_counts[-1] + np.arange(
            len(cum_counts)
        )
        self._order_0 = order_0.astype(np.int32).ravel()

        (row_starts,) = (symbols == 0).nonzero()
        row_totals = np.add.reduceat(counts, row_starts)
        escape_counts = (
            2 * (np.diff(row_starts, append=len(counts)) - (counts[row_starts] == 0))
            + 1
        )
        level = _ORDER_0_SHARES.searchsorted(
            (escape_counts << 10) // (row_totals + escape_counts)
        )
        self._levels = level

        order_1_mass = freq_budget - order_0_mass[level]
        freq = (
            counts * ((order_1_mass << 32) // np.maximum(row_totals, 1)).take(rows)
            >> 32
        )
        freq[row_starts] += order_1_mass - np.add.reduceat(freq, row_starts)
        cum_freq = freq.cumsum() - lengths_to_offsets(order_1_mass).take(rows)
        cells = (level * len(cum_counts)).take(rows) + symbols
        low, high = self._cell_bounds(cells, cum_freq)
        low -= freq
        self._entries = (symbols << _FIELD_BITS | high) << _FIELD_BITS | low
        self._units_so_far = cum_freq.astype(np.int32)
        self._by_pair = RankedKeys(self._pairs, self._alphabet**2)
        if self._decoding:
            self._by_start = RankedKeys(
                _row_sort_keys(rows, low, _BASE), self._alphabet * _BASE
            )
            self._first_units = lengths_to_offsets(order_0[:, -1] + 1)
            order_0_starts = (self._first_units[:-1, None] + order_0).ravel()
            self._by_order_0_start = RankedKeys(order_0_starts, self._first_units[-1])


def lane_count(num_symbols: int) -> int:
    """Return the number of lanes needed for ``num_symbols`` symbols."""
    return max(1, -(-num_symbols // _LANE_SYMBOLS))


def encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols, returning the 32-bit words in lane order and the word count per lane."""
    grid = _allocate_grid(len(symbols))
    num_steps, num_lanes = grid[2:].shape
    by_lane = np.pad(symbols, (0, num_steps * num_lanes - len(symbols))).reshape(
        num_lanes, num_steps
    )
    for chunk in _chunk_slices(num_lanes, 64):
        grid[2:, chunk] = by_lane[chunk].T
    model = _MixingModel(alphabet_size)
    low = np.zeros(num_lanes, np.int64)
    span = np.full(num_lanes, _FULL_RANGE)
    # Increments to each lane's lower bound between renormalisations. Carries propagate at the end.
    increments = np.zeros((num_steps + 2, num_lanes), np.int64)
    cursor = np.arange(num_lanes)

    for first, stop in _iter_rounds(num_steps):
        prev2, prev1, current = (
            grid[first + row : stop + row].ravel() for row in range(3)
        )
        prediction = model.predict(prev2, prev1)
        starts, widths = model.interval(prediction, current)
        for start, width in zip(
            starts.reshape(-1, num_lanes), widths.reshape(-1, num_lanes), strict=True
        ):
            scale = span >> _TOTAL_BITS
            low += scale * start
            span = scale * width
            (renorm_lanes,) = (span < _LEAST_RANGE).nonzero()
            write_idx = cursor[renorm_lanes]
            increments.ravel()[write_idx] = low[renorm_lanes]
            cursor[renorm_lanes] = write_idx + num_lanes
            low[renorm_lanes] = 0
            span[renorm_lanes] <<= _WORD_BITS
        model.learn(prediction, current, widths, stop)
    increments.put(cursor, low)

    lengths = cursor // num_lanes + 2
    increments = increments[: lengths.max()]
    for word_idx in range(len(increments) - 2, 0, -1):
        increments[word_idx - 1] += increments[word_idx] >> _WORD_BITS
    words = np.vstack(
        [increments[:1] >> _WORD_BITS, increments[:-1] & _WORD_MASK]
    ).astype(np.uint32)
    return words.T[np.arange(len(words)) < lengths[:, None]], lengths


def decode(
    words: np.ndarray, lengths: np.ndarray, num_symbols: int, alphabet_size: int
) -> np.ndarray:
    """Decode ``num_symbols`` symbols from the output of ``encode``."""
    grid = _allocate_grid(num_symbols)
    num_steps, num_lanes = grid[2:].shape
    model = _MixingModel(alphabet_size, decoding=True)
    cursor = lengths_to_offsets(lengths)[:-1] + 1
    code = words[cursor - 1].astype(np.int64) << _WORD_BITS | words[cursor]
    span = np.full(num_lanes, _FULL_RANGE)

    for first, stop in _iter_rounds(num_steps):
        step_results = []
        for step in range(first, stop):
            prediction = model.predict(grid[step], grid[step + 1])
            scale = span >> _TOTAL_BITS
            grid[step + 2], start, width = model.find(
                prediction, _divide_code(code, scale)
            )
            code -= scale * start
            span = scale * width
            (renorm_lanes,) = (span < _LEAST_RANGE).nonzero()
            cursor[renorm_lanes] = read_idx = cursor[renorm_lanes] + 1
            code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[read_idx]
            span[renorm_lanes] <<= _WORD_BITS
            step_results.append((*prediction, width))
        *prediction_fields, widths = map(
            np.concatenate, zip(*step_results, strict=True)
        )
        model.learn(
            _Prediction(*prediction_fields),
            grid[first + 2 : stop + 2].ravel(),
            widths,
            stop,
        )
    return grid[2:].T.ravel()[:num_symbols]


def _allocate_grid(num_symbols: int) -> np.ndarray:
    """Allocate one column per lane and one row per step, after two zero rows of initial context."""
    num_lanes = lane_count(num_symbols)
    return np.zeros((2 + -(-num_symbols // num_lanes), num_lanes), np.int32)


def _row_sort_keys(row: np.ndarray, value: np.ndarray, row_size: int) -> np.ndarray:
    """Build composite keys that sort by row, then by value (a symbol or cumulative frequency)."""
    keys = value.astype(np.int64)
    keys += row.astype(np.int64, copy=False) * row_size
    return keys


def _chunk_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _entry_bounds(entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = entry.astype(np.int32)
    high = (entry >> _FIELD_BITS).astype(np.int32)
    return low & _FIELD_MASK, high & _FIELD_MASK


def _divide_code(code: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Compute ``code // scale`` exactly, using float division for speed.

    The rounded quotient is at most one too high and is corrected afterwards.
    """
    rounded = (code / scale + 0.5).astype(np.int64)
    return (rounded + ((code - rounded * scale) >> 63)).astype(np.int32)


def _mix_interval(
    low: np.ndarray,
    high: np.ndarray,
    weight: np.ndarray,
    symbol: np.ndarray,
    predicted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Mix the order-2 prediction into an order-0/1 interval and return its start and width."""
    base_weight = _WHOLE_WEIGHT - weight
    order_2_mass = weight << _BASE_BITS
    start = low * base_weight + order_2_mass * (symbol > predicted)
    return start, (high - low) * base_weight + order_2_mass * (symbol == predicted)


def _iter_rounds(num_steps: int) -> Iterator[tuple[int, int]]:
    """Iterate over the step ranges between model updates. Early rounds are shorter."""
    boundaries = {1, 2, 4, 8, *range(0, num_steps, _ROUND_STEPS)}
    return pairwise(
        [*sorted(step for step in boundaries if step < num_steps), num_steps]
    )
