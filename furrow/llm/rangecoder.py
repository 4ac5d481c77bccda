"""An adaptive range coder for token ids, in blocks that can be decoded on their own.

The ids of a block are dealt to lanes, each a stretch of consecutive ids with its own coder state,
and all lanes advance together, one id a step. They share one model, which predicts an id from the
last two ids, from the last one, and from how often each id has occurred in the block. The three
predictions are mixed with weights learnt from how often they held before in the same situation:

    P(x) = w2 [x = guess after two ids] + w1 [x = guess after one id] + w0 frequency(x)

After each step the model learns the ids just coded, as the decoder will, so nothing but the coded
ids is stored. All arithmetic is on integers: a block decodes alike on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1 << 15
# Ids must be below this.
MAX_ALPHABET = 1 << 21

_HEADER = struct.Struct("<4sIIII")  # mark, ids, alphabet, lanes, checksum of the ids
_MARK = b"IDS1"
_FREQUENCY_BITS, _WEIGHT_BITS = 22, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_BITS = 18
_STEP_BITS = 7
_TRUST = 7  # the most that a guess is trusted
_SEEN = 32  # weight of one occurrence against that of an id not seen yet
_WORD = np.uint64(16)
_LOW_RANGE = np.uint64(1 << 40)  # a coder whose range is smaller gives out digits first
_ONE = np.uint64(1)


class DamagedBlock(ValueError):
    """A block whose bytes do not give back the ids it was made from."""


class _Guesses:
    """The id that last followed each context, times 8, plus how far it is trusted."""

    def __init__(self, contexts: int):
        self.held = np.zeros(contexts, np.int32)

    def learn(self, context: np.ndarray, held: np.ndarray, right: np.ndarray, fresh: np.ndarray) -> None:
        """`fresh` is what to hold of the ids just coded when they take the place of a guess."""
        trust = held & _TRUST
        wrong = np.where(trust > 1, held - (trust + 1 >> 1), fresh)
        self.held[context] = np.where(right, held + (trust < _TRUST), wrong)


class _Model:
    """What the lanes of one block have in common."""

    def __init__(self, alphabet: int, lanes: int):
        self.after_one, self.after_two = _Guesses(alphabet), _Guesses(1 << _PAIR_BITS)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.counts = np.ones(alphabet, np.int64)
        self.new, self.total = 0, alphabet
        # Per pair of trusts: how often neither guess held, that after one id, that after two.
        self.outcomes = np.tile(np.array([8, 1, 1]), ((_TRUST + 1) ** 2, 1))
        self._rank()
        self._weigh()

    def _rank(self) -> None:
        """Cumulative frequencies, scaled to a fixed total with at least 1 for every id."""
        below = np.concatenate([[0], np.cumsum(self.counts)])
        self.new, self.total, self.starts = 0, int(below[-1]), None
        self.below = below * ((1 << _FREQUENCY_BITS) - len(self.counts)) // self.total + np.arange(len(below))

    def _weigh(self) -> None:
        scaled = self.outcomes[:, 1:] * ((1 << _WEIGHT_BITS) - 16) // self.outcomes.sum(axis=1, keepdims=True)
        self.by_one, self.by_two = scaled[:, 0], scaled[:, 1]

    def predict(self) -> None:
        """The guesses for the next id of every lane, the smaller first, and all weights."""
        self.pair = ((self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 7) & ((1 << _PAIR_BITS) - 1)
        self.held_one, self.held_two = self.after_one.held[self.last], self.after_two.held[self.pair]
        self.one, self.two = (self.held_one >> 3).astype(np.int64), (self.held_two >> 3).astype(np.int64)
        self.situation = (self.held_two & _TRUST) * (_TRUST + 1) + (self.held_one & _TRUST)
        one, two = self.by_one[self.situation], self.by_two[self.situation]
        self.rest = (1 << _WEIGHT_BITS) - one - two
        self.extra_one, self.extra_two = one << _FREQUENCY_BITS, two << _FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id among all ids in ascending order."""
        below = self.below[ids]
        start = self.rest * below + self.extra_one * (self.one < ids) + self.extra_two * (self.two < ids)
        width = self.rest * (self.below[ids + 1] - below) + self.extra_one * (self.one == ids) + self.extra_two * (self.two == ids)
        return start, width

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's target."""
        swap = self.one > self.two
        low, high = np.where(swap, self.two, self.one), np.where(swap, self.one, self.two)
        of_low, of_high = np.where(swap, self.extra_two, self.extra_one), np.where(swap, self.extra_one, self.extra_two)
        after = self.rest * self.below[low + 1] + of_low
        is_low = (target >= self.rest * self.below[low]) & (target < after)
        target = target - of_low * (target >= after)
        after = self.rest * self.below[high + 1] + of_high
        is_high = (target >= self.rest * self.below[high]) & (target < after)
        target = target - of_high * (target >= after)
        other = self._holder(np.minimum(target // self.rest, (1 << _FREQUENCY_BITS) - 1))
        return np.where(is_low, low, np.where(is_high, high, other))

    def _holder(self, sought: np.ndarray) -> np.ndarray:
        """The last id that starts at or below each place in the frequencies."""
        if self.starts is None:
            # The last id at or below every place that is a multiple of a step.
            steps = self.below[:-1] + (1 << _STEP_BITS) - 1 >> _STEP_BITS
            self.starts = np.cumsum(np.bincount(steps, minlength=(1 << _FREQUENCY_BITS - _STEP_BITS) + 1)) - 1
        step = sought >> _STEP_BITS
        low, high = self.starts[step], self.starts[step + 1]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            a, b = low[open_], high[open_]
            middle = a + b + 1 >> 1
            above = self.below[middle] <= sought[open_]
            low[open_], high[open_] = a, b = np.where(above, middle, a), np.where(above, b, middle - 1)
            open_ = open_[a < b]
        return low

    def learn(self, ids: np.ndarray) -> None:
        one, two = self.one == ids, self.two == ids
        fresh = (ids << 3).astype(np.int32) + 1
        self.after_one.learn(self.last, self.held_one, one, fresh)
        self.after_two.learn(self.pair, self.held_two, two, fresh)
        outcome = np.maximum(two * 2, one)
        self.outcomes += np.bincount(self.situation * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        self._weigh()
        np.add.at(self.counts, ids, _SEEN)
        self.new += _SEEN * len(ids)
        if self.new * 16 >= self.total:
            self._rank()
        self.before, self.last = self.last, ids


def _narrow(low: np.ndarray, size: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
    unit = size >> np.uint64(_TOTAL_BITS)
    low += unit * start.astype(np.uint64)
    np.multiply(unit, width.astype(np.uint64), out=size)


def _settled(low: np.ndarray, size: np.ndarray, lanes: np.ndarray | None) -> np.ndarray:
    """Lanes whose leading 16 bits can change no more; ranges too small are cut until they can't."""
    a, n = (low, size) if lanes is None else (low[lanes], size[lanes])
    same = ((a ^ (a + n - _ONE)) >> np.uint64(48)) == 0
    small = ~same & (n < _LOW_RANGE)
    if small.any():
        of = np.flatnonzero(small) if lanes is None else lanes[small]
        size[of] = (~low[of] + _ONE) & (_LOW_RANGE - _ONE)
    ready = np.flatnonzero(same | small)
    return ready if lanes is None else lanes[ready]


def encode_block(ids: np.ndarray, lanes: int = LANES) -> bytes:
    """The ids (below `MAX_ALPHABET`) as one block; no ids give a block too."""
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet = int(ids.max(initial=0)) + 1
    if alphabet > MAX_ALPHABET:
        raise ValueError(f"ids must be below {MAX_ALPHABET}")
    lanes = min(lanes, -(-len(ids) // 64))
    steps = -(-len(ids) // lanes) if lanes else 0
    header = _HEADER.pack(_MARK, len(ids), alphabet, lanes, zlib.crc32(ids))
    if not lanes:
        return header
    dealt = np.zeros(lanes * steps, np.int64)
    dealt[: len(ids)] = ids
    model = _Model(alphabet, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    of, words = [], []
    for now in np.ascontiguousarray(dealt.reshape(lanes, steps).T):
        model.predict()
        _narrow(low, size, *model.interval(now))
        ready = _settled(low, size, None)
        while len(ready):
            of.append(ready)
            words.append(low[ready] >> np.uint64(48))
            low[ready] <<= _WORD
            size[ready] <<= _WORD
            ready = _settled(low, size, ready)
        model.learn(now)
    # Two more digits name a number within the range, whatever is read after them.
    end = (low + np.uint64(2**32 - 1)) >> np.uint64(32)
    of += [np.arange(lanes)] * 2
    words += [end >> _WORD, end & np.uint64(0xFFFF)]
    of = np.concatenate(of).astype(np.uint16 if lanes <= 1 << 16 else np.int64)
    stream = np.concatenate(words).astype("<u2")[np.argsort(of, kind="stable")]
    return header + np.bincount(of, minlength=lanes).astype("<u4").tobytes() + stream.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; `DamagedBlock` when its checksum does not match them."""
    if len(block) < _HEADER.size or block[:4] != _MARK:
        raise DamagedBlock("not a block of ids")
    _, n, alphabet, lanes, checksum = _HEADER.unpack_from(block)
    ids = _decode(block, n, alphabet, lanes) if lanes else np.zeros(0, "<u4")
    if len(ids) != n or zlib.crc32(ids) != checksum:
        raise DamagedBlock("the ids do not match their checksum")
    return ids


def _decode(block: bytes, n: int, alphabet: int, lanes: int) -> np.ndarray:
    streams = _HEADER.size + 4 * lanes
    if not n or not 0 < alphabet <= MAX_ALPHABET or len(block) < streams or len(block) % 2:
        raise DamagedBlock("the header does not fit the block")
    lengths = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u2", offset=streams), np.zeros(4, "<u2")]).astype(np.uint64)
    if lengths.sum() + 4 != len(words):
        raise DamagedBlock("digits are missing")
    at = np.cumsum(lengths) - lengths
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << _WORD) | words[at]
        at += 1
    steps = -(-n // lanes)
    out = np.empty((steps, lanes), np.int64)
    model = _Model(alphabet, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    last_target = np.uint64(2**_TOTAL_BITS - 1)
    for step in range(steps):
        model.predict()
        target = np.minimum((code - low) // (size >> np.uint64(_TOTAL_BITS)), last_target).astype(np.int64)
        now = np.minimum(model.find(target), alphabet - 1)
        out[step] = now
        _narrow(low, size, *model.interval(now))
        ready = _settled(low, size, None)
        while len(ready):
            code[ready] = (code[ready] << _WORD) | words[np.minimum(at[ready], len(words) - 1)]
            at[ready] += 1
            low[ready] <<= _WORD
            size[ready] <<= _WORD
            ready = _settled(low, size, ready)
        model.learn(now)
    return out.T.reshape(-1)[:n].astype("<u4")
