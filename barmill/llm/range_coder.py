"""An adaptive, context-mixing range coder for blocks of token ids.

Three predictions are mixed for each id: the frequencies of all ids so far (order 0), and the id predicted from
the previous id (order 1) and from the previous two ids (order 2). The mixing weights are also adaptive.
Every block starts from an empty model, so blocks are encoded and decoded independently.

A block is split into lanes that advance in lockstep and share the model, so each NumPy call handles thousands of ids.
Integer-only arithmetic makes the output identical on every machine. The block layout (little-endian) is:

    "IDS1" | number of ids | size of the alphabet field | CRC-32 of the ids     4 bytes each
    alphabet: a zlib-compressed bitmap of the ids that occur
    each lane's first 8 bytes of code
    4-byte code words, in the order the lanes consume them
    CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from barmill.llm.arrays import sizes_to_offsets

MAGIC = b"IDS1"
HEADER = "<4sIII"
HEADER_BYTES = 16
CHECKSUM_BYTES = 4
ID_LIMIT = 1 << 21
LANE_IDS = 512

WEIGHT_BITS = 10
ORDER_2_BITS = 17
# Each context's prediction has a confidence from 0 to 3. The pair of confidences selects the mixing weights.
CONFIDENCES = 4
# Frequencies and weights are recomputed after steps 1, 2, 4 and so on, and then at this interval.
REFRESH_STEPS = 64
# The few weights need far less data than the frequencies, so their statistics are sampled at this interval.
CREDIT_STEPS = 8


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids in the range `[0, ID_LIMIT)` into one self-contained block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < ID_LIMIT:
        raise ValueError(f"Ids must lie between 0 and {ID_LIMIT - 1}")
    is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_present[ids] = True
    alphabet = zlib.compress(np.packbits(is_present))
    block = (
        struct.pack(
            HEADER,
            MAGIC,
            len(ids),
            len(alphabet),
            zlib.crc32(np.ascontiguousarray(ids, "<u4")),
        )
        + alphabet
    )
    if len(ids):
        symbols = np.zeros(_lane_layout(len(ids)), np.int32)
        symbols.reshape(-1)[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[
            ids
        ]
        block += _encode(np.ascontiguousarray(symbols.T), np.count_nonzero(is_present))
    return block + _checksum(block)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 ids. Raises `CorruptBlockError` on a checksum mismatch."""
    body = block[:-CHECKSUM_BYTES]
    if (
        len(body) < HEADER_BYTES
        or not body.startswith(MAGIC)
        or not block.endswith(_checksum(body))
    ):
        raise CorruptBlockError("The block's bytes don't match their checksum")
    _, count, alphabet_size, checksum = struct.unpack_from(HEADER, body)
    code_start = HEADER_BYTES + alphabet_size
    bitmap = np.frombuffer(zlib.decompress(body[HEADER_BYTES:code_start]), np.uint8)
    ids = alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    if count:
        ids = alphabet[
            _decode(body[code_start:], *_lane_layout(count), len(alphabet)).T.reshape(
                -1
            )[:count]
        ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids don't match their checksum")
    return ids


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(CHECKSUM_BYTES, "little")


def _lane_layout(count: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = -(-count // LANE_IDS)
    return n_lanes, -(-count // n_lanes)


def _encode(steps: np.ndarray, alphabet_size: int) -> bytes:
    """Narrow each lane's range step by step, then sum the offsets in reverse order.

    Summing in reverse propagates every carry before its word is written.
    """
    model = _ContextMixer(alphabet_size, steps.shape[1])
    width = np.full(steps.shape[1], 2**64 - 1, np.uint64)
    history = []
    for symbols in steps:
        model.predict()
        start, size = model.learn(symbols)
        unit = width >> model.total_bits
        width = unit * size
        history.append((unit * start, _renormalize(width)))

    code, words = np.zeros_like(width), []
    for offset, renormalized_lanes in reversed(history):
        lane_codes = code[renormalized_lanes]
        words.append(lane_codes.astype("<u4"))
        code[renormalized_lanes] = lane_codes >> 32
        code += offset
    return code.astype("<u8").tobytes() + np.concatenate(words[::-1]).tobytes()


def _decode(data: bytes, n_lanes: int, n_steps: int, alphabet_size: int) -> np.ndarray:
    model = _ContextMixer(alphabet_size, n_lanes)
    code = np.frombuffer(data, "<u8", n_lanes).copy()
    words = np.frombuffer(data, "<u4", offset=8 * n_lanes)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    steps = np.empty((n_steps, n_lanes), np.int32)
    for symbols in steps:
        model.predict()
        unit = width >> model.total_bits
        symbols[:] = model.symbol_at((code // unit).view(np.int64))
        start, size = model.learn(symbols)
        code -= unit * start
        width = unit * size
        renormalized_lanes = _renormalize(width)
        code[renormalized_lanes] = (
            code[renormalized_lanes] << 32 | words[: len(renormalized_lanes)]
        )
        words = words[len(renormalized_lanes) :]
    return steps


def _renormalize(width: np.ndarray) -> np.ndarray:
    """Shift widths below 2**32 left by 32 bits, in place, and return the indices of those lanes."""
    lanes = np.flatnonzero(width < 2**32)
    width[lanes] <<= 32
    return lanes


class _ContextMixer:
    """The probability model shared by all lanes. Two-row arrays hold order 1 and order 2.

    A symbol's probability is `base_weight` times its order-0 frequency, plus the `bonus` of each order that
    predicts it, all divided by `2 ** total_bits`.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self.alphabet_size = int(alphabet_size)
        self.frequency_bits = min(self.alphabet_size.bit_length() + 5, 32 - WEIGHT_BITS)
        self.total_bits = self.frequency_bits + WEIGHT_BITS
        self.counts = np.zeros(alphabet_size, np.int64)
        # Each order's contribution to the probability of recent symbols, per pair of confidences.
        self.credits = np.full((3, CONFIDENCES**2), 1 << WEIGHT_BITS)
        self.guesses = np.zeros(alphabet_size + (1 << ORDER_2_BITS), np.int32)
        self.confidences = np.zeros(len(self.guesses), np.int8)
        self.contexts = np.repeat([[0], [alphabet_size]], n_lanes, axis=1)
        self.step, self.recent = 0, []
        self._refresh()

    def predict(self) -> None:
        """Look up the predicted symbols and mixing weights for each lane's contexts."""
        self.guess, self.confidence = self.guesses.take(
            self.contexts
        ), self.confidences.take(self.contexts)
        self.situation = self.confidence[0] * CONFIDENCES + self.confidence[1]
        weights = self.weights.take(self.situation, axis=1)
        self.base_weight, self.bonus = weights[0], weights[1:]

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point: subtract the bonuses, then do an order-0 lookup."""
        if self.symbol_of is None:
            self.symbol_of = np.repeat(
                np.arange(self.alphabet_size, dtype=np.int32), self.frequencies
            )
        bonus_starts = self.cumulative.take(self.guess) * self.base_weight
        in_order = self.guess[0] <= self.guess[1]
        bonus_starts[0] += self.bonus[1] * ~in_order
        bonus_starts[1] += self.bonus[0] * in_order
        bonus_below = np.minimum(np.maximum(point - bonus_starts, 0), self.bonus)
        return self.symbol_of.take(
            (point - bonus_below[0] - bonus_below[1]) // self.base_weight
        )

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the symbols, and return the start and size of their intervals before the update."""
        index = symbols.astype(np.int64)
        hit = self.guess == symbols
        bonus_below = self.bonus * (self.guess < symbols)
        hit_bonus = self.bonus * hit
        start = (
            self.base_weight * self.cumulative.take(index)
            + bonus_below[0]
            + bonus_below[1]
        )
        size = (
            self.base_weight * self.frequencies.take(index)
            + hit_bonus[0]
            + hit_bonus[1]
        )

        # A prediction is replaced only once its confidence drops to 0. If lanes share a context, the last write wins.
        hit = hit.view(np.int8)
        contexts = self.contexts.reshape(-1)
        self.guesses[contexts] = (
            self.guess + (symbols - self.guess) * (self.confidence == 0)
        ).reshape(-1)
        self.confidences[contexts] = (
            (self.confidence + 2 * hit - 1).clip(0, CONFIDENCES - 1).reshape(-1)
        )
        pair_hash = (self.contexts[0] * ID_LIMIT + index).view(
            np.uint64
        ) * 0x9E3779B97F4A7C15
        self.contexts[1] = (pair_hash >> 64 - ORDER_2_BITS).view(
            np.int64
        ) + self.alphabet_size
        self.contexts[0] = index

        self.recent.append(index)
        self.step += 1
        should_refresh = self.step % REFRESH_STEPS == 0 or self.step.bit_count() == 1
        if should_refresh or self.step % CREDIT_STEPS == 0:
            for credits, contribution in zip(
                self.credits, (size - hit_bonus[0] - hit_bonus[1], *hit_bonus)
            ):
                np.add.at(
                    credits, self.situation, (contribution << WEIGHT_BITS) // size
                )
        if should_refresh:
            self.counts += np.bincount(
                np.concatenate(self.recent), minlength=self.alphabet_size
            )
            self.recent = []
            self._refresh()
        return start.view(np.uint64), size.view(np.uint64)

    def _refresh(self) -> None:
        smoothed = 4 * self.counts + 1
        total = 1 << self.frequency_bits
        self.frequencies = 1 + smoothed * (total - self.alphabet_size) // smoothed.sum()
        self.frequencies[np.argmax(smoothed)] += total - self.frequencies.sum()
        self.cumulative, self.symbol_of = sizes_to_offsets(self.frequencies), None

        context_weights = 1 + self.credits[1:] * (
            (1 << WEIGHT_BITS) - 3
        ) // self.credits.sum(axis=0)
        self.credits -= self.credits // 2
        self.weights = np.vstack(
            [(1 << WEIGHT_BITS) - context_weights.sum(axis=0), context_weights * total]
        )
