"""Vectorized CRC-32C for batches of byte strings. Python has no built-in CRC-32C, and a per-byte loop is too slow."""

import numpy as np

from wardbook.llm.arrays import Ragged, lengths_to_offsets

# The bit-reversed Castagnoli polynomial, and the constant used to mask stored checksums.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_LANE_BYTES = 128


class _Shift:
    """Linear map that advances a CRC register over a run of zero bytes, using one lookup table per 16-bit half."""

    def __init__(self, lookup_tables: np.ndarray):
        self._images = lookup_tables

    @classmethod
    def by_four_bytes(cls) -> "_Shift":
        half_words = np.arange(1 << 16, dtype=np.uint32)
        registers = np.stack([half_words, half_words << 16])
        for _ in range(32):
            registers = (registers >> 1) ^ (registers & 1) * np.uint32(POLYNOMIAL)
        return cls(registers)

    def __call__(self, registers: np.ndarray) -> np.ndarray:
        return self._images[0].take(registers & 0xFFFF) ^ self._images[1].take(
            registers >> 16
        )

    def doubled(self) -> "_Shift":
        return _Shift(self(self._images))


class Crc32c:
    """Splits strings into fixed-size lanes, checksums all lanes at once, then combines each string's lane CRCs."""

    def __init__(self):
        self._shifts = {4: _Shift.by_four_bytes()}

    def _shift(self, zero_bytes: int) -> _Shift:
        if zero_bytes not in self._shifts:
            self._shifts[zero_bytes] = self._shift(zero_bytes // 2).doubled()
        return self._shifts[zero_bytes]

    def of(self, strings: Ragged) -> np.ndarray:
        """Return the checksum of each string. Requires one or more strings, each at least four bytes long."""
        lane_counts = -(-strings.lengths // _LANE_BYTES)
        lane_offsets = lengths_to_offsets(lane_counts)
        # Leading zeros leave a zero register unchanged; inverting the first four bytes emulates the all-ones initial value.
        padded = np.zeros(lane_offsets[-1] * _LANE_BYTES, np.uint8)
        starts = lane_offsets[1:] * _LANE_BYTES - strings.lengths
        for start, string in zip(starts.tolist(), strings.rows(), strict=True):
            padded[start : start + len(string)] = string
        padded[starts[:, None] + np.arange(4)] ^= 0xFF

        registers = np.zeros(lane_offsets[-1], np.uint32)
        for words in np.ascontiguousarray(
            padded.view("<u4").reshape(len(registers), -1).T
        ):
            registers = self._shift(4)(registers ^ words)

        trailing_lanes = (
            np.repeat(lane_offsets[1:], lane_counts) - 1 - np.arange(len(registers))
        )
        for bit in range(int(trailing_lanes.max()).bit_length()):
            lanes_to_shift = np.flatnonzero(trailing_lanes >> bit & 1)
            registers[lanes_to_shift] = self._shift(_LANE_BYTES << bit)(
                registers[lanes_to_shift]
            )
        return ~np.bitwise_xor.reduceat(registers, lane_offsets[:-1])

    def masked(self, strings: Ragged) -> np.ndarray:
        """Return masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
        checksums = self.of(strings)
        return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)
