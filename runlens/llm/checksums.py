"""Vectorised computation of the masked CRC-32C checksums used in record files."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The reflected Castagnoli polynomial, and the constant that masking adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_ALL_ONES = 0xFFFFFFFF
_STRIP_BYTES = 256


class Crc32c:
    """Splits messages into fixed-size strips, checksums them as a batch and combines the results.

    The CRC is linear, and leading zero bytes have no effect on a zeroed register. Each message is
    therefore given a four-byte prefix that initialises the register, then left-padded with zeros.
    """

    def __init__(self) -> None:
        half_words = np.arange(1 << 16, dtype=np.uint32)
        registers = np.stack([half_words, half_words << 16])
        prefix = _ALL_ONES
        for _ in range(32):
            registers = (registers >> 1) ^ ((registers & 1) * np.uint32(_POLYNOMIAL))
            prefix = (prefix ^ _POLYNOMIAL) << 1 | 1 if prefix >> 31 else prefix << 1
        self._low, self._high = registers
        self._opening = prefix.to_bytes(4, "little")

        shift_tables = np.arange(256, dtype=np.uint32) << np.array(
            [[0], [8], [16], [24]], np.uint32
        )
        for _ in range(_STRIP_BYTES // 4):
            shift_tables = self._advance(shift_tables)
        self._past_a_strip = shift_tables.tolist()

    def plain(self, messages: Sequence[bytes]) -> list[int]:
        """Return the unmasked checksum of each message."""
        prefixed = (self._opening + message for message in messages)
        padded = [bytes(-len(message) % _STRIP_BYTES) + message for message in prefixed]
        words = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _STRIP_BYTES // 4)
        registers = np.zeros(len(words), np.uint32)
        for column in words.T:
            registers = self._advance(registers ^ column)

        strip_crcs, (t0, t1, t2, t3), checksums = (
            iter(registers.tolist()),
            self._past_a_strip,
            [],
        )
        for message in padded:
            crc = 0
            for _ in range(len(message) // _STRIP_BYTES):
                crc = (
                    t0[crc & 255]
                    ^ t1[crc >> 8 & 255]
                    ^ t2[crc >> 16 & 255]
                    ^ t3[crc >> 24]
                )
                crc ^= next(strip_crcs)
            checksums.append(crc ^ _ALL_ONES)
        return checksums

    def masked(self, messages: Sequence[bytes]) -> list[bytes]:
        """Return each checksum in its stored form, masked so that it can itself be checksummed."""
        rotated = (crc >> 15 | crc << 17 for crc in self.plain(messages))
        return [
            ((crc + _MASK_DELTA) & _ALL_ONES).to_bytes(4, "little") for crc in rotated
        ]

    def _advance(self, registers: np.ndarray) -> np.ndarray:
        return self._low.take(registers & 0xFFFF) ^ self._high.take(registers >> 16)
