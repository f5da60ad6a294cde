"""Vectorized masked CRC-32C checksums for batches of messages.

Because a CRC is linear, all messages can be split into short blocks that are processed in parallel.
Each block's remainder is then advanced past the remaining blocks of its message, and the results
are combined with XOR.
"""

from collections.abc import Sequence

import numpy as np

from tastegrid.llm.batches import sizes_to_offsets

# The reflected Castagnoli polynomial, and the offset that TFRecord uses to mask checksums.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
# Four-byte prefix that turns a zero register into all ones, the CRC-32C initial value.
PREAMBLE = bytes.fromhex("54641f64")
BLOCK_BYTES = 64


class Checksummer:
    """Computes CRCs with tables that advance a register by four zero bytes or 1, 2, 4 ... blocks."""

    def __init__(self):
        table = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        for _ in range(32):
            table = (table >> 1) ^ ((table & 1) * np.uint32(POLYNOMIAL))
        shift_tables = [table]
        for _ in range(32):
            shift_tables.append(_advance_registers(shift_tables[-1], shift_tables[-1]))
        self.over_word = table
        self.over_blocks = shift_tables[(BLOCK_BYTES // 4).bit_length() - 1 :]

    def plain(self, messages: Sequence[bytes]) -> np.ndarray:
        """Return the unmasked CRC-32C of each message."""
        # Left-pad messages to whole blocks; leading zeros do not change a zero register.
        padded = [
            bytes((-4 - len(data)) % BLOCK_BYTES) + PREAMBLE + data for data in messages
        ]
        n_blocks = np.array(
            [len(message) // BLOCK_BYTES for message in padded], np.int64
        )
        words = np.frombuffer(b"".join(padded), "<u4").reshape(-1, BLOCK_BYTES // 4)
        registers = np.zeros(len(words), np.uint32)
        for column in words.T:
            registers = _advance_registers(self.over_word, registers ^ column)

        offsets = sizes_to_offsets(n_blocks)
        n_following = np.repeat(offsets[1:], n_blocks) - np.arange(len(words)) - 1
        for bit in range(int(n_following.max(initial=0)).bit_length()):
            active = np.flatnonzero(n_following >> bit & 1)
            registers[active] = _advance_registers(
                self.over_blocks[bit], registers[active]
            )
        return ~np.bitwise_xor.reduceat(registers, offsets[:-1])

    def masked(self, messages: Sequence[bytes]) -> list[int]:
        """Return masked (rotated and offset) CRCs, which stay reliable when data embeds CRCs."""
        crcs = self.plain(messages)
        return ((crcs >> 15 | crcs << 17) + np.uint32(MASK_DELTA)).tolist()


def _advance_registers(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    lanes = registers.astype("<u4", copy=False).view(np.uint8)
    first, second, third, fourth = (
        table[lane].take(lanes[..., lane::4]) for lane in range(4)
    )
    return first ^ second ^ third ^ fourth
