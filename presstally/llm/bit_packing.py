"""Pack fixed-width unsigned integers contiguously, least significant bit first."""

import numpy as np


def bits_needed(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every ID below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack `ids` using `bits` bits each (at most 32). The last byte is zero-padded."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"An id does not fit into {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_bits(
    packed: bytes, bits: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack `count` IDs starting at `bit_offset` as little-endian unsigned 32-bit integers."""
    # Create overlapping 64-bit words, one per byte offset, so each ID fits within a single word.
    words = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=1)
    positions = np.arange(bit_offset, bit_offset + count * bits, bits)
    ids = words[positions >> 3] >> (positions & 7).view(np.uint64)
    return ids.astype("<u4") & np.uint32(2**bits - 1)
