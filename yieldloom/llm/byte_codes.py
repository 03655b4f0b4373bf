"""Variable-length encoding of 32-bit integers with separate control bytes (Stream VByte; Lemire et al., 2018).

Each control byte encodes the lengths of four integers, the first in its two lowest bits. The data stream holds their
low bytes, little-endian. Since lengths are stored separately, decoding takes one table lookup per control byte.
"""

import numpy as np

GROUP_SIZE = 4

# Number of data bytes for each two-bit length code.
CODE_BYTES = np.array([0, 1, 2, 4])

# Lookup tables by control byte: which of the group's 16 bytes are stored in the data stream, and their count.
_CODES = np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3
STORED_BYTE_MASKS = (np.arange(4) < CODE_BYTES[_CODES][..., None]).reshape(
    256, 4 * GROUP_SIZE
)
DATA_LENGTHS = STORED_BYTE_MASKS.sum(axis=1, dtype=np.uint8)


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as control bytes and data bytes. The input length must be a multiple of four."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    codes = sum(
        (numbers >= 1 << 8 * int(n_bytes)).view(np.uint8) for n_bytes in CODE_BYTES[:-1]
    )
    control = sum(
        codes[position::GROUP_SIZE] << 2 * position for position in range(GROUP_SIZE)
    )
    return control, numbers.view(np.uint8).compress(
        STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_numbers(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the data stream into four unsigned integers per control byte."""
    padded_bytes = np.zeros(4 * GROUP_SIZE * len(control), np.uint8)
    padded_bytes[np.flatnonzero(STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded_bytes.view("<u4")
