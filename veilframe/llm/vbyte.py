"""Variable-byte integer encoding with separate control and data streams.

Each control byte describes four integers with two bits each, least significant bits first. The
two bits say whether the integer takes one, two, three or four little-endian data bytes (Lemire,
Kurz and Rupp, "Stream VByte", 2018). Each sequence is zero-padded to a multiple of four.
"""

import numpy as np

from veilframe.llm.texts import Texts, counts_to_offsets, places

# For each control byte, a mask of which of the 16 bytes in its four 32-bit integers are stored.
_STORED_BYTE_MASKS = np.array(
    [
        [byte % 4 <= control >> byte // 4 * 2 & 3 for byte in range(16)]
        for control in range(256)
    ]
)
_DATA_BYTES = _STORED_BYTE_MASKS.sum(axis=1)


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[Texts, Texts]:
    """Encode concatenated sequences with lengths `counts` into control bytes and data bytes."""
    group_offsets, padded_indices = _layout(counts)
    padded = np.zeros(4 * group_offsets[-1], "<u4")
    padded[padded_indices] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[slot::4] << 2 * slot for slot in range(4))
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    return Texts(control, group_offsets), Texts(
        data, counts_to_offsets(_DATA_BYTES.take(control))[group_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode concatenated sequences into a flat integer array, dropping the padding."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4").take(_layout(counts)[1])


def _layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's offset in groups of four and each value's index in the padded array."""
    group_offsets = counts_to_offsets((counts + 3) >> 2)
    return group_offsets, (4 * group_offsets[:-1]).repeat(counts) + places(counts)
