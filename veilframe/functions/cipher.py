"""A keyed permutation of digit strings, vectorised over Arrow batches.

Uses a ten-round Feistel network over two decimal halves (Bellare, Ristenpart, Rogaway and
Stegers, "Format-Preserving Encryption", 2009) whose round function is SipHash-2-4 (Aumasson and
Bernstein, 2012). This is pseudonymisation, not certified encryption: it is not NIST FF1, and
short inputs have few possible tokens.

Implemented in NumPy because the same network using Spark's built-in sha2 is over five times slower.
"""

import numpy as np
import pyarrow as pa

MIN_DIGITS = 2
MAX_DIGITS = 24
FEISTEL_ROUNDS = 10

# SipHash's initial state: the ASCII text "somepseudorandomlygeneratedbytes".
_SIPHASH_STATE = (
    0x736F6D6570736575,
    0x646F72616E646F6D,
    0x6C7967656E657261,
    0x7465646279746573,
)
_POWERS_OF_TEN = 10 ** np.arange(MAX_DIGITS // 2 + 1, dtype=np.uint64)
_ASCII_ZERO = ord("0")


def permute_digits(texts: pa.Array, secret: bytes, inverse: bool = False) -> pa.Array:
    """Tokenize the ASCII digits in each string, leaving all other characters unchanged.

    Strings with too few or too many digits return null. ASCII digits are single bytes in UTF-8,
    so the batch's byte buffer is processed without decoding it.
    """
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, filled.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]

    positions = np.flatnonzero(data - _ASCII_ZERO < 10)
    counts = np.diff(np.searchsorted(positions, offsets))
    is_valid = (counts >= MIN_DIGITS) & (counts <= MAX_DIGITS)
    if is_valid.any():
        positions = positions[np.repeat(is_valid, counts)]
        data[positions] = (
            _permute(data[positions] - _ASCII_ZERO, counts[is_valid], secret, inverse)
            + _ASCII_ZERO
        )

    buffers = [np.packbits(is_valid, bitorder="little"), offsets, data]
    tokens = pa.Array.from_buffers(
        filled.type, len(filled), [pa.py_buffer(b) for b in buffers]
    )
    return tokens.cast(texts.type)


def _permute(
    digits: np.ndarray, counts: np.ndarray, secret: bytes, inverse: bool
) -> np.ndarray:
    """Apply the Feistel network to concatenated digit strings whose lengths are in `counts`."""
    widths = np.column_stack([counts // 2, counts - counts // 2]).ravel()
    end_offsets = np.cumsum(widths)
    place_values = _POWERS_OF_TEN[
        np.repeat(end_offsets, widths) - 1 - np.arange(len(digits))
    ]
    halves = (
        np.add.reduceat(digits * place_values, end_offsets - widths)
        .reshape(-1, 2)
        .T.copy()
    )
    moduli = _POWERS_OF_TEN[widths].reshape(-1, 2).T
    lengths = counts.astype(np.uint64)

    for round_index in (
        reversed(range(FEISTEL_ROUNDS)) if inverse else range(FEISTEL_ROUNDS)
    ):
        side = round_index % 2
        modulus = moduli[side]
        round_output = (
            siphash(halves[1 - side] << 16 | lengths << 8 | round_index, secret)
            % modulus
        )
        halves[side] = (
            halves[side] + (modulus - round_output if inverse else round_output)
        ) % modulus
    return np.repeat(halves.T.ravel(), widths) // place_values % 10


def siphash(words: np.ndarray, secret: bytes) -> np.ndarray:
    """Compute SipHash-2-4 of each 64-bit word (eight little-endian bytes) with a 16-byte key."""
    key = np.frombuffer(secret, "<u8", 2).tolist()
    state = [
        np.full_like(words, constant ^ key[i % 2])
        for i, constant in enumerate(_SIPHASH_STATE)
    ]
    for block in (words, np.uint64(8 << 56)):
        state[3] ^= block
        _apply_sip_rounds(*state, times=2)
        state[0] ^= block
    state[2] ^= 0xFF
    _apply_sip_rounds(*state, times=4)
    return state[0] ^ state[1] ^ state[2] ^ state[3]


def _apply_sip_rounds(
    v0: np.ndarray, v1: np.ndarray, v2: np.ndarray, v3: np.ndarray, times: int
) -> None:
    for _ in range(times):
        for acc, operand, bits in (
            (v0, v1, 13),
            (v2, v3, 16),
            (v0, v3, 21),
            (v2, v1, 17),
        ):
            acc += operand
            _rotate_left(operand, bits)
            operand ^= acc
            if operand is v1:
                _rotate_left(acc, 32)


def _rotate_left(words: np.ndarray, bits: int) -> None:
    high_bits = words >> (64 - bits)
    words <<= bits
    words |= high_bits
