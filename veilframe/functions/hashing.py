"""HMAC-SHA-256 (RFC 2104) implemented with Spark built-ins, so hashing runs in generated code."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    concat,
    conv,
    get,
    least,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from veilframe.functions.columns import text_or_null
from veilframe.keys import Key

# SHA-256 block size and the HMAC padding bytes (ipad and opad).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

NUMBER_BITS = 60


def derive_padded_keys(key: Key) -> tuple[bytes, bytes]:
    """Return the HMAC inner and outer padded keys. Both are as sensitive as the key itself."""
    secret = key.secret
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    block = secret.ljust(_BLOCK_BYTES, b"\0")
    return bytes(byte ^ _INNER_PAD for byte in block), bytes(
        byte ^ _OUTER_PAD for byte in block
    )


def secret_literal(secret: bytes, input_col: Column) -> Column:
    """Return a binary literal hidden from physical plans, for use with a string or binary column.

    Spark writes plan nodes to its event log unredacted. It prints binary literals in full unless
    they are inside an array. An index that depends on `input_col` stops constant folding from
    unwrapping the array.
    """
    return get(array(lit(secret)), least(octet_length(input_col), lit(0)))


def _hmac_hex_digest(value: Column, key: Key) -> Column:
    inner_key, outer_key = (
        secret_literal(block, value) for block in derive_padded_keys(key)
    )
    inner_digest = sha2(concat(inner_key, value.cast("binary")), 256)
    return sha2(concat(outer_key, unhex(inner_digest)), 256)


def keyed_digest(value: Column, key: Key) -> Column:
    """Return the 32-byte HMAC of a binary value or of a string's exact UTF-8 encoding."""
    return unhex(_hmac_hex_digest(value, key))


def keyed_hash(value: Column, key: Key) -> Column:
    """Return the HMAC as a 44-character base64 pseudonym, reproducible in any system with the key."""
    return text_or_null(value.isNotNull(), base64(keyed_digest(value, key)))


def keyed_number(value: Column, key: Key) -> Column:
    """Return the first 60 bits of the HMAC of a value's string form, as a non-negative BIGINT."""
    hex_prefix = substring(
        _hmac_hex_digest(value.cast("string"), key), 1, NUMBER_BITS // 4
    )
    return conv(hex_prefix, 16, 10).cast("long")
