"""Reversible string pseudonymisation: AES-256-GCM with a nonce derived from the plaintext's HMAC.

Encryption is deterministic, so encrypted columns remain joinable. Tampered values fail to decrypt.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    lit,
    replace,
    substring,
    try_aes_decrypt,
    try_to_binary,
)

from veilframe.functions.columns import text_or_null
from veilframe.functions.hashing import keyed_digest, secret_literal
from veilframe.keys import Key

_NONCE_BYTES = 12


def encrypt(value: Column, key: Key) -> Column:
    """Return the base64-encoded nonce, ciphertext and tag. The output reveals the plaintext length."""
    nonce = substring(keyed_digest(value, key.derive("nonces")), 1, _NONCE_BYTES)
    ciphertext = aes_encrypt(
        value, _derive_cipher_key(key, value), lit("GCM"), iv=nonce
    )
    return text_or_null(value.isNotNull(), replace(base64(ciphertext), lit("\r\n")))


def decrypt(value: Column, key: Key) -> Column:
    """Return the plaintext, or null if the value was not produced by `encrypt` with this key."""
    ciphertext = try_to_binary(value, lit("base64"))
    return try_aes_decrypt(ciphertext, _derive_cipher_key(key, value), lit("GCM")).cast(
        "string"
    )


def _derive_cipher_key(key: Key, value: Column) -> Column:
    return secret_literal(key.derive("encryption").secret, value)
