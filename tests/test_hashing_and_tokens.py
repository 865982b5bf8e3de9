import hmac
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tests.support import hashed, get_query_plan, token, collect_column
from veilframe import Key, SettingsError, keyring, read_keyring
from veilframe.functions.cipher import permute_digits, siphash
from veilframe.functions.encryption import decrypt, encrypt
from veilframe.functions.hashing import keyed_digest, keyed_hash, keyed_number
from veilframe.functions.tokens import detokenize, tokenize_digits, tokenize_formatted

# Dummy keys for testing only.
HASH_KEY = Key(b"test-hash-key")
TOKEN_KEY = Key(b"test-token-key")
SECRET = TOKEN_KEY.derive("digit tokens").secret


def apply_to_values(spark, column_fn, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return collect_column(
        df.select(column_fn(F.col("value")).alias("result")), "result"
    )


def permute_texts(texts, secret=SECRET, inverse=False):
    return permute_digits(pa.array(texts, pa.string()), secret, inverse).to_pylist()


# Test cases 1, 2 and 6 of RFC 4231.
@pytest.mark.parametrize(
    ("secret", "message", "digest"),
    [
        (
            b"\x0b" * 20,
            b"Hi There",
            "b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7",
        ),
        (
            b"Jefe",
            b"what do ya want for nothing?",
            "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843",
        ),
        (
            b"\xaa" * 131,
            b"Test Using Larger Than Block-Size Key - Hash Key First",
            "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54",
        ),
    ],
)
def test_digest_is_standard_hmac(spark, secret, message, digest):
    (actual,) = apply_to_values(
        spark, lambda col: keyed_digest(col, Key(secret)), [message], "binary"
    )
    assert actual.hex() == digest


@pytest.mark.parametrize("secret", ["k", "k" * 64, "k" * 65])
def test_keyed_hash_does_not_normalize_or_truncate_input(spark, secret):
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "é",
        "é",
        "🙂",
        "x" * 100_000,
        "x" * 100_000 + "y",
    ]
    actual = apply_to_values(
        spark, lambda col: keyed_hash(col, Key(secret.encode())), texts
    )
    assert actual == [hashed(text, secret) for text in texts]


def test_keyed_number_hashes_integers_as_decimal_strings(spark):
    numbers = [0, -5, 2**63 - 1, -(2**63)]
    digests = (
        hmac.digest(HASH_KEY.secret, str(number).encode(), "sha256")
        for number in numbers
    )
    actual = apply_to_values(
        spark, lambda col: keyed_number(col, HASH_KEY), [*numbers, None], "long"
    )
    assert actual == [*(int(digest.hex()[:15], 16) for digest in digests), None]


def test_pseudonymized_join_key_is_computed_once(spark):
    ids_df = spark.range(10).select(
        when(F.col("id") > 2, F.col("id").cast("string")).alias("id")
    )
    hashed_df = ids_df.select(keyed_hash(F.col("id"), HASH_KEY).alias("id"))
    tokenized_df = ids_df.select(tokenize_digits(F.col("id"), TOKEN_KEY).alias("id"))
    assert get_query_plan(hashed_df.join(ids_df, "id")).count("sha2(") == 2
    assert get_query_plan(tokenized_df.join(ids_df, "id")).count("ArrowEvalPython") == 1


def test_siphash_matches_published_test_vector():
    word = np.frombuffer(bytes(range(8)), "<u8")
    assert siphash(word, bytes(range(16))).tolist() == [0x93F5F5799A932462]


@pytest.mark.parametrize("length", [2, 3, 4, 5])
def test_tokenization_is_reversible_permutation_per_length(length):
    texts = [f"{number:0{length}d}" for number in range(10**length)]
    tokens = permute_texts(texts)
    assert sorted(tokens) == texts
    assert permute_texts(tokens, inverse=True) == texts


@pytest.mark.parametrize("length", [5, 9, 24])
def test_sequential_inputs_produce_uncorrelated_tokens(length):
    texts = [f"{number:0{length}d}" for number in range(10_000)]
    tokens = permute_texts(texts)
    for position in range(length):
        digit_counts = Counter(token_value[position] for token_value in tokens)
        assert len(digit_counts) == 10 and max(digit_counts.values()) < 1150
    assert np.mean([a < b for a, b in zip(tokens, tokens[1:])]) == pytest.approx(
        0.5, abs=0.02
    )
    assert (
        sum(a == b for a, b in zip(tokens, permute_texts(texts, secret=b"k" * 16))) <= 2
    )


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("0123456789+- /:é🙂５\n", max_size=40)),
    st.integers(0, 3),
)
def test_vectorized_cipher_matches_scalar_reference(texts, offset):
    def compute_expected_token(text):
        digits = token(re.sub("[^0-9]", "", text or ""))
        digit_iter = iter(digits or "")
        return digits and re.sub("[0-9]", lambda _: next(digit_iter), text)

    batch = pa.array(texts, pa.string()).slice(min(offset, len(texts)))
    assert permute_digits(batch, SECRET).to_pylist() == list(
        map(compute_expected_token, texts[offset:])
    )


def test_tokenize_digits_returns_null_for_invalid_input(spark):
    invalid_values = [None, "", "7", "1" * 25, "12a", " 12", "12\n", "１２", "-12"]
    actual = apply_to_values(
        spark, lambda col: tokenize_digits(col, TOKEN_KEY), ["00007", *invalid_values]
    )
    assert actual == [token("00007"), *[None] * len(invalid_values)]


def test_formatted_tokens_round_trip(spark):
    # Synthetic phone numbers.
    phones = ["+999 123-456", "(999)123456", "é0🙂0"]

    def round_trip(col):
        return detokenize(tokenize_formatted(col, TOKEN_KEY), TOKEN_KEY)

    assert apply_to_values(spark, round_trip, phones) == phones


def test_encryption_is_deterministic_and_authenticated(spark):
    texts = [None, "", "Ann", "Ann", "ann", "é🙂" * 500]
    ciphertexts = apply_to_values(spark, lambda col: encrypt(col, HASH_KEY), texts)
    assert (
        ciphertexts[0] is None
        and ciphertexts[2] == ciphertexts[3]
        and len(set(ciphertexts)) == 5
    )
    assert all(
        re.fullmatch("[A-Za-z0-9+/=]{40,}", ciphertext)
        for ciphertext in ciphertexts[1:]
    )

    corrupted = ["not base64!", "QUJD", ciphertexts[2][:20] + ciphertexts[4][20:]]
    decrypted = apply_to_values(
        spark, lambda col: decrypt(col, HASH_KEY), ciphertexts + corrupted
    )
    assert decrypted == texts + [None] * 3
    assert (
        apply_to_values(spark, lambda col: decrypt(col, TOKEN_KEY), ciphertexts)
        == [None] * 6
    )


def test_keyring_redacts_secrets_and_rejects_empty_keys():
    assert "test-hash-key" not in repr(keyring(hash="test-hash-key"))
    with pytest.raises(SettingsError):
        keyring(hash="")


def test_read_keyring_preserves_bytes_and_skips_hidden_files(tmp_path):
    (tmp_path / "hash").write_bytes(b"made-up\n")
    (tmp_path / ".hidden").write_bytes(b"ignored")
    assert read_keyring(str(tmp_path)) == {"hash": Key(b"made-up\n")}
