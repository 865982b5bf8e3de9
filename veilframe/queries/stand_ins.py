"""A transformer that runs inside the task, where a client of a remote service would be."""

import base64
import hmac
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa

from veilframe.keys import Key
from veilframe.operators.batches import OpenTransformer, Transformer

ColumnRewrite = Callable[[pa.Array], pa.Array]

_DIGITS_TO_HASH_SIGNS = bytes.maketrans(b"0123456789", b"##########")


def make_column_service(rewrites: Mapping[str, ColumnRewrite]) -> OpenTransformer:
    """A service that rewrites the named columns of each request and returns the others."""

    def transform(request: pa.RecordBatch) -> pa.RecordBatch:
        values = zip(request.schema.names, request.columns)
        replies = [
            rewrites[name](sent) if name in rewrites else sent for name, sent in values
        ]
        return pa.RecordBatch.from_arrays(replies, schema=request.schema)

    @contextmanager
    def open_transformer() -> Iterator[Transformer]:
        yield transform

    return open_transformer


def make_hash_rewrite(key: Key) -> ColumnRewrite:
    secret = key.secret
    return _map_strings(
        lambda text: base64.b64encode(hmac.digest(secret, text, "sha256"))
    )


def make_digit_mask_rewrite() -> ColumnRewrite:
    return _map_strings(lambda text: text.translate(_DIGITS_TO_HASH_SIGNS))


def whole_seconds(times: pa.Array) -> pa.Array:
    micros = times.view(pa.int64()).to_pylist()
    return pa.array(
        [None if at is None else at - at % 1_000_000 for at in micros], times.type
    )


def request_size(values: pa.Array) -> pa.Array:
    return pa.array([len(values)] * len(values), values.type)


def _map_strings(rewrite: Callable[[bytes], bytes]) -> ColumnRewrite:
    def rewrite_all(texts: pa.Array) -> pa.Array:
        results = [
            None if text is None else rewrite(text.encode())
            for text in texts.to_pylist()
        ]
        return pa.array(results, texts.type)

    return rewrite_all
