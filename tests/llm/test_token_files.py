import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe import StorageError
from veilframe.llm import vbyte
from veilframe.llm.token_files import read_token_files, write_token_files
from veilframe.llm.tokenizing import Encoder

FRAGMENTS = [*" \n\t 　\u0085'.<1aéя山\U0001f642", " ", " the", "'s", "<|endoftext|>"]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_and_tokenizer() -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(get_tokenizer_path()).read_text(), np.uint16
    ), Tokenizer.from_file(get_tokenizer_path())


def test_vbyte_stores_lengths_in_control_bytes():
    control, data = vbyte.encode(
        np.array([1, 256, 65536, 2**32 - 1, 255]), np.array([5])
    )
    assert control.data.tolist() == [0b11_10_01_00, 0]
    assert data.data.tobytes().hex() == "01" "0001" "000001" "ffffffff" "ff000000"


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1))
def test_vbyte_round_trip(sequences):
    numbers = np.array(sum(sequences, []), np.uint32)
    counts = np.array(list(map(len, sequences)))
    control, data = vbyte.encode(numbers, counts)
    assert vbyte.decode(control.data, data.data, counts).tolist() == numbers.tolist()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder, tokenizer = encoder_and_tokenizer()
    packed = encoder.encode(pa.array(texts)).to_arrow().to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in packed] == expected


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path, name, end_id):
    generator = TextGenerator(11)
    path = str(tmp_path / "tokens")
    documents = [
        *enumerate(generator.prose(8) for _ in range(200)),
        *make_edge_case_documents(generator),
    ]
    generator.shuffle(documents)
    write_token_files(
        create_documents_df(spark, documents),
        path,
        get_tokenizer_path(name),
        end_id,
        shards=4,
    )

    rows = sorted(
        collect_rows(read_token_files(spark, path)), key=lambda row: row["start"]
    )
    offset = 0
    for row in rows:
        row["ids"] = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row.pop("start"), row.pop("n_tokens")) == (offset, len(row["ids"]))
        offset += len(row["ids"])
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    expected = [
        {
            "doc_id": doc_id,
            "ids": [*encode(text or "", add_special_tokens=False).ids, end_id],
        }
        for doc_id, text in documents
    ]
    assert_same_rows(rows, expected)

    sorted_doc_ids = sorted(
        (row["doc_id"] for row in rows), key=lambda n: (n is None, n or 0)
    )
    tokens_table = pq.read_table(f"{path}/tokens")
    assert (
        tokens_table["doc_id"].to_pylist()
        == [row["doc_id"] for row in rows]
        == sorted_doc_ids
    )
    assert sum(map(len, tokens_table["data"].to_pylist())) < 1.5 * offset
    counts = pq.read_table(f"{path}/ranks").sort_by("rank")["count"].to_pylist()
    assert counts == sorted(counts, reverse=True) and sum(counts) == offset


def test_write_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(create_documents_df(spark, []), path, get_tokenizer_path(), 2)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(StorageError, match="exists"):
        write_token_files(create_documents_df(spark, []), path, get_tokenizer_path(), 2)
