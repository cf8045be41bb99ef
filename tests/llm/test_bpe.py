"""Test rank-array BPE against the `tokenizers` library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jetstrata.llm.bpe import (
    DEFAULT_VOCABULARY,
    decode,
    encode,
    load_vocabulary,
    detokenize,
    tokenize,
)
from tests.compare import rows
from tests.llm.texts import make_documents_df, generate_text, table, with_edge_case_rows

PIECES = [
    *"' s t re ve m ll d S a the 1 ² é 字 😀 . <| endoftext |> <|endoftext|>".split()
]
PIECES += [" ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "\0", "\u088f", "\U000105c0"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=2), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    )


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1))
def test_batch_tokenization_matches_reference(vocabulary, library, texts):
    ids = tokenize(pa.array(texts), vocabulary)
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert detokenize(ids, vocabulary).to_pylist() == [text.encode() for text in texts]


def test_edge_case_combinations_match_reference(vocabulary, library):
    texts = [
        a + b + c + d
        for a in PIECES
        for b in PIECES
        for c in "' \n"
        for d in ("", "s", "ll")
    ]
    expected = [encoded.ids for encoded in library.encode_batch(texts)]
    assert tokenize(pa.array(texts), vocabulary).to_pylist() == expected


def test_encode_decode_round_trip(spark, vocabulary, library):
    long_words = [
        "a" * 128,
        "a" * 129,
        "=" * 50_001,
        " " * 999,
        generate_text(2, 3000).replace(" ", ""),
    ]
    input_rows = with_edge_case_rows(
        [generate_text(1, 50), generate_text(3, 60_000), *long_words]
    )
    encoded_df = encode(make_documents_df(spark, input_rows), vocabulary)
    expected = [(doc_id, library.encode(text or "").ids) for doc_id, text in input_rows]
    assert sorted(rows(encoded_df), key=str) == sorted(expected, key=str)
    texts = [(doc_id, text or "") for doc_id, text in input_rows]
    assert sorted(rows(decode(encoded_df, vocabulary)), key=str) == sorted(
        texts, key=str
    )


def test_decoding_invalid_ids_matches_reference(spark, vocabulary, library):
    id_lists = [[447, 64], [50256, 99_999], [172, 253, 246], []]
    input_rows = enumerate([*id_lists, None, [None, 64]])
    encoded_df = table(spark, input_rows, "doc_id long, token_ids array<int>")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert rows(decode(encoded_df, vocabulary)) == list(enumerate([*expected, "", "a"]))


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
