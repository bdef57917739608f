from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_dataframe, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows
from tipsight import CheckFailed
from tipsight.llm import queries
from tipsight.llm.pieces import DEFAULT_MODEL, PieceTokenizer, decode_ids, encode_texts

# UNK, BOS and EOS ids, byte-fallback ids for a space and "é", and whitespace-only pieces.
EDGE_CASE_IDS = [0, 1, 2, 35, 198, 172, 259, 28705]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def tokenizer(spark, model_path):
    return PieceTokenizer.load(spark, model_path)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\r.aethin=-😀語"), max_size=5))
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    expected = [library.encode(text, add_bos=True) for text in texts]
    assert tokenizer.encode(texts, add_bos=True, add_eos=False).to_pylist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_IDS) | st.integers(0, 300))))
def test_decode_matches_sentencepiece(tokenizer, library, rows):
    decoded = tokenizer.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in rows]


def test_mismatch_with_sentencepiece_fails_batch(spark):
    corrupted_tokenizer = PieceTokenizer.load(spark)
    del corrupted_tokenizer._scores["▁the"]
    with pytest.raises(CheckFailed):
        corrupted_tokenizer.encode(
            ["first", "not the first"], add_bos=False, add_eos=False
        )


def test_cache_eviction_does_not_change_results(spark, library, monkeypatch):
    monkeypatch.setattr("tipsight.llm.pieces._MEMO_BYTES", 0)
    evicting_tokenizer = PieceTokenizer.load(spark)
    for text in ["one two", "two three", "four", "one"]:
        assert evicting_tokenizer.encode([text], False, False).to_pylist() == [
            library.encode(text)
        ]
    assert evicting_tokenizer._memo.keys() | evicting_tokenizer._older_memo.keys() == {
        "▁four",
        "▁one",
    }


def test_edge_case_round_trip_matches_sentencepiece(
    odd_docs, odd_rows, no_docs, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            ids,
        )

    encoded_df = queries.tokenise(
        with_conflicting_columns(odd_docs, "ids", "decoded", "_fields")
    )
    expected = [build_expected_row(doc_id, text) for doc_id, text, *_ in odd_rows]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    assert queries.tokenise(no_docs).collect() == []


def test_encode_and_decode_work_as_separate_steps(spark, tokenizer):
    texts = [("  two  spaces\n",), ("ünïcode 🦜",)]
    encoded_df = encode_texts(
        create_dataframe(spark, texts, "text string"), tokenizer, add_bos=True
    )
    edge_case_ids = [None, [5, None], [32000], [-1], []]
    edge_case_df = create_dataframe(spark, list(zip(edge_case_ids)), "ids array<int>")
    decoded_df = decode_ids(encoded_df.select("ids").union(edge_case_df), tokenizer)
    assert collect_sorted_rows(decoded_df, "decoded") == [(None,)] * 4 + [("",), *texts]
