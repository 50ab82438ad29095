import hashlib
import os
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm import bpe
from factorloom.llm.kernels.token_automaton import TokenAutomaton
from factorloom.llm.queries import token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_edge_case_documents,
    get_physical_plan,
    read_shared_rows,
)
from tests.support import data_dir, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ast'!-=1 \n\t\r\x00\x1c\x85\xa0é中😀٣",
    "re",
    "ll",
    "the",
    "ing",
    "  ",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def automaton():
    return bpe.load_tokenizer()


def apply_merges_in_order(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        merged = []
        for token in tokens:
            if merged and (merged[-1], token) == pair:
                token = merged.pop() + token
            merged.append(token)
        tokens = merged
    return tokens


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_reference_bpe_for_any_merge_list(index_pairs):
    tokens, merges = [b"a", b"b"], []
    for left, right in index_pairs:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
    tokenizer = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, {}
    )

    texts = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    texts.append("".join(texts))
    for text, token_ids in zip(
        texts, tokenizer.encode(pa.array(texts))["token_ids"].to_pylist(), strict=True
    ):
        assert [vocab[token_id] for token_id in token_ids] == apply_merges_in_order(
            text.encode(), merges
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_matches_tokenizers_library_and_round_trips(automaton, library, texts):
    result = automaton.round_trip(pa.array(texts))
    assert result["token_ids"].to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert result["decoded"].to_pylist() == texts


def test_token_digests_match_tokenizers_library_without_shuffle(spark, library):
    digests_df = token_digests(spark, data_dir("sf0.01"))
    assert "Exchange" not in get_physical_plan(digests_df)
    rows_by_id = by_id(digests_df)
    for doc in read_shared_rows("documents"):
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        assert rows_by_id[doc["doc_id"]][1:] == (
            len(token_ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
        )


def test_encodes_and_decodes_edge_case_documents(spark, automaton, library):
    docs = make_edge_case_documents(spark, ["token_ids", "decoded"])
    encoded_df = bpe.encode(docs, automaton, keep=docs.columns)
    rows_by_id = by_id(bpe.decode(encoded_df, automaton, keep=["doc_id", "token_ids"]))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id][1:] == (
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )
    assert encoded_df.filter("`a.b` = 'unrelated'").count() == docs.count()
    assert bpe.encode(docs.limit(0), automaton).collect() == []


def test_handles_invalid_utf8_and_unknown_token_ids(spark, automaton, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    tokens_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": [0, 1, 2],
                "token_ids": [truncated_ids, [64, None, -1, 999_999], None],
            }
        )
    )
    assert collect_sorted_rows(bpe.decode(tokens_df, automaton)) == [
        (0, library.decode(truncated_ids)),
        (1, "a"),
        (2, ""),
    ]
    # Synthetic byte sequence that isn't valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.encode(invalid_utf8_df, automaton, and_decode=True).first().decoded == "a�b"
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
