"""Byte-level BPE encoding and decoding using a compiled token automaton."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame

from factorloom.llm.batches import ID_ONLY, TEXT_EXPR, broadcast, map_column
from factorloom.llm.kernels.token_automaton import TokenAutomaton

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer files map each printable Latin-1 byte to itself, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)


def load_tokenizer(path: str | os.PathLike | None = None) -> TokenAutomaton:
    """Load and compile a ``tokenizer.json`` file, by default the one in the ``TOKENIZER_DIR`` folder.

    Only the driver needs the file. For 50,000 merges the automaton takes 13 MB.
    """
    return _compile_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
            "utf-8"
        )
    )


def encode(
    docs: DataFrame,
    tokenizer: TokenAutomaton,
    keep: Sequence[str] = ID_ONLY,
    and_decode: bool = False,
) -> DataFrame:
    """Encode each full text as ``token_ids``; with ``and_decode``, also return ``decoded`` in the same pass.

    Returns one row per input row. NULL or empty text yields no tokens. Special tokens are recognized
    in the text but never added. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    result_schema = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if and_decode else {}
    )
    method_name = "round_trip" if and_decode else "encode"
    return map_column(
        docs,
        lambda texts: getattr(tokenizer_bc.value, method_name)(texts),
        result_schema,
        keep,
        f"make_valid_utf8({TEXT_EXPR})",
    )


def decode(
    df: DataFrame, tokenizer: TokenAutomaton, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, including special tokens.

    A NULL array yields an empty string, NULL and unknown ids are skipped, and an incomplete UTF-8
    sequence becomes U+FFFD.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    return map_column(
        df,
        lambda ids: tokenizer_bc.value.decode(ids),
        {"decoded": "string"},
        keep,
        "token_ids",
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(definition: str) -> TokenAutomaton:
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return TokenAutomaton(
        {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        },
        [
            (_token_to_bytes(left), _token_to_bytes(right))
            for left, right in merge_pairs
        ],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
