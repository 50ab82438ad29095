import math
import zlib
from collections import Counter

import numpy as np
import pytest

from factorloom.llm.kernels.log_bloom import Codebook, LogBloomFilter, build_shard
from factorloom.llm.language_model import (
    ModelSettings,
    score_texts,
    train_language_model,
)
from factorloom.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    split_words,
)
from tests.support import assert_tables_equal, data_dir

END_TOKEN = object()


def tokens(text: str | None) -> list:
    return [*split_words(text, lower=True), END_TOKEN]


def extract_ngrams(text: str | None, order: int) -> list[tuple | None]:
    """Return the n-gram ending at each token, or None where there is not enough preceding context."""
    padded = [END_TOKEN, *tokens(text)]
    return [
        tuple(padded[end - order : end]) if end >= order else None
        for end in range(2, len(padded) + 1)
    ]


def rounded(count: int) -> float:
    return count and 1.5 * 2 ** (count.bit_length() - 1) - 0.5


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    codebook = Codebook(2)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    levels = codebook.level(np.append(rng.zipf(2, 50_000), np.zeros(50_000)))
    bits = build_shard(keys, levels, ModelSettings.bits_per_event)
    errors = (
        LogBloomFilter(1, np.array([0]), np.array([0, len(bits)]), bits).levels(
            keys, codebook.top_level
        )
        - levels
    )
    assert (
        errors.min() == 0 and np.mean(errors > 0) < 0.02 and np.mean(errors > 1) < 0.001
    )
    assert codebook.expected_count[codebook.level(np.arange(9))].tolist() == list(
        map(rounded, range(9))
    )


def test_scores_interpolate_quantized_counts_with_and_without_broadcast(spark):
    train_texts = [None, *(generate_text(i, 80, "abC") for i in range(30))]
    eval_texts = [*EDGE_CASE_TEXTS, train_texts[1], generate_text("unseen", 80, "abcd")]
    settings = ModelSettings(order=3, bits_per_event=2_000, shard_bytes=2_000)
    model = train_language_model(documents(spark, train_texts), settings)
    assert model.n_shards > 5

    counts = Counter(
        ngram
        for text in train_texts
        for order in (1, 2, 3)
        for ngram in extract_ngrams(text, order)
    )
    unigram_counts = [
        count for ngram, count in counts.items() if ngram and len(ngram) == 1
    ]
    total = sum(map(rounded, unigram_counts)) + len(unigram_counts) + 1

    def interpolate_probability(unigram, *higher_order_ngrams) -> float:
        prob = (rounded(counts[unigram]) + 1) / total
        for ngram in higher_order_ngrams:
            if ngram and (context_count := rounded(counts[ngram[:-1]])):
                prob = (
                    settings.weight * rounded(counts[ngram]) / context_count
                    + (1 - settings.weight) * prob
                )
        return prob

    docs = documents(spark, eval_texts)
    broadcast_scores_df = score_texts(docs, model)
    rows_by_id = by_id(broadcast_scores_df)
    for doc_id, text in enumerate(eval_texts):
        expected = sum(
            map(
                math.log10,
                map(
                    interpolate_probability,
                    *(extract_ngrams(text, order) for order in (1, 2, 3)),
                ),
            )
        )
        assert rows_by_id[doc_id].score == pytest.approx(expected)
    assert_tables_equal(
        score_texts(docs, model, broadcast_bytes=0), broadcast_scores_df
    )


def test_base_scores_are_exact_and_model_improves_on_held_out_documents(spark):
    docs = read_shared_rows("documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc in docs
        if doc["doc_id"] not in held_out_ids
        for token in tokens(doc["text"])
    )
    total = counts.total()
    rows_by_id = by_id(language_model_scores(spark, data_dir("sf0.01")))
    for doc in docs:
        token_counts = [counts[token] for token in tokens(doc["text"])]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected = (
            doc["doc_id"] in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(base_score, rel=1e-12),
        )
        assert rows_by_id[doc["doc_id"]][1:6] == expected
    assert (
        sum(
            rows_by_id[doc_id].score - rows_by_id[doc_id].base_score
            for doc_id in held_out_ids
        )
        > 0
    )


@pytest.mark.parametrize("broadcast_bytes", [2**28, -1])
def test_handles_edge_case_rows_and_empty_model(spark, broadcast_bytes):
    docs = make_edge_case_documents(
        spark, ["score", "shard", "group", "carried", "n_tokens", "train_tokens"]
    )
    model = train_language_model(docs)
    empty_model = train_language_model(docs.limit(0))
    rows = score_texts(docs, model, docs.columns, broadcast_bytes).collect()
    assert len(rows) == docs.count()
    assert all(
        row.score < 0 and row.n_known == row.n_tokens and row.group == "unrelated"
        for row in rows
    )
    assert {row.train_tokens for row in rows} == {sum(row.n_tokens for row in rows)}
    assert {
        row.score
        for row in score_texts(
            docs, empty_model, broadcast_bytes=broadcast_bytes
        ).collect()
    } == {0}
    assert (
        score_texts(docs.limit(0), model, broadcast_bytes=broadcast_bytes).collect()
        == []
    )
