import math
from collections import Counter
from itertools import pairwise

import pytest

from factorloom.llm.importance_resampling import (
    fit_importance_model,
    gumbel_top_k,
    compute_importance_weights,
    resample_by_importance,
)
from factorloom.llm.queries import read_input
from tests.llm.support import (
    LABELS_SCHEMA,
    by_id,
    documents,
    make_edge_case_documents,
    read_shared_rows,
    split_words,
)
from tests.support import data_dir, frame


def features(text: str) -> list:
    return [*split_words(text), *pairwise(split_words(text))]


def test_weights_equal_likelihood_ratio_of_bag_of_ngrams_models(spark):
    target_texts = ["a b a b", "a b c"]
    other_texts = ["x y x", "a x"]
    n_buckets = 2**20
    raw_df = documents(spark, target_texts + other_texts)
    model = fit_importance_model(
        documents(spark, target_texts), raw_df, n_buckets=n_buckets, prior=1e-6
    )

    target_counts, raw_counts = (
        Counter(f for text in texts for f in features(text))
        for texts in (target_texts, target_texts + other_texts)
    )
    prior = 1e-6 * n_buckets

    def log_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[feature] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    rows_by_id = by_id(compute_importance_weights(raw_df, model))
    for doc_id, text in enumerate(target_texts + other_texts):
        assert rows_by_id[doc_id].log_weight == pytest.approx(
            sum(map(log_ratio, features(text)))
        )


def test_gumbel_top_k_samples_exactly_k_rows_in_proportion_to_weights(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(IF(id % 2 = 0, 3, 1)) AS log_weight"
    )
    sampled_rows = gumbel_top_k(weighted_df, 2_000, seed=5).filter("kept").collect()
    assert sorted(row.draw for row in sampled_rows) == list(range(1, 2_001))
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) / 2_000 == pytest.approx(
        0.75, abs=0.035
    )
    repartitioned_sample_df = gumbel_top_k(
        weighted_df.repartition(3), 2_000, seed=5
    ).filter("kept")
    assert set(by_id(repartitioned_sample_df)) == {row.doc_id for row in sampled_rows}


def test_sample_agrees_with_held_out_labels(spark):
    docs, labels = (
        read_input(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    rows_by_id = by_id(resample_by_importance(docs, labels.filter("doc_id % 2 = 0")))
    held_out_labels = [
        label for label in read_shared_rows("labels", "sf0.1") if label["doc_id"] % 2
    ]
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in held_out_labels
    )
    assert confusion_matrix[1, False] < 0.1 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < confusion_matrix[0, False]


def test_handles_edge_case_rows_without_valid_labels(spark):
    docs = make_edge_case_documents(
        spark, ["kept", "log_weight", "is_good", "_n", "_value"]
    )
    labels = frame(spark, LABELS_SCHEMA, [(None, 1), (3, None)])
    rows = resample_by_importance(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(row.kept == (row.n_features > 0) for row in rows)
    assert all(row.log_weight == pytest.approx(0, abs=1e-6) for row in rows if row.kept)
    assert len({row.draw for row in rows if row.doc_id == 100}) == 1
    assert resample_by_importance(docs.limit(0), labels).collect() == []
