import math
from collections import Counter

import pytest

from factorloom.llm.mixing import (
    MixtureConfig,
    TemperedTarget,
    mix_documents,
    mix_to_targets,
    mixture_report,
    rake,
)
from factorloom.llm.queries import balanced_mixture
from factorloom.operators.joins import MAX_TASK_ROWS_CONF_KEY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_tables_equal, data_dir, frame, settings

CELLS_SCHEMA = {"source": "string", "lang": "string", "n_tokens": "bigint"}
TARGETS = {"source": {"web": 1, None: 1}, "lang": {"en": 3, "de": 1}}


def collect_raked_probabilities(df, config) -> dict[tuple, float]:
    return {row[:-1]: row[-1] for row in rake(df, config).collect()}


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    token_counts = {
        ("web", "en"): 600,
        ("web", "de"): 100,
        (None, "en"): 150,
        (None, "de"): 150,
    }
    records = [(*cell, n) for cell, n in token_counts.items()]
    df = frame(
        spark, CELLS_SCHEMA, [*records, ("spam", "en", 1_000), ("web", "en", None)]
    )
    probabilities = collect_raked_probabilities(
        df, MixtureConfig(TARGETS, budget=0.1, tolerance=1e-12)
    )
    expected_tokens = {
        cell: n * probabilities[cell] for cell, n in token_counts.items()
    }
    assert probabilities["spam", "en"] == 0
    assert expected_tokens["web", "en"] + expected_tokens["web", "de"] == pytest.approx(
        100
    )
    assert expected_tokens["web", "en"] + expected_tokens[None, "en"] == pytest.approx(
        150
    )
    assert probabilities["web", "en"] * probabilities[None, "de"] == pytest.approx(
        probabilities["web", "de"] * probabilities[None, "en"]
    )


def test_caps_probability_at_one_when_target_exceeds_available_tokens(spark):
    df = frame(spark, CELLS_SCHEMA, [("web", "en", 990), ("books", "en", 10)])
    probabilities = collect_raked_probabilities(
        df, MixtureConfig({"source": TemperedTarget(0)}, budget=0.2)
    )
    assert probabilities == pytest.approx({("books",): 1, ("web",): 100 / 990})


def test_distributed_raking_matches_local_raking(spark):
    df = frame(
        spark,
        CELLS_SCHEMA,
        [("web", "en", 60), ("web", "de", 10), (None, "en", 5), (None, "de", 15)],
    )
    config = MixtureConfig(TARGETS, max_sweeps=2)
    with settings(spark, {MAX_TASK_ROWS_CONF_KEY: 3}):
        distributed_df = rake(df, config)
    assert_tables_equal(distributed_df, rake(df, config))


def test_sampled_tokens_match_targets_regardless_of_partitioning(spark):
    dimension_exprs = (
        "IF(id % 5 = 0, NULL, 'web') AS source",
        "IF(id % 3 = 0, 'de', 'en') AS lang",
    )
    df = spark.range(100_000).selectExpr(
        "id AS doc_id", *dimension_exprs, "id % 7 AS n_tokens"
    )
    mixed_df = mix_to_targets(df, MixtureConfig(TARGETS, budget=0.2))
    for row in mixture_report(mixed_df, "source").collect():
        assert row.expected_tokens == pytest.approx(30_000, rel=1e-3)
        assert row.kept_tokens == pytest.approx(30_000, rel=0.04)
    assert_tables_equal(
        mix_to_targets(df.repartition(3), MixtureConfig(TARGETS, budget=0.2)), mixed_df
    )


def test_shared_document_mixture_matches_all_three_tempered_marginals(spark):
    rows = balanced_mixture(spark, data_dir("sf0.1")).collect()
    for dimension in ("source", "lang", "topic"):
        token_counts, expected_tokens = Counter(), Counter()
        for row in rows:
            token_counts[row[dimension]] += row.n_tokens
            expected_tokens[row[dimension]] += row.n_tokens * row.probability
        scale = token_counts.total() / 2 / sum(map(math.sqrt, token_counts.values()))
        assert expected_tokens == pytest.approx(
            {value: min(n, scale * math.sqrt(n)) for value, n in token_counts.items()},
            rel=0.02,
        )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, ["kept", "probability", "n_tokens", "topic", "tokens", "weight"]
    )
    mixed_df = mix_documents(docs)
    rows_by_id = by_id(mixed_df)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id].n_tokens == len(split_words(text))
        assert (rows_by_id[doc_id].probability > 0) == bool(split_words(text))
    assert (
        mixed_df.count() == docs.count()
        and mixed_df.filter("doc_id = 100").distinct().count() == 1
    )
    assert mix_documents(docs.limit(0)).collect() == []
