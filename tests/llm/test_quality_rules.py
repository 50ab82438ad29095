import math
import random
from collections import Counter
from statistics import NormalDist

import pytest

from factorloom.llm.kernels.binomial import upper_confidence_bound
from factorloom.llm.quality_rules import (
    BASE_COUNT_COLUMNS,
    EXTRA_COUNT_COLUMNS,
    RiskLimit,
    QualityRule,
    apply_quality_rules,
    calibrate_cutoffs,
    apply_cutoffs,
)
from factorloom.llm.queries import quality_verdicts
from factorloom.sources.scratch import materialize
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_edge_case_documents,
    read_shared_rows,
    split_words,
)
from tests.support import data_dir, frame


def counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 100), (40, 900)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = upper_confidence_bound(failures, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.01)


def test_upper_bound_matches_normal_approximation_for_large_samples():
    failures, trials = 40_000_000, 10**9
    margin = NormalDist().inv_cdf(0.99) * math.sqrt(0.04 * 0.96 / trials)
    assert upper_confidence_bound(failures, trials, 0.01) - 0.04 == pytest.approx(
        margin, rel=1e-3
    )


def test_upper_bound_is_one_without_successes():
    assert upper_confidence_bound(0, 0, 0.05) == upper_confidence_bound(7, 7, 0.05) == 1


def test_shared_document_metrics_are_exact_and_good_documents_are_kept(spark):
    rows_by_id = by_id(quality_verdicts(spark, data_dir("sf0.01")))
    for doc in read_shared_rows("documents"):
        row, expected = rows_by_id[doc["doc_id"]], counts(doc["text"])
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert row.kept == (row.rejected_by == "") and not (
            row.kept and row.base_failed
        )

    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_shared_rows("labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept)
        for quality, row in labeled_rows
        if row.risk_bound and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_cutoffs_respect_false_rejection_limit_when_classes_overlap(spark):
    # Synthetic counts. Good documents have 0-999 symbols per 1,000 words in "wide" and 0-99 in "narrow".
    rng = random.Random(1)
    strata = [
        ("wide", 1_000, 3_000),
        ("narrow", 100, 3_000),
        (None, 100, 3_000),
        ("few", 100, 40),
    ]
    records = [
        {
            "lang": lang,
            "quality": is_good,
            "n_symbols": (
                rng.randrange(symbol_limit) if is_good else rng.randrange(500, 1_000)
            ),
        }
        for lang, symbol_limit, n_docs in strata
        for is_good in (0, 1)
        for _ in range(n_docs)
    ]
    default_counts = dict.fromkeys([*BASE_COUNT_COLUMNS, *EXTRA_COUNT_COLUMNS], 0) | {
        "n_words": 1_000
    }
    records = [
        default_counts | record | {"doc_id": doc_id}
        for doc_id, record in enumerate(records)
    ]
    metrics_df = frame(
        spark,
        {
            "doc_id": "bigint",
            "lang": "string",
            **dict.fromkeys(default_counts, "bigint"),
        },
        records,
    )
    rules = [QualityRule("symbols", "n_symbols / n_words")]
    limit = RiskLimit(false_rejection=0.3, loss_ratio=0.1)
    calibration_df = materialize(
        calibrate_cutoffs(
            metrics_df, frame(spark, LABELS_SCHEMA, records), limit=limit, rules=rules
        )
    )

    calibration_by_lang = {row.stratum.lang: row for row in calibration_df.collect()}
    cutoffs = {
        lang: row.cutoffs["symbols"] for lang, row in calibration_by_lang.items()
    }
    assert 0.7 <= cutoffs["wide"] < 0.85
    assert 0.1 < cutoffs["narrow"] < 0.5 and 0.1 < cutoffs[None] < 0.5
    wide_row = calibration_by_lang["wide"]
    assert wide_row.risk_bound == pytest.approx(
        upper_confidence_bound(
            wide_row.n_rejected, wide_row.n_held_out, 0.05 / len(strata)
        )
    )

    rows = apply_cutoffs(
        metrics_df.filter("lang = 'wide'"), calibration_df, rules=rules
    ).collect()
    assert all(row.kept == (row.n_symbols <= 1_000 * cutoffs["wide"]) for row in rows)
    assert any(row.n_symbols == 1_000 * cutoffs["wide"] for row in rows)


def test_edge_case_rows_with_too_few_labels_fall_back_to_base_rules(spark):
    docs = make_edge_case_documents(
        spark, ["kept", "n_words", "stratum", "is_good", "quality", "cutoffs"]
    )
    labels = frame(
        spark, LABELS_SCHEMA, [(8, 1), (8, 1), (100, 0), (100, 1), (None, 0), (3, None)]
    )
    result_df = apply_quality_rules(docs, labels)
    rows_by_id = by_id(result_df)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert tuple(rows_by_id[doc_id][name] for name in BASE_COUNT_COLUMNS) == counts(
            text
        )
    assert Counter(row.doc_id for row in result_df.filter("kept").collect()) == {
        8: 1,
        100: 2,
        None: 1,
    }
    assert {row.risk_bound for row in rows_by_id.values()} == {None}
    assert apply_quality_rules(docs.limit(0), labels.limit(0)).collect() == []
