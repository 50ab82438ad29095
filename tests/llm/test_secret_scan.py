"""Tests for secret detection and redaction. All credentials are dummy test values."""

import builtins
import hashlib
import random
import re
import string

import pytest

from factorloom.llm.character_models import bootstrap_samples, fit_character_models
from factorloom.llm.queries import read_input, secret_spans
from factorloom.llm.secret_scan import (
    BASE_KINDS,
    RandomTokenRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    read_shared_rows,
)
from tests.support import data_dir, frame, collect_sorted_rows

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
HIGH_ENTROPY_TOKEN = "q7XzK0vB9fLw2RtYp8NdJ4mH"


@pytest.fixture(scope="module")
def tokens(spark):
    return RandomTokenRule(
        fit_character_models(
            bootstrap_samples(read_input(spark, data_dir("sf0.01"), "documents"))
        )
    )


def find_reference_spans(
    text: str | None, with_names: bool = False
) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span(0 if with_names else 2))
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_secrets_in_shared_documents_without_udfs_or_shuffles(spark):
    spans_df = secret_spans(spark, data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(spans_df))
    rows_by_id = by_id(spans_df)
    for doc in read_shared_rows("documents"):
        expected, row = (
            find_reference_spans(doc["text"], with_names=True),
            rows_by_id[doc["doc_id"]],
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected) for kind in BASE_KINDS
        )
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        "😀 my_PassWord' : 'abcdef' token=short": "assign:5:24",
        f"token={'0f' * 12} apikey:AKIA{'Z' * 16}": "assign:0:30,hex:6:30,assign:31:58,access:38:58",
        f"secret={HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN}": "assign:0:31,random:32:56",
        "token=abcde": "",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, serialized_spans in enumerate(expected.values()):
        row = rows_by_id[doc_id]
        base_spans = serialized_spans.partition(",random")[0]
        assert row[1:4] == tuple(serialized_spans.count(kind) for kind in BASE_KINDS)
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )


def test_base_spans_match_regex_reference(spark, tokens):
    rng = random.Random(2)
    fragments = [
        "token",
        "SeCreT",
        "api_key",
        "toKen",
        *":= '\"\n😀é.",
        "AKIA",
        "Z9" * 4,
        "abc12",
        "0f" * 6,
        HIGH_ENTROPY_TOKEN,
    ]
    texts = [*EDGE_CASE_TEXTS, "secret:token: abcdefg", "😀 token=abcdef " * 20_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1_000)]
    rows_by_id = by_id(find_secrets(documents(spark, texts), tokens))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in rows_by_id[doc_id].secrets if span.kind != "random"
        ] == find_reference_spans(text)


def test_character_models_distinguish_unseen_keys_from_identifiers(spark, tokens):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits + extra_chars
        for extra_chars in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    namespaces = (
        spark,
        spark.range(0),
        spark.sparkContext,
        spark.catalog,
        pytest,
        re,
        random,
        builtins,
    )
    identifiers = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 16}
    )
    rows_by_id = by_id(find_secrets(documents(spark, keys + identifiers), tokens))
    flagged = [bool(rows_by_id[doc_id].secrets) for doc_id in range(len(rows_by_id))]
    assert len(identifiers) > 100
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.01 * len(identifiers)


def test_character_models_fit_labeled_samples(spark):
    records = [
        ("abab" * 5, True),
        ("aabb" * 5, False),
        (None, True),
        ("é", False),
        ("bbbb", None),
        ("", True),
    ]
    samples_df = frame(spark, {"token": "string", "is_random": "boolean"}, records)
    ratio_exprs = [
        fit_character_models(df).log_likelihood_ratio("token")
        for df in (samples_df, samples_df.limit(0))
    ]
    rows = (
        frame(spark, {"token": "string"}, [("ababab",), ("aabbaa",)])
        .selectExpr(*ratio_exprs)
        .collect()
    )
    assert rows[0][0] > 0 > rows[1][0] and rows[0][1] == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tokens):
    expected = {
        f"😀 token = '{'ab12' * 8}.x'﻿ and {HIGH_ENTROPY_TOKEN}﻿": "😀 token = '#'﻿ and #﻿",
        f"AKIA{'A' * 10}{'1' * 20}abcdef": "#",
        "é passwd:hunter22 " * 20_000: "é passwd:# " * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_secrets(documents(spark, expected), tokens, placeholder="#")
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark,
        [
            "secrets",
            "content",
            "hit",
            "hits",
            "at",
            "span",
            "word",
            "seed",
            "n_secrets",
        ],
    )
    for df in (docs, docs.limit(0)):
        token_rule = RandomTokenRule(fit_character_models(bootstrap_samples(df)))
        assert [
            row.n_secrets
            for row in redact_secrets(df, token_rule, df.columns).collect()
        ] == [0] * df.count()
