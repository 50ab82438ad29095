"""Input columns pass through every operator unchanged, even when their names collide with internal columns."""

import pytest

from factorloom.functions.sql import with_columns
from factorloom.llm.character_models import fit_character_models
from factorloom.llm.importance_resampling import gumbel_top_k
from factorloom.llm.language_model import score_texts, train_language_model
from factorloom.llm.license_scan import find_licenses
from factorloom.llm.mixing import mix_documents
from factorloom.llm.quality_rules import apply_quality_rules
from factorloom.llm.secret_scan import RandomTokenRule, redact_secrets
from tests.llm.support import LABELS_SCHEMA, documents, generate_text
from tests.support import frame

INTERNAL_COLUMNS = """
    _0 _below _carried0 _carried7 _group _input _key0 _marks _n _present _salt _text _upto a.b carried content
    cutoffs group is_good n_held_out n_rejected secrets signals stratum value0
""".split()


def judged(docs):
    return apply_quality_rules(
        docs, frame(docs.sparkSession, LABELS_SCHEMA, [(0, 1)]), keep=docs.columns
    )


def drawn(docs):
    return gumbel_top_k(with_columns(docs, log_weight="double(doc_id)"), 1)


def redacted(docs):
    models = fit_character_models(
        frame(docs.sparkSession, {"token": "string", "is_random": "boolean"}, [])
    )
    return redact_secrets(docs, RandomTokenRule(models), keep=docs.columns)


def mixed(docs):
    return mix_documents(docs, keep=docs.columns)


def scored_at_shards(docs):
    return score_texts(
        docs, train_language_model(docs), docs.columns, broadcast_bytes=0
    )


def licensed(docs):
    return find_licenses(docs, keep=docs.columns)


@pytest.mark.parametrize(
    "operator", [judged, drawn, redacted, mixed, scored_at_shards, licensed]
)
def test_preserves_input_columns_that_collide_with_internal_names(spark, operator):
    passthrough_columns = {name: f"'own {name}'" for name in INTERNAL_COLUMNS}
    result = operator(
        with_columns(
            documents(spark, [generate_text("one"), None]), **passthrough_columns
        )
    ).toArrow()
    assert len(set(result.column_names)) == result.num_columns
    assert (
        result.select(INTERNAL_COLUMNS).to_pylist()
        == [{name: f"own {name}" for name in INTERNAL_COLUMNS}] * 2
    )


def test_apply_quality_rules_is_idempotent(spark):
    first_pass_df = judged(documents(spark, [generate_text("one"), None]))
    assert sorted(judged(first_pass_df).collect()) == sorted(first_pass_df.collect())
