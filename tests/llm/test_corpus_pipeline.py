import corpus_pipeline
from factorloom.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    by_id,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
)
from tests.support import data_dir, frame


def run_all_stages(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir("sf0.001")))
    assert all(
        dict(result.dtypes) == DOCUMENTS_SCHEMA
        for result in list(results.values())[:-1]
    )
    return results


def test_pipeline_applies_all_stages_to_shared_documents(spark):
    rows_by_id = by_id(corpus_pipeline.run(spark, data_dir("sf0.01")))
    texts = [
        doc["text"]
        for doc in read_shared_rows("documents")
        if doc["doc_id"] in rows_by_id
    ]
    assert 300 < len(set(texts)) == len(texts) < 550
    assert min(len(text.split()) for text in texts) >= 20
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in rows_by_id.values()
    )


def test_stages_filter_deduplicate_and_redact_injected_documents(spark):
    # The password is a dummy test value.
    injected_texts = [
        generate_text("near", 200),
        generate_text("near", 201),
        f"{generate_text('secret')} password=made-up-1",
        "too short",
    ]
    injected_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (1_000 + i, text, "en", "web", len(text))
            for i, text in enumerate(injected_texts)
        ],
    )
    docs = make_edge_case_documents(spark, ["kept", "n_words"]).unionByName(
        injected_df, allowMissingColumns=True
    )
    filtered, deduplicated, redacted, mixed, tokenized = map(
        by_id, run_all_stages(spark, docs).values()
    )

    assert set(filtered) == {None, 8, 100, 1_000, 1_001, 1_002}
    assert set(deduplicated) == set(redacted) == set(filtered) - {1_001}
    text = f"{generate_text('secret')} password=[REDACTED]"
    assert redacted == deduplicated | {1_002: (1_002, text, "en", "web", len(text))}
    assert set() < set(tokenized) == set(mixed) and mixed.items() <= redacted.items()


def test_downstream_stages_handle_edge_case_rows_independently(spark):
    docs = make_edge_case_documents(
        spark,
        [
            "kept",
            "n_secrets",
            "secrets",
            "topic",
            "token_ids",
            "decoded",
            "text_sha256",
        ],
    )
    stages = (
        corpus_pipeline.blank_secrets,
        corpus_pipeline.tokenize,
        corpus_pipeline.mix_sources,
    )
    redacted, tokenized, mixed = (
        stage(spark, docs, data_dir("sf0.001")).collect() for stage in stages
    )
    assert redacted == docs.select(*DOCUMENTS_SCHEMA).collect()
    assert [row.round_trips for row in tokenized] == [True] * len(redacted)
    assert all(row in redacted and row.text.strip() for row in mixed)


def test_all_stages_handle_empty_input(spark):
    assert all(
        result.isEmpty()
        for result in run_all_stages(spark, frame(spark, DOCUMENTS_SCHEMA, [])).values()
    )
