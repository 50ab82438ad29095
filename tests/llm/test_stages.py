import pytest

from factorloom.llm.stages import build_stages, count_documents_by_stage
from factorloom.sources.parquet import append_to_table
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import frame, collect_sorted_rows


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


STAGES = [
    ("worded", make_filter_stage("text != ''")),
    ("odd", make_filter_stage("doc_id % 2 = 1")),
]
FAILING_STAGE = make_filter_stage("assert_true(doc_id != 3, 'stopped') IS NULL")


@pytest.fixture
def inputs(spark, folder):
    docs = [
        (1, "one", "en", "web"),
        (2, "two", "en", "web"),
        (3, "three"),
        (5, None, "en", "books"),
    ]
    append_to_table(
        frame(spark, DOCUMENTS_SCHEMA, docs), folder / "inputs" / "documents.parquet"
    )
    return folder / "inputs"


def test_resumes_from_failed_stage_after_write_failure(inputs, folder):
    output_dir = folder / "output"
    with pytest.raises(Exception, match="stopped"):
        build_stages(inputs, output_dir, [STAGES[0], ("odd", FAILING_STAGE)])
    assert [name for name in output_dir.names() if not name.startswith("_origin")] == [
        "worded"
    ]

    assert collect_sorted_rows(
        build_stages(inputs, output_dir, [("worded", FAILING_STAGE), STAGES[1]]),
        "doc_id",
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        count_documents_by_stage(inputs, output_dir, STAGES)
    ) == [(None, 1, 1, 1), ("books", 1, 0, 0), ("web", 2, 2, 1)]


def test_rejects_output_dir_built_from_different_inputs_or_stages(
    spark, inputs, folder
):
    output_dir = folder / "output"
    build_stages(inputs, output_dir, STAGES)
    for target_dir, stages in (output_dir, STAGES[::-1]), (inputs, STAGES):
        with pytest.raises(FileExistsError):
            build_stages(inputs, target_dir, stages)
    append_to_table(
        frame(spark, DOCUMENTS_SCHEMA, [(7, "late")]), inputs / "documents.parquet"
    )
    with pytest.raises(FileExistsError):
        build_stages(inputs, output_dir, STAGES)


def test_empty_stage_output_preserves_schema(inputs, folder):
    result_df = build_stages(
        inputs, folder / "output", [("none", make_filter_stage("false")), *STAGES]
    )
    assert result_df.isEmpty() and dict(result_df.dtypes) == DOCUMENTS_SCHEMA
