import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from factorloom.llm.kernels import parity
from factorloom.llm.queries import near_duplicate_groups
from factorloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from factorloom.operators.joins import MAX_TASK_ROWS_CONF_KEY
from tests import support
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    read_shared_rows,
    split_words,
)
from tests.support import assert_tables_equal, data_dir, frame, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["4/5", "1/3", "9/10", "1"]),
    st.integers(0, 9),
)
def test_sets_at_threshold_share_enough_block_keys_to_be_candidates(
    n_union, split_fraction, threshold, seed
):
    threshold = Fraction(threshold)
    union = np.random.default_rng(seed).integers(2**64, size=n_union, dtype=np.uint64)
    n_differing = int(n_union * (1 - threshold))
    split_index = int(split_fraction * n_differing)
    shingle_sets = [
        np.sort(subset).view(np.int64)
        for subset in (
            union[split_index:],
            np.delete(union, range(split_index, n_differing)),
        )
    ]
    (key_batch,) = parity.block_keys(
        [pa.record_batch({"owner": [0, 1], "shingles": shingle_sets})], 5, threshold
    )
    left_rows, right_rows = (
        [row for row in key_batch.to_pylist() if row["owner"] == owner]
        for owner in (0, 1)
    )
    assert any(
        len({*a["keys"]} & {*b["keys"]}) > max(a["spare"], b["spare"])
        for a in left_rows
        for b in right_rows
    )


def test_shared_document_groups_match_brute_force(spark):
    expected = run_duckdb_query(
        NEAR_DUPLICATE_GROUPS,
        documents=pa.Table.from_pylist(read_shared_rows("documents")),
    )
    assert expected["component_id"] != expected["copy_id"]
    assert_tables_equal(near_duplicate_groups(spark, data_dir("sf0.01")), expected)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts that are hard to deduplicate.

    Includes pairs on either side of the Jaccard threshold, a transitive chain, a large cluster of
    near-duplicates and texts with a common prefix.
    """
    rng = random.Random(7)
    chain_words = generate_text("chain", 400).split()
    common_prefix = generate_text("passage", 70)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b", "A\tB", "a b c", "É", "é"]
    for size in (4, 8, 32, 52, 64, 104):
        for extra in (size // 4, size // 4 + 1):
            words = generate_text(f"{size} {extra}", size + 4 + extra).split()
            texts += [" ".join(words), " ".join(words[: size + 4])]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        apply_random_edits(generate_text("group", 110), rng, rng.randint(1, 3))
        for _ in range(120)
    ]
    texts += [
        f"{common_prefix} {generate_text(i, rng.randint(6, 16))}" for i in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("task_rows", [250_000, 8_000])
def test_edge_case_groups_match_brute_force(spark, task_rows):
    docs = documents(spark, make_near_duplicate_texts())
    with support.settings(spark, {MAX_TASK_ROWS_CONF_KEY: task_rows}):
        result = jaccard_join(docs)
        assert_tables_equal(
            result.documents.drop("n_rows"),
            run_duckdb_query(NEAR_DUPLICATE_GROUPS, documents=docs.toArrow()),
        )
    assert result.links.selectExpr("min(jaccard)").first()[0] == 0.8


def test_counts_each_link_once_across_stars_and_tiles(spark):
    with support.settings(spark, {MAX_TASK_ROWS_CONF_KEY: 50_000}):
        link_counts = collect_sorted_rows(
            jaccard_join(
                documents(spark, make_near_duplicate_texts()), count_links=True
            ).documents,
            "doc_id",
            "n_links",
        )
    shingle_sets = list(map(shingles, make_near_duplicate_texts()))
    match_counts = [
        sum(
            bool(left) and 5 * len(left & right) >= 4 * len(left | right)
            for right in shingle_sets
        )
        for left in shingle_sets
    ]
    assert link_counts == [
        (doc_id, max(n - 1, 0)) for doc_id, n in enumerate(match_counts)
    ]


def test_deduplicates_when_duplicates_exceed_broadcast_limit(spark):
    texts = [generate_text(i % 12, 30) for i in range(40)] + [
        generate_text(0, 31),
        None,
    ]
    with support.settings(spark, {MAX_TASK_ROWS_CONF_KEY: 8}):
        deduplicated_rows = collect_sorted_rows(
            drop_near_duplicates(documents(spark, texts)), "doc_id", "text"
        )
    assert deduplicated_rows == [*enumerate(texts[:12]), (41, None)]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs = make_edge_case_documents(
        spark, ["row", "stays", "component_id", "suspect", "node"]
    )
    records = [
        (200, generate_text("x")),
        (201, generate_text("x")),
        (201, generate_text("y")),
        (202, generate_text("y") + " more"),
    ]
    extra_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [
            *records,
            (300, "alpha"),
            (300, "beta"),
            (300, None),
            (None, generate_text("x")),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs.unionByName(extra_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *(
            (None, text)
            for text in (None, *sorted([generate_text("nameless"), generate_text("x")]))
        ),
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text("repeated")),
        (200, generate_text("x")),
        (300, "beta"),
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []
