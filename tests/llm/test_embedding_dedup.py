import math

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm.embedding_dedup import (
    CosineRule,
    build_lsh_tables,
    find_embedding_near_duplicates,
)
from factorloom.llm.kernels.binary_codes import BinaryCoder
from factorloom.llm.queries import similar_embeddings
from factorloom.llm.queries_sql import SIMILAR_EMBEDDINGS
from tests.llm.support import run_duckdb_query, read_shared_rows
from tests.support import assert_tables_equal, data_dir, collect_sorted_rows


def make_pairs_with_cosine(
    cosine: float, n_pairs: int, seed: int = 0, dim: int = 48
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of unit vectors with exactly the given cosine similarity."""
    bases = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_pairs, dim, 2))
    )[0]
    return bases[..., 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


def make_embedding_table(vectors, ids=None) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_cosine_estimates_are_unbiased_and_upper_bounds_prune_only_dissimilar_pairs(
    cosine,
):
    coder = BinaryCoder(
        build_lsh_tables(1, CosineRule()), 0.95, CosineRule.deviations, seed=1
    )
    encoded = (
        pa.table(coder.encode(pa.array(list(side))))
        for side in make_pairs_with_cosine(cosine, 1_500)
    )
    estimates, errors = map(np.diag, coder.estimate(*encoded))
    assert estimates.mean() == pytest.approx(cosine, abs=0.005)
    assert np.all((estimates + errors >= 0.95) == (cosine >= 0.95))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.950001, 2_000),
            *make_pairs_with_cosine(0.949999, 2_000, seed=1),
        ]
    )
    result_df = find_embedding_near_duplicates(
        spark.createDataFrame(make_embedding_table(vectors))
    )
    matched_rows = result_df.filter("n_links > 0").collect()
    assert all(
        row.vec_id < 4_000
        and (row.n_links, row.component_id) == (1, row.vec_id % 2_000)
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.998 * 4_000


def test_duplicates_chains_and_oversized_cluster_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x_axis, y_axis = (side[0] for side in make_pairs_with_cosine(0, 1))
    chain = [
        math.cos(angle) * x_axis + math.sin(angle) * y_axis
        for angle in np.arange(12) / 5
    ]
    cluster = rng.standard_normal(48) + 0.12 * rng.standard_normal((90, 48))
    vectors = np.vstack(
        [chain, cluster, cluster[:9], 3 * cluster[:2], rng.standard_normal((150, 48))]
    )
    table = make_embedding_table(rng.permutation(vectors))
    result_df = find_embedding_near_duplicates(
        spark.createDataFrame(table), CosineRule(bucket_rows=15)
    )
    assert_tables_equal(
        result_df, run_duckdb_query(SIMILAR_EMBEDDINGS, embeddings=table)
    )


def test_shared_embeddings_match_brute_force(spark):
    expected = run_duckdb_query(
        SIMILAR_EMBEDDINGS,
        embeddings=pa.Table.from_pylist(read_shared_rows("embeddings")),
    )
    assert_tables_equal(similar_embeddings(spark, data_dir("sf0.01")), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    valid_vectors = {
        20: [1, 2],
        21: [1e300, 2e300],
        22: [1e-300, 2e-300],
        23: [1, 2, 0],
        24: [5],
        25: [7],
        26: [1] * 700,
    }
    table = make_embedding_table(
        [*invalid_vectors, *valid_vectors.values(), [1, 2], None, [1, 2]],
        [*range(12), *valid_vectors, 20, 20, None],
    )
    df = spark.createDataFrame(table).selectExpr(
        "*", "1 AS node", "2 AS kept", "3 AS vector", "4 AS x"
    )
    assert collect_sorted_rows(find_embedding_near_duplicates(df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        (23, 0, 23, True),
        *((vec_id, 1, 24, vec_id == 24) for vec_id in (24, 25)),
        (26, 0, 26, True),
    ]
    assert find_embedding_near_duplicates(df.limit(0)).collect() == []
