"""Near-duplicate detection for embeddings, using binary quantization of randomly rotated vectors.

Vectors are assigned to LSH buckets by several subsets of their code bits. Within a bucket, only the codes
are compared: a pair is pruned if the upper confidence bound of its estimated cosine similarity is below
the threshold. Full vectors are fetched only for the remaining candidate pairs, which are verified exactly.
There are therefore no false positives and few false negatives.

Pairs are never shuffled: each task returns a link count per vector and one edge into its component.
Oversized buckets are split into tiles. Counting the links within a group of distinct near-duplicates is
inherently quadratic, and that work is distributed across the tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, with_columns, select_columns
from factorloom.llm.batches import map_column
from factorloom.llm.kernels.binary_codes import MIN_CODE_BITS, BinaryCoder
from factorloom.llm.tiles import replicate_to_tiles, apply_per_tile
from factorloom.operators.components import connected_components
from factorloom.operators.joins import GroupStats
from factorloom.sources.scratch import materialize

_CODE_SCHEMA = {
    "signs": "binary",
    "factor": "float",
    "levels": "binary",
    "lowest": "float",
    "step": "float",
}
_TILE_SCHEMA = "bucket bigint, table int, tile_row bigint, tile_column bigint, slice bigint, node bigint"
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
_FINGERPRINT = (
    "IF(vector IS NULL, NULL, struct(xxhash64(vector), xxhash64(size(vector), vector)))"
)
_MIN_BUCKET_BITS = 4


@dataclass(frozen=True)
class CosineRule:
    """Matching settings: two vectors are linked if their cosine similarity is at least ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket; more similar
    pairs are missed less often. ``deviations`` is the width of the confidence bounds in standard errors.
    ``bucket_rows`` is the target bucket size, and buckets over twice that size are split into slices.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    deviations: float = 4.0
    bucket_rows: int = 400
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.bucket_rows > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and bucket_rows be positive"
            )


def find_embedding_near_duplicates(
    embeddings: DataFrame, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` per ``vec_id``.

    Vectors that are NULL, empty or zero, or contain a NULL or non-finite element, are never linked, nor
    are vectors of different lengths. Identical vectors are linked to each other and deduplicated before
    comparison. Rows with a NULL id are dropped, and for duplicate ids the greatest valid vector is used.
    Other columns are ignored.
    """
    with_ids = with_columns(
        embeddings.select("vec_id", "embedding").dropna(subset="vec_id"),
        vec_id="bigint(vec_id)",
    )
    vectors = aggregate(
        with_ids, ["vec_id"], vector=f"max(IF({_IS_VALID_EMBEDDING}, embedding, NULL))"
    )
    vectors = materialize(with_columns(vectors, fingerprint=_FINGERPRINT))
    valid_vectors = vectors.filter("vector IS NOT NULL")
    unique_vectors = aggregate(
        valid_vectors,
        ["fingerprint"],
        node="min(vec_id)",
        copies="count(*)",
        vector="first(vector)",
    )

    coder = BinaryCoder(
        build_lsh_tables(vectors.count(), rule),
        rule.threshold,
        rule.deviations,
        rule.seed,
    )
    output_schema = {**_CODE_SCHEMA, "buckets": "array<bigint>"}
    encoded = materialize(
        map_column(
            unique_vectors,
            coder.encode,
            output_schema,
            unique_vectors.columns,
            "vector",
        )
    )
    tile_links = materialize(
        _link_similar_vectors(encoded, coder, 2 * rule.bucket_rows)
    )

    components = connected_components(tile_links.select("node", "root"))
    link_counts = aggregate(tile_links, ["node"], n_links="sum(n_links)").join(
        components, "node", "left"
    )
    exact_duplicates = GroupStats(
        encoded.filter("copies > 1").select("fingerprint", "node", "copies"),
        ["fingerprint"],
    )
    members = with_columns(
        exact_duplicates.attach(vectors.drop("vector")), node="nvl(node, vec_id)"
    )
    labelled = select_columns(
        GroupStats(link_counts, ["node"]).attach(members),
        "vec_id",
        n_links="nvl(n_links, 0) + nvl(copies, 1) - 1",
        component_id="nvl(parent, node)",
    )
    return with_columns(labelled, kept="vec_id = component_id")


def build_lsh_tables(n_vectors: int, rule: CosineRule) -> np.ndarray:
    """Sample each LSH table's bit positions: enough bits for small buckets, and as few tables as the miss rate allows."""
    n_bits = max(
        _MIN_BUCKET_BITS, math.ceil(math.log2(max(n_vectors / rule.bucket_rows, 1)))
    )
    flip_prob = math.acos(rule.threshold) / math.pi
    matching_bits = range(MIN_CODE_BITS + 1)
    miss_probs = np.array(
        [
            math.comb(MIN_CODE_BITS, n)
            * (1 - flip_prob) ** n
            * flip_prob ** (MIN_CODE_BITS - n)
            for n in matching_bits
        ]
    )
    no_collision_probs = np.array(
        [
            1 - math.comb(n, n_bits) / math.comb(MIN_CODE_BITS, n_bits)
            for n in matching_bits
        ]
    )
    rng, tables = np.random.default_rng(rule.seed), []
    while miss_probs.sum() > rule.miss_rate:
        tables.append(rng.choice(MIN_CODE_BITS, n_bits, replace=False))
        miss_probs *= no_collision_probs
    return np.array(tables)


def _link_similar_vectors(
    encoded: DataFrame, coder: BinaryCoder, rows_per_slice: int
) -> DataFrame:
    """Return a row of ``node``, ``n_links`` and ``root`` for each tile in which a vector has links."""
    bucketed = encoded.selectExpr(
        "node", *_CODE_SCHEMA, "posexplode(buckets) AS (table, bucket)"
    )
    slice_counts = aggregate(
        bucketed, ["bucket"], n_slices=f"ceil(count(*) / {rows_per_slice})"
    )
    with_slice_counts = GroupStats(
        slice_counts.filter("n_slices > 1"), ["bucket"]
    ).attach(bucketed)
    tiles = replicate_to_tiles(
        with_slice_counts, "pmod(xxhash64(node), nvl(n_slices, 1))", "nvl(n_slices, 1)"
    ).drop("n_slices")
    candidates = apply_per_tile(tiles, "bucket", coder.screen_tile, _TILE_SCHEMA)
    with_vectors = candidates.join(
        encoded.select("node", "copies", "vector", *_CODE_SCHEMA), "node"
    )
    return apply_per_tile(
        with_vectors,
        "bucket",
        coder.link_tile,
        "node bigint, n_links bigint, root bigint",
    )
