"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

Two sets with a Jaccard similarity of ``t`` differ in at most ``(1 - t) / (1 + t)`` of their combined
size, which also bounds the Hamming distance of their sketches. If the sketches are split into more blocks
than that bound, at least one block must match. Documents in the same size band are therefore joined on
equal blocks, filtered by Hamming distance, and then verified on their shingles. There are no false
negatives. Shingles are compared as 64-bit hashes, and whole sets as 128-bit fingerprints.

1. Exact duplicates are reduced to one representative.
2. Block frequencies are counted over the corpus. A document with more unique blocks than the distance
   bound cannot match and is pruned, which eliminates most documents.
3. The rest keep only their rarest blocks (prefix filtering), which excludes boilerplate. Sets that share
   a block form a candidate group, or "star", keyed by the smallest node id containing that block.
4. Stars are linked in slices of bounded size. Large stars are then compared across slices, but only
   between different components, so a group of near-duplicates costs about one comparison per document.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, with_columns, over, select_columns
from factorloom.llm.batches import TEXT_EXPR, map_batches, map_column
from factorloom.llm.kernels import parity
from factorloom.llm.tiles import TILE_COLUMNS, replicate_to_tiles, apply_per_tile
from factorloom.operators.components import connected_components
from factorloom.operators.joins import GroupStats, skew_join, task_rows
from factorloom.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_SUMMARY_SCHEMA = {
    "n_shingles": "bigint",
    **dict.fromkeys(_FINGERPRINT_COLUMNS, "bigint"),
    "bands": "array<struct<band: bigint, reach: bigint>>",
}

# A slice holds ``task_rows`` shingles. This per-set overhead also bounds the number of sets in a slice.
_SET_OVERHEAD = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words forms a single shingle.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold must lie above 0 and not above 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class JoinResult:
    """``documents`` has one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    component) and ``copy_id`` (the smallest id with an identical set). ``links`` has verified pairs of these
    representatives with their ``jaccard`` similarity: enough to connect each component, not all pairs.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> JoinResult:
    """Group similar documents into connected components. ``docs`` is scanned three times.

    ``count_links`` adds ``n_links``, the number of other documents that each document is linked to. This
    verifies every pair in a group of distinct near-duplicates, which is quadratic work distributed across tiles.

    A text that is NULL or has no words has an empty set and is never linked. Long texts are not truncated,
    and the threshold is inclusive. Rows with a NULL id are dropped. Rows that share an id are treated as
    one document, with their count in ``n_rows``: it can link through any of its texts, and takes the size
    of the largest. Other columns are ignored.
    """
    texts = select_columns(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", text=TEXT_EXPR
    )
    kernel = partial(
        parity.describe_sets, width=similarity.width, threshold=similarity.fraction
    )
    members = _group_members_by_id(
        materialize(map_column(texts, kernel, _SUMMARY_SCHEMA))
    )

    candidates = GroupStats(
        _find_candidates(texts, members, similarity), ["doc_id"]
    ).matching(texts)
    shingled = map_column(
        candidates.distinct(),
        kernel,
        {"n_shingles": "bigint", "shingles": "array<bigint>"},
    )
    sets = materialize(with_columns(shingled, node="monotonically_increasing_id()"))
    shared_id_links = members.filter("size(copy_ids) > 1").selectExpr(
        "doc_id", "explode(copy_ids) AS other_id"
    )
    stars = _build_candidate_stars(sets, similarity)
    links, components = _link_within_stars(sets, stars, shared_id_links, similarity)

    with_copy_ids = with_columns(members, copy_id="nvl(array_min(copy_ids), doc_id)")
    labelled = _with_component_label(with_copy_ids, components, "copy_id")
    documents = select_columns(
        labelled,
        "doc_id",
        "n_shingles",
        component_id="label",
        copy_id="copy_id",
        n_rows="n_rows",
    )
    return JoinResult(
        (
            _with_link_counts(documents, sets, stars, similarity)
            if count_links
            else documents
        ),
        links,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Documents without words and rows with a NULL id are all kept. Rows that share an id are deduplicated
    to the one whose text sorts last.
    """
    duplicates = jaccard_join(docs, similarity).documents.filter(
        "component_id != doc_id OR n_rows > 1"
    )
    affected_ids = GroupStats(
        select_columns(duplicates, "doc_id", stays="component_id = doc_id"), ["doc_id"]
    )
    keyed_rows = select_columns(docs, doc_id="bigint(doc_id)", row="struct(*)")
    unaffected = affected_ids.lacking(keyed_rows).select("row.*")
    if (repeated_ids := affected_ids.rows.filter("stays")).isEmpty():
        return unaffected
    repeated_rows = GroupStats(repeated_ids, ["doc_id"]).matching(keyed_rows)
    deduplicated = aggregate(
        repeated_rows, ["doc_id"], row="max_by(row, struct(row.text, to_json(row)))"
    )
    return unaffected.union(deduplicated.select("row.*"))


def _group_members_by_id(summaries: DataFrame) -> DataFrame:
    """Return one row per id, with the representatives of its shingle sets in ``copy_ids``."""
    non_empty = summaries.filter("n_shingles > 0")
    id_ranges = aggregate(
        non_empty, _FINGERPRINT_COLUMNS, first_id="min(doc_id)", last_id="max(doc_id)"
    )
    exact_duplicates = GroupStats(
        id_ranges.filter("first_id < last_id").drop("last_id"), _FINGERPRINT_COLUMNS
    )
    members = aggregate(
        exact_duplicates.attach(summaries),
        ["doc_id"],
        n_rows="count(*)",
        n_shingles="max(n_shingles)",
        copy_ids="collect_set(IF(n_shingles > 0, nvl(first_id, doc_id), NULL))",
        bands="max(bands)",
    )
    return materialize(members)


def _explode_block_keys(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    kernel = partial(
        parity.block_keys, width=similarity.width, threshold=similarity.fraction
    )
    keyed = map_batches(df, kernel, "owner bigint, spare bigint, keys array<bigint>")
    return with_columns(
        select_columns(keyed, "owner", "spare", key="explode(keys)"),
        band=f"key & {parity.BAND_MASK}",
    )


def _find_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the representatives that share enough blocks with other documents to be possible matches."""
    block_owners = aggregate(
        _explode_block_keys(texts, similarity),
        ["key"],
        doc_id="IF(count(*) = 1, max(owner), NULL)",
    )
    unique_blocks = with_columns(
        block_owners.filter("doc_id IS NOT NULL"), band=f"key & {parity.BAND_MASK}"
    )
    unique_counts = aggregate(unique_blocks, ["doc_id", "band"], n_own="count(*)")
    doc_bands = members.filter("array_contains(copy_ids, doc_id)").selectExpr(
        "doc_id", "n_rows", "inline(bands)"
    )
    candidates = doc_bands.join(unique_counts, ["doc_id", "band"], "left").filter(
        "nvl(n_own, 0) <= reach OR n_rows > 1"
    )
    return candidates.select("doc_id").distinct()


def _build_candidate_stars(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return rows of ``star`` and ``node`` such that any two similar sets share at least one star.

    Each row also has the set's ``doc_id`` and ``weight``, and the ``n_slices`` needed for the star's total weight.
    All sets order their blocks by global frequency, so similar sets share at least one retained block.
    """
    postings = _explode_block_keys(sets.select("node", "shingles"), similarity)
    shared_blocks = materialize(
        aggregate(postings, ["key"], _size="count(*)", star="min(owner)").filter(
            "_size > 1"
        )
    )
    frequency_window = over(["owner", "band"], "_size DESC, key DESC")
    ranked = with_columns(
        skew_join(postings, shared_blocks, "key", sizes=shared_blocks),
        place=f"row_number() {frequency_window}",
    )
    memberships = select_columns(
        ranked.filter("place > spare"), "star", node="owner"
    ).distinct()

    slice_capacity = task_rows(sets.sparkSession)
    weights = select_columns(
        sets,
        "node",
        "doc_id",
        weight=f"least(n_shingles + {_SET_OVERHEAD}, {slice_capacity})",
    )
    weighted = materialize(memberships.join(weights, "node"))
    star_sizes = aggregate(
        weighted,
        ["star"],
        n_sets="count(*)",
        n_slices=f"ceil(sum(weight) / {slice_capacity})",
    )
    return (
        GroupStats(star_sizes.filter("n_sets > 1"), ["star"])
        .attach(weighted)
        .filter("n_sets > 1")
    )


def _link_within_stars(
    sets: DataFrame,
    stars: DataFrame,
    known_links: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links within all stars, and the components they form together with ``known_links``."""
    # Replicate each star's center to all of its slices so that links found in different slices connect.
    slices_expr = "IF(node = star, sequence(0L, n_slices - 1), array(pmod(xxhash64(star, node), n_slices)))"
    sliced = with_columns(
        with_columns(stars, slice=f"explode({slices_expr})"),
        tile_row="slice",
        tile_column="slice",
        label="doc_id",
    )
    links = _link_tiles(sliced, sets, similarity)
    components = connected_components(
        links.select("doc_id", "other_id").union(known_links)
    )
    if (large_stars := stars.filter("n_slices > 1")).isEmpty():
        return links, components
    if (
        tiles := _build_cross_slice_tiles(
            materialize(_with_component_label(large_stars, components, "doc_id"))
        )
    ).isEmpty():
        return links, components
    cross_slice_links = _link_tiles(tiles, sets, similarity)
    return links.union(cross_slice_links), connected_components(
        components.union(cross_slice_links.select("doc_id", "other_id"))
    )


def _build_cross_slice_tiles(stars: DataFrame) -> DataFrame:
    """Build tiles that compare the sets outside a star's largest component with each other and with that component."""
    slice_capacity = task_rows(stars.sparkSession)
    slice_plans = aggregate(
        aggregate(stars, ["star", "label"], weight="sum(weight)"),
        ["star"],
        main="max_by(label, struct(weight, label))",
        n_inner=f"ceil(max(weight) / {slice_capacity})",
        n_outer=f"ceil((sum(weight) - max(weight)) / {slice_capacity})",
    )
    return replicate_to_tiles(
        GroupStats(slice_plans.filter("n_outer > 0"), ["star"])
        .attach(stars)
        .filter("n_outer > 0"),
        "IF(label = main, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))",
        "IF(label = main, n_outer, n_outer + n_inner)",
    )


def _link_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_shingles = tiles.select("star", *TILE_COLUMNS, "slice", "label", "node").join(
        sets, "node"
    )
    kernel = partial(parity.link_tile, threshold=similarity.fraction)
    return materialize(
        apply_per_tile(
            with_shingles,
            "star",
            kernel,
            "doc_id bigint, other_id bigint, jaccard double",
        )
    )


def _with_link_counts(
    documents: DataFrame,
    sets: DataFrame,
    stars: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Add ``n_links``, counting each pair only in its first shared star. A set is in at most one star per block."""
    copy_counts = materialize(aggregate(documents, ["copy_id"], copies="count(*)"))
    enriched_sets = sets.join(
        aggregate(stars, ["node"], stars="sort_array(collect_list(star))"), "node"
    )
    enriched_sets = enriched_sets.join(
        copy_counts.withColumnRenamed("copy_id", "doc_id"), "doc_id"
    )
    tiles = replicate_to_tiles(
        stars.drop("doc_id"), "pmod(xxhash64(node), n_slices)", "n_slices"
    ).join(enriched_sets, "node")
    tiles = with_columns(tiles, earlier_stars="filter(stars, other -> other < star)")
    kernel = partial(parity.count_tile, threshold=similarity.fraction)
    partial_counts = apply_per_tile(
        tiles, "star", kernel, "copy_id bigint, n_links bigint"
    )
    partial_counts = partial_counts.union(
        select_columns(
            copy_counts.filter("copies > 1"), "copy_id", n_links="copies - 1"
        )
    )
    totals = GroupStats(
        aggregate(partial_counts, ["copy_id"], n_links="sum(n_links)"), ["copy_id"]
    )
    return totals.attach(documents).fillna(0, ["n_links"])


def _with_component_label(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    parents = GroupStats(components.withColumnRenamed("node", id_column), [id_column])
    return with_columns(parents.attach(df), label=f"nvl(parent, {id_column})").drop(
        "parent"
    )
