"""Near-duplicate document clustering based on the Jaccard similarity of word shingles.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band of
their similarity sketch are candidates, edges are verified on the full sets, and the clusters are
the connected components of the resulting graph.

Candidate pairs are never materialized. Buckets with the same minimum node form a cell, and each
task compares one bounded tile of a cell and returns only a spanning forest. A cell too large for
one tile is split into blocks that each include the minimum node, which connects a duplicate
cluster of any size in linear work. Members that remain disconnected are then compared with all
the others, tile by tile, so splitting a cell loses no edges.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    offsets_to_segment_ids,
    rehash,
    run_start_mask,
    segment_sums,
    to_binary,
    to_lists,
    to_struct,
)
from orderloom.llm.components import connected_components
from orderloom.llm.frames import (
    DOC_KEY,
    MAX_RANK,
    doc_key,
    batched_arrow_udf,
    join_annotations,
    store,
    attach_texts,
    with_struct_fields,
)
from orderloom.llm.similarity_sketch import band_keys, bands_needed
from orderloom.llm.words import (
    LOWER_CASE,
    HashSequences,
    to_sorted_sets,
    find_words,
    shingles,
)
from orderloom.operators.skew import join_lookup

_COLUMNS_PER_MATMUL = 4096


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    Two documents match if their shingle sets reach the Jaccard ``similarity``. The number of bands
    is chosen so that the false negative rate at the threshold is ``miss_chance``. A block holds
    about ``block_documents`` documents or ``block_shingles`` shingles, whichever comes first.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    miss_chance: float = 1e-7
    block_documents: int = 512
    block_shingles: int = 2**19

    def sets(self, texts: pa.Array) -> HashSequences:
        """Return the distinct shingles of each text after lowercasing ASCII letters."""
        word_hashes = find_words(texts, LOWER_CASE).hashes()
        return to_sorted_sets(
            shingles(word_hashes, self.shingle_words, short_as_one=True)
        )

    def holds(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether the set sizes meet the Jaccard threshold, using exact arithmetic."""
        threshold = Fraction(str(self.similarity)).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if it is
    the row's own id. A text shorter than a shingle yields a single shingle of all its words. A null
    text, or one without words, has no shingles and matches nothing. Duplicate rows get the same
    result, and null ids sort last.
    """
    assignments = _assign_representatives(docs, rule)
    min_rank = F.col("keeper.doc_rank")
    component_id = F.when(min_rank < MAX_RANK, min_rank).otherwise(F.col("doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return assignments.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep only the first document of each cluster found by ``near_duplicate_groups``.

    Identical rows are deduplicated too. Rows without words belong to no cluster and are all kept.
    """
    clustered = _assign_representatives(docs, rule).where(F.col("keeper").isNotNull())
    is_representative = (F.col("keeper") == F.struct(*DOC_KEY)).alias("stays")
    annotated, annotation_col = join_annotations(
        docs, store(clustered.select(*DOC_KEY, is_representative).distinct())
    )
    representatives = annotated.where(F.col(annotation_col)["stays"]).dropDuplicates(
        [annotation_col]
    )
    return (
        annotated.where(F.col(annotation_col).isNull())
        .union(representatives)
        .drop(annotation_col)
    )


def _assign_representatives(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return each row's key, set size and representative key (``keeper``, null for singletons)."""
    signatures = store(_compute_signatures(docs, rule))
    first_doc = F.min(F.struct(*DOC_KEY, "n_shingles", "bands")).alias("first")
    nodes = store(
        signatures.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_doc, F.count("*").alias("n_rows"))
        .select(
            F.monotonically_increasing_id().alias("node"), "digest", "n_rows", "first.*"
        )
    )
    components = _cluster_nodes(docs, nodes, rule)
    node_roots = components.union(components.select("root", "root").distinct())
    clustered = store(
        nodes.join(node_roots, "node", "left")
        .where(F.col("root").isNotNull() | (F.col("n_rows") > 1))
        .select("digest", *DOC_KEY, F.coalesce("root", "node").alias("root"))
    )
    representatives = store(
        clustered.groupBy("root").agg(F.min(F.struct(*DOC_KEY)).alias("keeper"))
    )
    representative_by_digest = store(
        join_lookup(clustered, representatives, ["root"]).select("digest", "keeper")
    )
    return join_lookup(signatures, representative_by_digest, ["digest"])


def _compute_signatures(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Compute the size, 128-bit digest and LSH band keys of each row's shingle set."""
    n_bands = bands_needed(rule.similarity, rule.band_size, rule.miss_chance)

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = rule.sets(texts)
        row_offsets = np.arange(len(texts) + 1)
        digest_halves = [
            segment_sums(rehash(sets.values, seed), sets.offsets) for seed in range(2)
        ]
        keys = band_keys(sets, n_bands, rule.band_size)
        return to_struct(
            n_shingles=sets.lengths,
            digest=to_binary(np.stack(digest_halves, axis=1).ravel(), 2 * row_offsets),
            bands=to_lists(keys.ravel().view(np.int64), n_bands * row_offsets),
        )

    signature_udf = batched_arrow_udf(
        compute_batch_signatures,
        "n_shingles bigint, digest binary, bands array<bigint>",
        2**21,
    )
    return with_struct_fields(
        docs.select("doc_id", *doc_key(), "text"), signature_udf("text")
    ).drop("text")


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return the connected components of the graph of verified matches."""
    band_entries = nodes.select(
        "node", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.count("*").alias("size")
    )
    buckets = store(buckets.where(F.col("size") > 1).drop("size"))
    members = store(
        join_lookup(band_entries, buckets, ["bucket"], "inner")
        .drop("bucket")
        .distinct()
    )
    candidates = store(
        nodes.join(members, "node", "left_semi").select(*DOC_KEY, "node")
    )
    texts = store(attach_texts(docs, candidates).select("node", "text"))

    block_counts = members.groupBy("cell").agg(_blocks_needed(rule).alias("n_blocks"))
    large_cells = store(block_counts.where(F.col("n_blocks") > 1))
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_ids = F.when(
        F.col("node") == F.col("cell"), F.sequence(F.lit(0), n_blocks - 1)
    )
    tiles = join_lookup(members, large_cells, ["cell"]).select(
        "cell",
        "node",
        F.col("node").alias("root"),
        block_ids.otherwise(F.array(_assign_block(n_blocks))).alias("tiles"),
    )
    components = connected_components(_find_edges_in_tiles(tiles, texts, rule))
    if large_cells.isEmpty():
        return components
    unresolved = _find_unresolved_cells(
        join_lookup(members, large_cells, ["cell"], "left_semi"), components
    )
    if unresolved.isEmpty():
        return components
    cross_candidates = store(
        unresolved.join(
            _find_cross_component_candidates(unresolved, texts, rule), "node"
        )
    )
    return connected_components(
        components.union(
            _find_edges_in_tiles(
                _build_cross_component_tiles(cross_candidates, rule), texts, rule
            )
        )
    )


def _blocks_needed(rule: NearDedupConfig, condition: Column | None = None) -> Column:
    """Build an aggregate for the block count of the nodes, optionally filtered by ``condition``."""
    block_fraction = F.greatest(
        F.col("n_shingles") / rule.block_shingles, F.lit(1 / rule.block_documents)
    )
    return F.ceil(
        F.sum(
            block_fraction
            if condition is None
            else F.when(condition, block_fraction).otherwise(0)
        )
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _find_unresolved_cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of cells that still span several components, each with its ``root``.

    Cells are rekeyed by their largest component, which merges the cells of one duplicate cluster.
    """
    with_roots = members.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes = with_roots.groupBy("cell", "root").count().groupBy("cell")
    cells = component_sizes.agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("n_parts")
    )
    unresolved = join_lookup(
        with_roots, store(cells.where(F.col("n_parts") > 1)), ["cell"], "inner"
    )
    rekeyed = unresolved.select(
        F.col("largest").alias("cell"), "node", "root", "n_shingles"
    )
    return store(rekeyed.distinct())


def _find_cross_component_candidates(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match.

    This prunes, in linear work, the many documents that collided only because of a shared passage.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = rule.sets(texts)
        return to_lists(sets.values.view(np.int64), sets.offsets)

    shingles_udf = batched_arrow_udf(extract_shingles, "array<bigint>")
    nodes = members.drop("cell").distinct().join(texts, "node")
    sets = store(nodes.withColumn("shingles", shingles_udf("text")).drop("text"))
    node_shingles = sets.select(
        "node", "root", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("crosses")
    )
    shared_shingles = store(shingle_flags.where("crosses").select("shingle"))
    shared_by_node = join_lookup(
        node_shingles, shared_shingles, ["shingle"], "left_semi"
    ).groupBy("node", "n_shingles")
    return (
        shared_by_node.count()
        .where(rule.holds(F.col("count"), F.col("n_shingles")))
        .select("node")
    )


def _build_cross_component_tiles(
    members: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Build tiles pairing each node outside its cell's largest component with all other members."""
    is_outside = F.col("root") != F.col("cell")
    block_counts = members.groupBy("cell").agg(
        _blocks_needed(rule, is_outside).alias("n_apart"),
        _blocks_needed(rule, ~is_outside).alias("n_inside"),
    )
    rows = join_lookup(
        members, store(block_counts.where(F.col("n_apart") > 0)), ["cell"], "inner"
    )
    n_outside = F.col("n_apart")
    n_inside = F.col("n_inside")
    n_blocks = n_outside + n_inside
    block_id = F.when(is_outside, _assign_block(n_outside)).otherwise(
        n_outside + _assign_block(n_inside)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_blocks).otherwise(n_outside) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other_id: F.least(block_id, other_id) * n_blocks
        + F.greatest(block_id, other_id),
    )
    return rows.select("cell", "node", "root", tiles.alias("tiles"))


def _find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return edges between the ``root`` values of members that are connected within a tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sets = rule.sets(tile["text"])
        roots = tile["root"].to_numpy()
        intersections = _intersection_sizes(sets)
        adjacency = rule.holds(
            intersections, sets.lengths[:, None] + sets.lengths - intersections
        )
        new_roots = roots[_component_roots(adjacency | (roots[:, None] == roots))]
        return pa.table({"node": roots, "root": new_roots}).filter(roots != new_roots)

    rows = (
        members.join(texts, "node")
        .withColumn("tile", F.explode("tiles"))
        .drop("node", "tiles")
    )
    return rows.groupBy("cell", "tile").applyInArrow(
        build_spanning_forest, "node bigint, root bigint"
    )


def _intersection_sizes(sets: HashSequences) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) via incidence matrix products."""
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row_ids = offsets_to_segment_ids(sets.offsets)[order[is_shared]]
    column_ids = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sets.lengths), len(sets.lengths)), np.int64)
    split_points = np.flatnonzero(run_start_mask(column_ids // _COLUMNS_PER_MATMUL))[1:]
    for rows, columns in zip(
        np.split(row_ids, split_points),
        np.split(column_ids % _COLUMNS_PER_MATMUL, split_points),
    ):
        incidence = np.zeros(
            (len(intersections), columns.max(initial=0) + 1), np.float32
        )
        incidence[rows, columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
