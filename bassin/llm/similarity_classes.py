"""Cluster similar texts into connected components, verifying every edge on the full shingle sets.

1. LSH banding finds candidate groups, and only their texts are fetched. Exact duplicates share one node.
2. Each group is verified in bounded-size tiles, comparing all pairs with a matrix product. A group
   that fits in one tile needs no more work. A larger one is split, with its leader replicated to each tile.
3. Union-find merges the edges from all tiles. A large group of near-duplicates is now mostly one component.
4. Members outside the main component of a large group are verified against the rest of that group.

No candidate is dropped. Tiles emit spanning forests, so pairs are never materialized as rows. Only
step 4 can take superlinear time, when very many texts share a band but fall below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bassin.llm.banding import find_candidate_groups
from bassin.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    row_sums,
    run_start_mask,
    slice_by_size,
)
from bassin.llm.shingling import ShingleSimilarity
from bassin.llm.steps import checkpoint_to_storage
from bassin.llm.union_find import EDGE_SCHEMA, build_spanning_forest, union_find
from bassin.operators.joins import lookup_join

# Maximum number of shingle columns per matrix product within a tile.
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TilingConfig:
    """Approximate limits on the texts and bytes per block. A tile consists of one or two blocks."""

    texts: int = 512
    bytes: int = 1 << 20

    def n_blocks(self, n_texts: Column, n_bytes: Column) -> Column:
        return least(
            greatest(ceil(n_texts / self.texts), ceil(n_bytes / self.bytes)), n_texts
        )


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit content hash that identifies a text."""
    return struct(xxhash64(text).alias("tag"), xxhash64(lit(1), text).alias("check"))


def assign_similarity_classes(
    df: DataFrame, similarity: ShingleSimilarity, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Cluster rows by text similarity and return their keys, `fingerprint` and `class_id`.

    Expects a non-null `text` column and narrow key columns. Rows missing from the result are
    singletons, as are all rows without shingles.
    """
    hashed_df = df.withColumn("tag", xxhash64("text"))
    groups = find_candidate_groups(hashed_df, similarity)
    metadata_cols = {
        "fingerprint": fingerprint("text"),
        "size": octet_length("text"),
        "row": monotonically_increasing_id(),
    }
    # The candidate set grows with the corpus, so always use a sort-merge join rather than a broadcast.
    candidate_hashes = groups.select("tag").distinct().hint("merge")
    candidates_df = checkpoint_to_storage(
        lookup_join(hashed_df, candidate_hashes, ["tag"]).withColumns(metadata_cols)
    )
    nodes = checkpoint_to_storage(
        candidates_df.groupBy("tag", "fingerprint", "size").agg(
            F.min("row").alias("node")
        )
    )
    texts = candidates_df.select(col("row").alias("node"), "text").hint("merge")

    def verify_tiles(tile_assignments: DataFrame) -> DataFrame:
        members = collect_list(struct("node", "text")).alias("members")
        tiles = (
            lookup_join(tile_assignments, texts, ["node"])
            .groupBy("leader", "tile")
            .agg(members)
        )
        return tiles.select("members").mapInArrow(
            partial(_tile_links, similarity), EDGE_SCHEMA
        )

    members = _with_block_counts(
        lookup_join(groups, nodes.drop("fingerprint"), ["tag"]), tiling
    )
    roots = union_find(verify_tiles(_build_leader_tiles(members)))
    large_groups = members.filter("n_blocks > 1")
    if not large_groups.isEmpty():
        extra_edges = verify_tiles(
            _build_unmatched_tiles(_with_roots(large_groups, roots), tiling)
        )
        roots = union_find(
            roots.withColumnRenamed("root", "neighbour").unionByName(extra_edges)
        )
    classes = _with_roots(nodes, roots).select(
        "fingerprint", col("root").alias("class_id")
    )
    return lookup_join(
        candidates_df.drop("text", "tag", "size", "row"), classes, ["fingerprint"]
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(nodes, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _with_block_counts(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Add each group's block count to its members and drop singleton groups."""
    totals = members.groupBy("leader").agg(
        count("*").alias("n_texts"), F.sum("size").alias("n_bytes")
    )
    n_blocks = tiling.n_blocks(col("n_texts"), col("n_bytes")).alias("n_blocks")
    return checkpoint_to_storage(
        lookup_join(
            members, totals.filter("n_texts > 1").select("leader", n_blocks), ["leader"]
        )
    )


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node", "leader"), col(n_blocks_col))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(col("tag") == col("leader"), all_blocks).otherwise(
        array(_block_id("n_blocks"))
    )
    return members.select("leader", explode(blocks).alias("tile"), "node")


def _build_unmatched_tiles(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Build tiles pairing each block outside the main component with every other block of its group."""
    members = checkpoint_to_storage(members.select("leader", "node", "size", "root"))
    components = members.groupBy("leader", "root").agg(
        count("*").alias("n_texts"), F.sum("size").alias("n_bytes")
    )
    totals = components.groupBy("leader").agg(
        F.max(struct("n_texts", "n_bytes", "root")).alias("main"),
        F.sum("n_texts").alias("n_texts"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    n_texts = col("main.n_texts")
    n_bytes = col("main.n_bytes")
    block_counts = totals.select(
        "leader",
        col("main.root").alias("main_root"),
        tiling.n_blocks(n_texts, n_bytes).alias("n_main"),
        tiling.n_blocks(col("n_texts") - n_texts, col("n_bytes") - n_bytes).alias(
            "n_stray"
        ),
    )
    is_unmatched = col("root") != col("main_root")
    n_unmatched_blocks = col("n_stray")
    own_block = when(is_unmatched, _block_id("n_stray")).otherwise(
        n_unmatched_blocks + _block_id("n_main")
    )
    other_blocks = sequence(
        lit(0), n_unmatched_blocks - 1 + when(is_unmatched, col("n_main")).otherwise(0)
    )
    block_assignments = lookup_join(
        members, block_counts.filter(n_unmatched_blocks > 0), ["leader"]
    ).withColumn("own", own_block)
    block_pairs = block_assignments.withColumn("other", explode(other_blocks)).filter(
        "own != other"
    )
    return block_pairs.select(
        "leader", sort_array(array("own", "other")).alias("tile"), "node"
    )


def _tile_links(
    similarity: ShingleSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, texts = batch["members"].flatten().flatten()
        offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        for chunk in slice_by_size(
            row_sums(pc.binary_length(texts).to_numpy(), offsets), CHUNK_BYTES // 8
        ):
            chunk_start, chunk_stop = offsets[chunk.start], offsets[chunk.stop]
            sets = similarity.sets(texts[chunk_start:chunk_stop])
            tile_bounds = pairwise(
                (offsets[chunk.start : chunk.stop + 1] - chunk_start).tolist()
            )
            pairs = np.hstack(
                [
                    chunk_start + start + _similar_pairs(sets[start:stop], similarity)
                    for start, stop in tile_bounds
                ]
            )
            yield build_spanning_forest(
                *nodes.to_numpy()[pairs[:, pairs[0] < pairs[1]]]
            )


def _similar_pairs(sets: list[np.ndarray], similarity: ShingleSimilarity) -> np.ndarray:
    """Return the index pairs of the sets that meet the similarity threshold.

    Shingles unique to one set contribute to no intersection, so they are left out of the incidence matrix.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = np.append(run_start_mask(shingles[order]), True)
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        chunk = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return np.array(
        similarity.is_link(
            intersection_sizes, sizes[:, None] + sizes - intersection_sizes
        ).nonzero()
    )
