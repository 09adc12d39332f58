"""Near-duplicate clustering with SimHash fingerprints (Charikar, 2002) and BK-trees.

Texts are read once and never shuffled. Fingerprints are deduplicated, then assigned to shards of bounded size
so that any two within the Hamming radius share a shard. Each shard's BK-tree is joined to the blocks of
fingerprints that probe it, and each block emits a spanning forest rather than all matching pairs.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.bk_tree import BkTree, build_bk_tree
from tallylake.llm.rows import filter_by_keys
from tallylake.llm.text import (
    apply_in_slices,
    to_list_array,
    split_words,
    to_struct_array,
)
from tallylake.operators.graph import connected_components, find_component_roots
from tallylake.operators.keyed import skew_safe_join, union_all
from tallylake.session import materialize, materialize_with_metrics
from tallylake.sources.tables import create_local_df

_HASH_SEED = 42
_PROBE_BLOCKS_PER_SHARD = 4
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    shingle_words: int = 3
    radius: int = 2
    """Maximum Hamming distance at which two fingerprints are linked."""
    tree_size: int = 1024
    """Approximate number of fingerprints in each shard's tree."""
    broadcast_nodes: int = 500_000
    """Maximum total node count (16 bytes per node) for broadcasting the trees. Above it, a shuffle join is used."""


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the full text's SimHash as a signed 64-bit integer: the bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lower-cased. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` is treated as one shingle, and text that is null or has no words returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        shingles, text_ids = _shingles(*split_words(texts), shingle_words)
        hashes = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(_HASH_SEED),
        )
        return pa.array(
            _majority_bits(
                np.fromiter(hashes, "<u8", len(text_ids)), text_ids, len(texts)
            )
        )

    return apply_in_slices(fingerprint_batch, "long", text)


def near_duplicate_classes(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Null and empty texts have fingerprint 0 and are clustered like any others. Duplicate rows are preserved, a
    component's id is null only if all its keys are null, and other columns are ignored.
    Empty input returns no rows.
    """
    fingerprint_col = fingerprint(named(text_col), config.shingle_words).alias(
        "fingerprint"
    )
    hashed_df = materialize(
        documents.select(named(key_col).alias("key"), fingerprint_col)
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("least_key"))
    )

    edges = _build_edges(distinct_df.select("fingerprint"), config)
    graph = edges.select(
        F.lit("").alias("tenant_id"),
        *(F.col(endpoint).cast("string") for endpoint in edges.columns),
    )
    members = connected_components(graph).select(
        F.col("node").cast("long").alias("fingerprint"), "component"
    )
    min_keys = (
        members.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("least_key").alias("linked_key"))
    )
    clusters = distinct_df.join(
        skew_safe_join(members, min_keys, ["component"], "inner"), "fingerprint", "left"
    )
    return skew_safe_join(hashed_df, clusters, ["fingerprint"], "inner").select(
        F.col("key").alias(key_col),
        "fingerprint",
        F.coalesce("linked_key", "least_key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum key in each cluster, with all its columns, deduplicated by key."""
    clusters = near_duplicate_classes(
        documents.select(named(key_col).alias("doc_id"), named(text_col).alias("text")),
        config,
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    key_stats = clusters.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("stays"), F.count("*").alias("rows")
    )
    flagged_keys, num_duplicate_keys = materialize_with_metrics(
        key_stats.filter("NOT stays OR rows > 1"), F.count_if("stays")
    )
    unique_df = filter_by_keys(
        documents, key_col, flagged_keys.select("doc_id"), "left_anti"
    )
    if not num_duplicate_keys:
        return unique_df
    # Only rows with duplicate keys need to be shuffled for deduplication.
    duplicates_df = filter_by_keys(
        documents, key_col, flagged_keys.filter("stays").select("doc_id"), "left_semi"
    )
    return unique_df.union(duplicates_df.dropDuplicates([key_col]))


def _shingles(
    words: pa.Array, text_ids: np.ndarray, length: int
) -> tuple[pa.Array, np.ndarray]:
    padded_ids = np.append(text_ids, np.full(length, -1))
    is_first_word = np.diff(text_ids, prepend=-1) != 0
    starts = np.flatnonzero(is_first_word | (padded_ids[length - 1 : -1] == text_ids))
    parts = [
        words.take(
            pa.array(starts + i, mask=padded_ids[starts + i] != text_ids[starts])
        )
        for i in range(length)
    ]
    return (
        pc.binary_join_element_wise(*parts, b" ", null_handling="skip"),
        text_ids[starts],
    )


def _majority_bits(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes. Counting byte values takes 8 passes rather than 64."""
    unique_ids, starts, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    bin_offsets = np.repeat(np.arange(len(starts)) * 256, counts)
    majority_bytes = np.zeros((num_texts, 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + values, minlength=256 * len(unique_ids)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        majority_bytes[unique_ids, byte_index] = np.packbits(
            2 * bit_counts > counts[:, None], bitorder="little"
        )
    return majority_bytes.view("<i8").ravel()


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` blocks of its unset bits. Pairs within the radius match on at least one."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def _shard_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, int]:
    """Return (``shard``, ``fingerprint``) rows that co-locate every pair within the radius, and the row count.

    Fingerprints are bucketed by their masked bits. Buckets too large for a tree, as happens with many near
    duplicates, are split with wider masks without losing any pair. Singleton buckets have no pairs and are dropped.
    """
    pending_df, masks, completed_dfs, total_rows = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
        0,
    )
    needs_split = (F.col("count") > config.tree_size) & (
        F.bit_count(F.bitwise_not("mask")) > config.radius
    )
    while masks:
        # At most (radius + 1) ** depth masks, and each level leaves fewer bits in which a bucket's members can differ.
        extensions = [
            {"mask": mask, "wider": wider}
            for mask in masks
            for wider in _extend_mask(mask, config.radius)
        ]
        members = pending_df.join(
            F.broadcast(
                create_local_df(
                    pending_df.sparkSession, extensions, "mask long, wider long"
                )
            ),
            "mask",
        )
        members = members.select(
            "fingerprint",
            F.col("wider").alias("mask"),
            F.col("wider").bitwiseAND(F.col("fingerprint")).alias("bits"),
        )
        bucket_sizes = (
            members.groupBy("mask", "bits").count().filter(F.col("count") > 1)
        )
        bucketed_df, num_completed, masks = materialize_with_metrics(
            skew_safe_join(members, bucket_sizes, ["mask", "bits"], "inner"),
            F.count_if(~needs_split),
            F.collect_set(F.when(needs_split, F.col("mask"))),
        )
        completed_dfs.append(bucketed_df.filter(~needs_split))
        pending_df = bucketed_df.filter(needs_split)
        total_rows = total_rows + num_completed
    shard = F.pmod(
        F.xxhash64("mask", "bits"), F.lit(total_rows // config.tree_size + 1)
    )
    return (
        union_all(completed_dfs).select(shard.alias("shard"), "fingerprint"),
        total_rows,
    )


def _build_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build (``origin``, ``destination``) edges with the same connected components as all pairs within the radius."""

    @F.arrow_udf("fingerprints array<long>, edges array<long>")
    def build_trees(shards: pa.Array) -> pa.Array:
        nodes, edges = zip(
            *(build_bk_tree(shard.values.to_numpy()) for shard in shards)
        )
        return to_struct_array(fingerprints=nodes, edges=edges)

    @F.arrow_udf("array<struct<origin: long, destination: long>>")
    def build_forests(trees: pa.Array, blocks: pa.Array) -> pa.Array:
        forests = [
            _spanning_forest(
                BkTree(*(field.values.to_numpy() for field in tree.values())),
                block.values,
                config.radius,
            )
            for tree, block in zip(trees, blocks)
        ]
        origins, destinations = map(np.concatenate, zip(*forests))
        block_ids = np.repeat(
            np.arange(len(blocks)), [len(block_origins) for block_origins, _ in forests]
        )
        return to_list_array(
            to_struct_array(origin=origins, destination=destinations),
            block_ids,
            len(blocks),
        )

    sharded_df, num_nodes = _shard_fingerprints(fingerprints, config)
    members = F.collect_set("fingerprint").alias("members")
    trees = materialize(
        sharded_df.groupBy("shard")
        .agg(members)
        .select("shard", build_trees("members").alias("tree"))
    )
    blocks = sharded_df.groupBy(
        "shard", F.pmod(F.xxhash64("fingerprint"), F.lit(_PROBE_BLOCKS_PER_SHARD))
    ).agg(members)
    joined_df = blocks.join(
        F.broadcast(trees) if num_nodes <= config.broadcast_nodes else trees, "shard"
    )
    return joined_df.select(F.inline_outer(build_forests("tree", "members"))).dropna()


def _spanning_forest(
    tree: BkTree, probes: pa.Array, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each matched node to the lowest-indexed node in its component. A probe always matches its own node."""
    probe_ids, node_ids = tree.within(probes.to_numpy(), radius)
    num_nodes = len(tree.fingerprints)
    roots = find_component_roots(
        num_nodes + probe_ids, node_ids, num_nodes + len(probes)
    )[:num_nodes]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return tree.fingerprints[non_roots], tree.fingerprints[roots[non_roots]]
