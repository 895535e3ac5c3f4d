"""Near-duplicate detection using Order MinHash, verified by banded alignment.

Identical texts collapse into one node. Nodes that share a sketch value form an LSH bucket. Every
near-duplicate pair in a bucket ends up in the same cluster, without enumerating all pairs:

1. Each member is aligned with the bucket's pivot, which resolves most groups in linear time.
2. Buckets whose non-pivot members still span several clusters are split into tiles of bounded size.
   A tile only aligns texts from different clusters that share enough shingles, and members of the
   bucket's largest cluster are never tiled against each other.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from karmalens.functions.numbers import encode_sort_key
from karmalens.llm.blocks import Ragged, iter_text_blocks
from karmalens.llm.components import connected_components
from karmalens.llm.frames import (
    select_kept_rows,
    row_key,
    split_by_bloom_filter,
    stored,
    text_bytes,
    text_or_empty,
    add_group_aggregates,
)
from karmalens.llm.shingles import NearDuplicateConfig, hash_with_occurrence_index
from karmalens.session import get_shuffle_partitions

DEFAULT_SIMILARITY = NearDuplicateConfig()
TILE_BYTES = 1 << 20

# Fixed overhead added to each text's byte size, which bounds the number of short texts per tile.
_TEXT_OVERHEAD_BYTES = 1024
# Total member size that justifies one more salt, and so one more copy of the pivot's text.
_BYTES_PER_SALT = 64 << 10
# Salted keys are hash partitioned, which only balances the load if each task gets several.
_SALTS_PER_TASK = 8


def find_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster rows into the connected components of the near-duplicate graph.

    Returns, for each row, ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size``
    in rows, ``kept`` and the row's ``key``. The row with the smallest id is kept; if several texts
    in the cluster share that id, the tie is broken by hash. Texts without words, including nulls,
    form one cluster. Null ids sort last. Duplicate rows are each counted and get the same result.
    """
    sketches = stored(_compute_lsh_buckets(docs, config), "sketches")
    deduplicated = sketches.drop("key").dropDuplicates(["digest"])
    nodes = stored(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members = _build_bucket_members(nodes)
    texts = _select_candidate_texts(docs, nodes, members)

    pivot_components = connected_components(_find_pivot_edges(members, texts, config))
    candidates = _prune_unmatchable_members(members, texts, config, tile_bytes)
    tiles = _assign_tiles(
        stored(
            _assign_component_roots(candidates, pivot_components, "node"), "members"
        ),
        tile_bytes,
    )
    tile_components = connected_components(_find_tile_edges(tiles, texts, config))

    clusters = _assign_component_roots(
        _assign_component_roots(
            nodes.select("digest", "node"), pivot_components, "node"
        ),
        tile_components,
        "root",
    )
    return _mark_representatives(
        sketches.select("key", "digest").join(clusters, "digest")
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest id, even if it is duplicated."""
    return select_kept_rows(docs, find_near_duplicates(docs, config))


def _text_digest(docs: DataFrame) -> Column:
    return unhex(sha2(text_or_empty(docs), 256)).alias("digest")


def _compute_lsh_buckets(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    @arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        block_sketches = [
            config.sketch(config.shingles(block))
            for _, block in iter_text_blocks(texts)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * config.sketches
        return pa.ListArray.from_arrays(offsets, np.concatenate(block_sketches).ravel())

    weight = (
        octet_length(text_or_empty(docs)).cast("bigint") + _TEXT_OVERHEAD_BYTES
    ).alias("weight")
    buckets = sketch(text_bytes(docs)).alias("buckets")
    return docs.select(row_key(docs).alias("key"), _text_digest(docs), weight, buckets)


def _build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each bucket's members except its ``pivot``, with the total bucket weight as ``load``.

    The pivot is the member whose shared buckets have the highest total member count. It is the most
    typical text in a group of duplicates, and therefore the one that most other members match.
    """
    members = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("n"), F.sum("weight").alias("load")
    )
    collisions = members.join(
        stored(bucket_stats.where(col("n") > 1), "buckets"), "bucket"
    )
    total_bucket_size = F.sum("n").over(Window.partitionBy("node"))
    collisions = stored(collisions.withColumn("company", total_bucket_size), "shared")
    pivot = max_by("node", encode_sort_key("company", "node")).alias("pivot")
    with_pivots = collisions.join(
        stored(collisions.groupBy("bucket").agg(pivot), "pivots"), "bucket"
    )
    return stored(
        with_pivots.where(col("node") != col("pivot")).drop("n", "company"), "members"
    )


def _select_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text of every node that shares a bucket with another node."""
    candidate_nodes = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_digests = stored(
        nodes.select("digest", "node").join(candidate_nodes, "node"), "wanted"
    )
    texts = docs.select(_text_digest(docs), text_bytes(docs))
    possible_matches, _ = split_by_bloom_filter(
        texts, col("digest"), candidate_digests.select("digest")
    )
    matched = possible_matches.join(candidate_digests, "digest").dropDuplicates(
        ["digest"]
    )
    return stored(matched.select("node", "text"), "texts")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def iter_shingle_sequences(column: pa.Array) -> Iterator[np.ndarray]:
        for _, block in iter_text_blocks(column):
            shingles = config.shingles(block)
            yield from (shingles[row] for row in range(len(block)))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_ids = batch["a"].to_numpy()
            unique_ids, first_indices = np.unique(pivot_ids, return_index=True)
            pivot_shingles = dict(
                zip(
                    unique_ids,
                    iter_shingle_sequences(batch["text_a"].take(first_indices)),
                )
            )
            is_match = map(
                config.aligns,
                map(pivot_shingles.get, pivot_ids),
                iter_shingle_sequences(batch["text_b"]),
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    return _join_members_to_pivots(members, texts).mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )


def _join_members_to_pivots(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each pivot ``a`` with each of its members ``b`` and attach both texts.

    Members of large buckets are salted (the ``lane`` column), with at most a few salts per task.
    The pivot's text is replicated once per salt, so a pivot never becomes a hot key.
    """
    max_salts = lit(_SALTS_PER_TASK * get_shuffle_partitions(members.sparkSession))
    num_salts = least(ceil(F.max("load") / _BYTES_PER_SALT), max_salts)
    pairs = members.groupBy("pivot", "node").agg(num_salts).toDF("a", "b", "lanes")
    salted_pairs = pairs.select("a", "b", pmod(xxhash64("b"), "lanes").alias("lane"))
    salted_pivots = (
        salted_pairs.select("a", "lane").distinct().join(texts.toDF("a", "text_a"), "a")
    )
    return salted_pairs.join(texts.toDF("b", "text_b"), "b").join(
        salted_pivots, ["a", "lane"]
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig, tile_bytes: int
) -> DataFrame:
    """Drop members of oversized buckets that have too many shingles no other such member has.

    These texts cannot reach the similarity threshold with any member. Pruning them empties buckets
    whose texts only share a passage, which would otherwise produce a quadratic number of tiles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"]):
                shingles = hash_with_occurrence_index(config.shingles(block))
                row_indices = shingles.owners()
                node = batch["node"][rows].take(row_indices)
                size = shingles.sizes()[row_indices]
                values = shingles.values.view(np.int64)
                yield pa.record_batch({"node": node, "size": size, "shingle": values})

    large_bucket_members = members.where(col("load") > tile_bytes)
    if large_bucket_members.isEmpty():
        return members
    shingles = texts.join(
        large_bucket_members.select("node").distinct(), "node"
    ).mapInArrow(explode_shingles, "node bigint, size bigint, shingle bigint")
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_shingle_counts = (
        shingle_stats.where(col("holders") == 1).groupBy("node", "size").count()
    )
    max_overlap = (col("size") - col("count")) / col("size")
    unmatchable = unique_shingle_counts.where(max_overlap < config.threshold - 1e-9)
    small_bucket_members = members.where(col("load") <= tile_bytes)
    return small_bucket_members.unionByName(
        large_bucket_members.join(unmatchable, "node", "left_anti")
    )


def _assign_component_roots(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    """Set ``root`` to the component root of the node in ``node_col``, or to the node itself."""
    roots = components.select(col("node").alias(node_col), col("root").alias("found"))
    joined = df.join(roots, node_col, "left")
    return joined.withColumn("root", coalesce("found", node_col)).drop("found")


def _assign_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash the members of unresolved buckets into blocks and replicate each block to its tiles.

    The largest cluster in an oversized bucket (its ``core``) occupies the first blocks. A tile is a
    pair of blocks whose ``second`` is not a core block.
    """
    clusters = members.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"))
    bucket_stats = clusters.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.sum("weight").alias("total"),
        F.max(struct("weight", "root")).alias("largest"),
    )
    core = when(col("total") > tile_bytes, col("largest"))
    core_weight = coalesce(core["weight"], lit(0))
    unresolved = bucket_stats.where(col("classes") > 1).select(
        "bucket",
        core["root"].alias("core"),
        ceil(core_weight / tile_bytes).alias("core_blocks"),
        ceil((col("total") - core_weight) / tile_bytes).alias("other_blocks"),
    )
    in_core = col("root").eqNullSafe(col("core"))
    node_hash = xxhash64("node")
    block = when(in_core, pmod(node_hash, "core_blocks")).otherwise(
        col("core_blocks") + pmod(node_hash, "other_blocks")
    )
    partner_blocks = sequence(
        when(in_core, col("core_blocks")).otherwise(0),
        col("core_blocks") + col("other_blocks") - 1,
    )
    replicated = members.join(stored(unresolved, "unsettled"), "bucket").select(
        "bucket",
        "node",
        "root",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile_cols = {
        "first": least("block", "partner"),
        "second": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_cols).drop("partner")


def _find_tile_edges(
    tiles: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return one edge between roots for each pair of clusters merged within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        # The chosen edges depend on row order, so sort to keep task retries deterministic.
        tile = tile.sort_by("node")
        shingles = config.shingles(Ragged.of_bytes(tile["text"].to_pylist()))
        codes, unique_shingles = pd.factorize(
            hash_with_occurrence_index(shingles).values
        )
        sizes = shingles.sizes()
        roots = tile["root"].to_numpy().copy()
        block, first, second = (
            tile[name].to_numpy() for name in ("block", "first", "second")
        )
        is_pending = block == first
        edges = []
        for probe in np.flatnonzero(block == second):
            is_pending[probe] = False
            if not (is_pending & (roots != roots[probe])).any():
                continue
            in_probe = np.zeros(len(unique_shingles), bool)
            in_probe[codes[shingles.bounds[probe] : shingles.bounds[probe + 1]]] = True
            overlap = np.add.reduceat(
                in_probe[codes], shingles.bounds[:-1], dtype=np.int64
            )
            is_candidate = overlap >= config.matches_needed(sizes + sizes[probe])
            for candidate in np.flatnonzero(is_pending & is_candidate):
                in_other_cluster = roots[candidate] != roots[probe]
                if in_other_cluster and config.aligns(
                    shingles[probe], shingles[candidate]
                ):
                    edges.append((roots[probe], roots[candidate]))
                    roots[roots == roots[candidate]] = roots[probe]
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])

    grouped_tiles = tiles.join(texts, "node").groupBy("bucket", "first", "second")
    return grouped_tiles.applyInArrow(find_edges, "a bigint, b bigint")


def _mark_representatives(df: DataFrame) -> DataFrame:
    df = stored(df.select("key", "root"), "classes")
    sort_key = struct(col("key.doc_id").isNull(), "key")
    with_cluster_stats = add_group_aggregates(
        df, "root", spread_by="key", best=(F.min, sort_key), class_size=(F.sum, lit(1))
    )
    return with_cluster_stats.select(
        "key.doc_id",
        col("best.key.doc_id").alias("class_id"),
        "class_size",
        (col("key") == col("best.key")).alias("kept"),
        "key",
    )
