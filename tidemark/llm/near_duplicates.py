"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

1. Exact duplicates collapse into one node, whose BagMinHash signature is split into LSH bands.
2. Nodes that agree in a band share a bucket. Each is verified against the bucket's smallest node
   (its hub), so a cluster costs a few comparisons per member, however large it is.
3. A bucket that still spans several clusters may contain matches that do not involve the hub. Its
   members go through an exact prefix filter, which prunes texts that only share a passage. For each
   remaining token, a few pivots are verified against the nodes of other clusters that contain it.
4. Any unresolved nodes form groups of mutually similar texts, such as pages from one template.
   Each group is split into blocks, and every pair of blocks that shares an unresolved token forms
   a tile. A task compares the tile exactly and returns only the edges that merge two clusters.

Steps 3 and 4 add no false negatives. Buckets are never truncated, large buckets are never collected
in one task, and nodes already in the same cluster are not compared again. For a group with many
clusters, the number of tiles is quadratic in the size of the group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bag_minhash import Bags, compute_band_hashes
from tidemark.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    apply_text_udf,
    to_struct_array,
    expand_segments,
)
from tidemark.llm.components import connected_components
from tidemark.llm.corpus import content_digest, with_row_struct, whole_text
from tidemark.llm.sieve import BloomFilter
from tidemark.operators.skew import SkewAwareGroups, join_lookup
from tidemark.session import shuffle_partitions
from tidemark.sources.scratch import materialize

_PIVOTS = 32
# Approximate number of texts and tokens that a task compares at once.
_SMALL_BUCKET, _TILE_TOKENS = 2048, 1 << 20
_BLOCK_ROWS = 64
_PARITY_WORDS = 16
# Tolerance that keeps floating-point bounds conservative.
_ROUNDING = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for a match and the LSH parameters for finding candidates.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A pair with similarity
    ``s`` is missed by all bands with probability ``(1 - s**rows) ** bands``: by default three in
    a million at the threshold, and less than one in a trillion at 0.9 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH band hashes, or an empty list if it has no words."""
        bags = Bags.of_shingles(texts, self.shingle_words)
        non_empty = np.flatnonzero(bags.sizes())
        bags = bags._replace(elements=bags.elements + np.uint64(self.seed << 48))
        hashes = compute_band_hashes(bags, self.bands, self.rows)[non_empty]
        return to_list_array(
            hashes.reshape(-1), np.repeat(non_empty, self.bands), len(texts)
        )

    def tokens(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``tokens``, one per shingle occurrence, and their ``parity`` bitmap.

        Every token flips one bit of the bitmap, so the Hamming distance between two bitmaps is a
        lower bound on the number of tokens in which the texts differ.
        """
        text_indices, token_hashes = Bags.of_shingles(texts, self.shingle_words).units()
        parity = np.zeros((len(texts), _PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            parity,
            (text_indices, (token_hashes >> 6) % _PARITY_WORDS),
            1 << (token_hashes & 63),
        )
        return to_struct_array(
            tokens=to_list_array(token_hashes.view(np.int64), text_indices, len(texts)),
            parity=pa.array(list(parity.view(np.int64))),
        )

    def between(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Compute the exact weighted Jaccard similarity of two text arrays, element-wise."""
        bags, other_bags = (
            Bags.of_shingles(side, self.shingle_words) for side in (texts, other_texts)
        )
        return pa.array(bags.similarity(other_bags))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and the text ``digest`` per row.

    A cluster is a connected component of matching texts, and ``class_size`` is its row count. Its
    representative has ``kept`` set and supplies ``class_id``. It is the row with the smallest id,
    nulls last, with ties broken by the smallest digest. Duplicate rows get identical results.

    A text shorter than a shingle counts as one shingle. Texts without words only match exact
    duplicates, and a null text is treated as empty. Texts are never truncated, other columns are
    ignored, and an empty input gives an empty result.
    """
    buckets = apply_text_udf(similarity.buckets, "array<bigint>", "text")
    signatures = materialize(
        docs.select(
            "doc_id", content_digest().alias("digest"), buckets.alias("buckets")
        )
    )
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id")
    nodes = materialize(
        signatures.groupBy("digest")
        .agg(
            F.min(rank).alias("rank"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_shared_buckets(nodes)
    texts = _get_node_texts(docs, nodes.join(members.select("node").distinct(), "node"))
    hub_pairs = members.filter(F.col("node") != F.col("hub"))
    roots = connected_components(
        _verify_pairs(hub_pairs.select("node", "hub"), texts, similarity)
    )
    unresolved_texts = texts.join(_find_unresolved_nodes(hub_pairs, roots), "node")
    return _assign_clusters(
        signatures, nodes, _merge_similar_clusters(unresolved_texts, roots, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one representative row per cluster, keeping all columns.

    Only rows that pass a Bloom filter of the dropped and duplicated rows' ids are shuffled.
    """
    duplicate_keys = materialize(
        find_near_duplicates(docs, similarity)
        .groupBy(F.struct("doc_id", "digest").alias("key"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    keyed_docs = with_row_struct(
        docs, key=F.struct("doc_id", content_digest().alias("digest"))
    )
    id_hash = F.xxhash64("key.doc_id")
    candidates, unaffected = BloomFilter(duplicate_keys, id_hash).split(
        keyed_docs, id_hash
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.filter("NOT kept"), "key", "left_anti"
    )
    return unaffected.unionByName(deduplicated).select("row.*")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` (the smallest node) for multi-node buckets."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize(join_lookup(members, hubs.drop("members"), "bucket"))


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``text``, Bloom-filtering other texts before the shuffle."""
    node_digests = materialize(nodes.select("digest", "node"))
    texts = docs.select(content_digest().alias("digest"), whole_text().alias("text"))
    candidates = BloomFilter(node_digests, F.xxhash64("digest")).sift(
        texts, F.xxhash64("digest")
    )
    return materialize(
        candidates.dropDuplicates(["digest"])
        .join(node_digests, "digest")
        .drop("digest")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs that meet the threshold. Only the second column may be skewed."""
    pairs = materialize(pairs.toDF("node", "other").distinct())
    other_texts = texts.select(
        F.col("node").alias("other"), F.col("text").alias("other_text")
    )
    text_pairs = SkewAwareGroups(pairs, ["other"]).join(
        pairs.join(texts, "node"), other_texts
    )
    is_match = (
        apply_text_udf(similarity.between, "double", "text", "other_text")
        >= similarity.threshold
    )
    return materialize(text_pairs.filter(is_match).select("node", "other"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _spans_multiple_clusters() -> Column:
    return (F.min("root") != F.max("root")).alias("spans_classes")


def _find_unresolved_nodes(hub_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for buckets that span several clusters, ignoring their hubs."""
    members = materialize(_with_root(hub_pairs.drop("hub"), roots))
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(_spans_multiple_clusters())
        .filter("spans_classes")
    )
    return (
        join_lookup(members, mixed_buckets, "bucket").select("node", "root").distinct()
    )


def _select_prefix_tokens(bags: DataFrame, threshold: float) -> DataFrame:
    """Select each text's rarest tokens, of which two matching texts must share at least one.

    Tokens unique to one cluster rank as the rarest and are omitted. If a token is the first one
    two texts share, only it and later tokens can overlap; ``reach`` is the maximum ``size`` of a
    matching text in that case.
    """
    tokens = bags.select(
        "node",
        "root",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), _spans_multiple_clusters()
    )
    shared_tokens = join_lookup(
        tokens.drop("root"), token_stats.filter("spans_classes"), "token"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    overlap, size = F.col("overlap"), F.col("size")
    return materialize(
        shared_tokens.withColumn(
            "overlap", F.row_number().over(frequency_window) + _ROUNDING
        )
        .filter(overlap >= threshold * size)
        .select(
            "token",
            "node",
            "size",
            (overlap * (1 + 1 / threshold) - size).alias("reach"),
        )
    )


def _merge_similar_clusters(
    texts: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge the clusters of all matching ``texts``, using pivots first and tiles for the rest."""
    bag = apply_text_udf(
        similarity.tokens, "tokens array<bigint>, parity array<bigint>", "text"
    )
    bags = materialize(texts.withColumn("bag", bag).select(*texts.columns, "bag.*"))
    roots, unresolved = _verify_pivots(
        _select_prefix_tokens(bags, similarity.threshold), bags, roots, similarity
    )
    if unresolved.isEmpty():
        return roots
    tiles = (
        _assign_tiles(
            unresolved.select("token", "node"), _assign_blocks(unresolved, roots)
        )
        .join(bags.select("node", "tokens", "parity"), "node")
        .repartition(shuffle_partitions(texts.sparkSession), "low", "high")
        .groupBy("low", "high")
    )
    edges = tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, similarity.threshold),
        "node long, other long",
    )
    return _merge_components(roots, materialize(edges))


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _verify_pivots(
    postings: DataFrame, bags: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Verify a few pivots from outside each token's largest cluster against its other nodes.

    Returns the updated roots and the non-pivot postings (token-node rows) of unresolved tokens:
    those that still have non-pivot nodes outside their largest cluster.
    """
    if postings.isEmpty():
        return roots, postings
    candidates = _find_cross_cluster_candidates(
        materialize(_with_root(postings, roots))
    )
    candidates = materialize(candidates.join(bags.select("node", "parity"), "node"))
    pivots = candidates.filter("is_pivot").select("token", F.struct("*").alias("pivot"))
    pairs = (
        SkewAwareGroups(candidates, ["token"])
        .join(candidates, pivots)
        .filter(_is_candidate_pair(similarity))
    )
    roots = _merge_components(
        roots, _verify_pairs(pairs.select("node", "pivot.node"), bags, similarity)
    )
    unresolved_tokens = (
        candidates.filter("is_outsider AND NOT is_pivot").select("token").distinct()
    )
    remaining = candidates.filter("NOT is_pivot").select(*postings.columns)
    return roots, materialize(join_lookup(remaining, unresolved_tokens, "token"))


def _assign_blocks(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each node a ``pool`` and a block ``number`` out of that pool's ``blocks``.

    A block is half a tile. A cluster large enough to fill a block gets its own ``pure`` pool. Other
    nodes are pooled by ``crowd``, their connected component in the graph of shared tokens.
    """
    hubs = postings.groupBy("token").agg(F.min("node").alias("hub"))
    hub_pairs = join_lookup(postings, hubs, "token").select("node", "hub").distinct()
    token_components = connected_components(materialize(hub_pairs))
    nodes = _with_root(postings.select("node", "size").distinct(), token_components)
    nodes = materialize(_with_root(nodes.withColumnRenamed("root", "crowd"), roots))
    size_in_blocks = (
        2
        * F.sum(F.greatest("size", F.lit(_TILE_TOKENS // _SMALL_BUCKET)))
        / _TILE_TOKENS
    )
    pooled = join_lookup(
        nodes, nodes.groupBy("root").agg((size_in_blocks >= 1).alias("pure")), "root"
    )
    pooled = materialize(
        pooled.withColumn("pool", F.expr("IF(pure, -1 - root, crowd)"))
    )
    pools = pooled.groupBy("pool").agg(F.ceil(size_in_blocks).alias("blocks"))
    block_number = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return materialize(
        join_lookup(pooled, pools, "pool").withColumn("number", block_number)
    )


def _assign_tiles(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate each node and its ``block`` to every tile (``low``, ``high``) it may match in.

    A pure pool is referenced as a single block range, which keeps the per-token lists short, and
    is never paired with itself.
    """
    block_range = "struct(pool, IF(pure, 0, number) AS first, IF(pure, blocks - 1, number) AS last)"
    block_ranges = F.expr(f"sort_array(collect_set({block_range})) AS spans")
    candidate_blocks = (
        join_lookup(
            postings,
            postings.join(nodes, "node").groupBy("token").agg(block_ranges),
            "token",
        )
        .select("node", "spans")
        .distinct()
        .select("node", F.explode("spans").alias("span"))
        .distinct()
        .join(nodes, "node")
        .filter("NOT pure OR span.pool != pool")
        .withColumn("other_number", F.explode(F.sequence("span.first", "span.last")))
    )
    block_id = F.xxhash64("pool", "number")
    other_block_id = F.xxhash64("span.pool", "other_number")
    tile_key = F.least(block_id, other_block_id).alias("low"), F.greatest(
        block_id, other_block_id
    ).alias("high")
    return candidate_blocks.select(
        "node", "root", "size", block_id.alias("block"), *tile_key
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the tile's matches as root pairs, with fewer edges than nodes."""
    tile = tile.sort_by("node")
    nodes, roots, sizes, blocks = (
        tile[name].to_numpy().copy() for name in ("node", "root", "size", "block")
    )
    candidates = _find_candidate_pairs(tile, threshold)
    pairs = np.searchsorted(nodes, [column.to_numpy() for column in candidates.columns])
    if tile["low"][0] != tile["high"][0]:
        pairs = pairs[:, blocks[pairs[0]] != blocks[pairs[1]]]
    vocabulary, tokens = np.unique(
        pc.list_flatten(tile["tokens"]).to_numpy(), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    in_left = np.zeros(len(vocabulary), bool)
    edges = []
    left_indices, group_starts = np.unique(pairs[0], return_index=True)
    for left, neighbors in zip(left_indices, np.split(pairs[1], group_starts[1:])):
        neighbors = neighbors[roots[neighbors] != roots[left]]
        left_tokens, (segment_ids, positions) = tokens[
            offsets[left] : offsets[left + 1]
        ], expand_segments(sizes[neighbors])
        in_left[left_tokens] = True
        overlap = np.bincount(
            segment_ids,
            in_left[tokens[offsets[neighbors][segment_ids] + positions]],
            len(neighbors),
        )
        in_left[left_tokens] = False
        matches = neighbors[
            overlap / (sizes[left] + sizes[neighbors] - overlap) >= threshold
        ]
        matched_roots = np.unique(roots[matches])
        edges += [(roots[left], root) for root in matched_roots]
        roots[np.isin(roots, matched_roots)] = roots[left]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])


def _find_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the cross-cluster pairs whose parity bitmaps are close enough to allow a match."""
    tile = tile.sort_by("node")
    nodes, roots, sizes = (tile[name].to_numpy() for name in ("node", "root", "size"))
    parities = pc.list_flatten(tile["parity"]).to_numpy().view(np.uint64)
    parity_words = parities.reshape(len(nodes), -1).T.copy()
    pairs = []
    for start in range(0, len(nodes), _BLOCK_ROWS):
        left, right = slice(start, start + _BLOCK_ROWS), slice(start, None)
        bit_counts = (
            np.bitwise_count(word[left, None] ^ word[right]) for word in parity_words
        )
        max_distance = _max_token_difference(
            sizes[left, None] + sizes[right], threshold
        )
        is_candidate = (sum(bit_counts, np.uint16(0)) <= max_distance) & (
            roots[left, None] != roots[right]
        )
        pairs.append(nodes[start + np.argwhere(np.triu(is_candidate))])
    return pa.table(list(np.vstack(pairs).T), ["node", "other"])


def _max_token_difference(
    total_size: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    """Return the maximum number of differing tokens for matching texts of this combined size."""
    return (1 - threshold) / (1 + threshold) * total_size + _ROUNDING


def _find_cross_cluster_candidates(postings: DataFrame) -> DataFrame:
    """Return the postings of cross-cluster tokens that pass the token's loosest size bounds.

    About ``_PIVOTS`` of a token's nodes outside its largest cluster are sampled as pivots, or all
    of them if there are fewer.
    """
    bounds = F.min("least_size").alias("least_size"), F.max("most_reach").alias(
        "most_reach"
    )
    token_stats = (
        postings.withColumnsRenamed({"size": "least_size", "reach": "most_reach"})
        .groupBy("token", "root")
        .agg(F.count("*").alias("holders"), *bounds)
        .groupBy("token")
        .agg(
            F.max(F.struct("holders", "root")).root.alias("main_root"),
            (F.sum("holders") - F.max("holders")).alias("outsiders"),
            *bounds,
        )
        .filter("outsiders > 0")
    )
    outside_main_cluster = F.col("root") != F.col("main_root")
    is_sampled = (
        F.pmod(F.xxhash64("node"), 1 << 40) / (1 << 40) * F.col("outsiders") < _PIVOTS
    )
    return (
        join_lookup(postings, token_stats, "token")
        .filter("size <= most_reach AND least_size <= reach")
        .withColumns(
            {
                "is_outsider": outside_main_cluster,
                "is_pivot": outside_main_cluster & is_sampled,
            }
        )
        .select(*postings.columns, "is_outsider", "is_pivot")
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Check that a node and a ``pivot`` differ in cluster and pass the size and parity filters."""
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("pivot.parity")[word]))
        for word in range(_PARITY_WORDS)
    )
    return F.expr(
        "root != pivot.root AND size <= pivot.reach AND pivot.size <= reach"
    ) & (
        hamming_distance
        <= _max_token_difference(
            F.col("size") + F.col("pivot.size"), similarity.threshold
        )
    )


def _assign_clusters(
    signatures: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    clustered_nodes = materialize(_with_root(nodes.drop("buckets"), roots))
    clusters = clustered_nodes.groupBy("root").agg(
        F.min(F.struct("rank", "digest")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    clusters_by_digest = join_lookup(
        clustered_nodes.select("root", "digest"), clusters, "root"
    ).select(
        "digest",
        F.col("first.rank.doc_id").alias("class_id"),
        "class_size",
        (F.col("first.digest") == F.col("digest")).alias("first_text"),
    )
    is_representative = F.col("first_text") & F.col("doc_id").eqNullSafe(
        F.col("class_id")
    )
    return join_lookup(signatures.drop("buckets"), clusters_by_digest, "digest").select(
        "doc_id", "class_id", "class_size", is_representative.alias("kept"), "digest"
    )
