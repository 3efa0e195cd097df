"""Tests for MinHash signatures and duplicate clusters against exact pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.event_log import measured
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_padded_documents,
    documents,
    generate_text,
    generate_words,
)
from tests.support import create_df, sort_rows, rows
from tidemark.llm import near_duplicates
from tidemark.llm.bag_minhash import Bags, compute_signatures
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def count_shingles(text: str) -> Counter:
    words = text.encode().lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    smaller, larger = sorted((left, right), key=len)
    overlap = (smaller & larger).total()
    return overlap and overlap / (left.total() + right.total() - overlap)


def replace_random_words(words: list[str], num_edits: int, seed) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [4]),
        ([1000, 5, 0], [700, 9, 300]),
        ([2**20], [2**19 + 1]),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard(first, second):
    weights = np.tile([first, second], (100, 1))
    bag_indices, columns = np.nonzero(weights)
    elements = (bag_indices // 2 * 10 + columns).astype(np.uint64)
    signatures = compute_signatures(
        Bags(len(weights), bag_indices, elements, weights[bag_indices, columns]), 128
    )
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(jaccard, abs=0.015)
    assert agreement.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.5)


def test_signatures_are_independent_of_batching():
    texts = pa.array(["one", generate_text(400, 1), "", "ha " * 5_000])
    unbatched = [
        SimilarityConfig().buckets(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert list(SimilarityConfig().buckets(texts)) == unbatched


def test_similarity_counts_repeated_shingles():
    pairs = [
        ("ha " * 104, "HA\n" * 54),
        ("a b", "a  b"),
        ("a b", "a b c"),
        ("", ""),
        ("a\0", "a"),
    ]
    similarities = SimilarityConfig().between(*map(pa.array, zip(*pairs)))
    assert similarities.to_pylist() == [0.5, 1, 0, 0, 0]


def test_connected_components_of_path_and_star_graphs(spark, tiny_batches):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2000, 2000),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    edges_df = create_df(spark, "a long, b long", edges).repartition(4)
    assert rows(connected_components(edges_df, links_per_task=50)) == expected


def test_stars_sharing_only_a_leaf_form_one_component(spark, tiny_batches):
    path = F.lit([1, 100, 50, 101, 2]).cast("array<bigint>")
    one_edge_per_partition_df = spark.range(0, 4, numPartitions=4).select(
        path[F.col("id")], path[F.col("id") + 1]
    )
    roots_df = connected_components(one_edge_per_partition_df, links_per_task=1)
    assert rows(roots_df) == [(2, 1), (50, 1), (100, 1), (101, 1)]


def test_clusters_match_all_pairs_comparison(spark, as_if_large):
    base_words = generate_words(140, "base")
    passage = generate_text(100, "passage")
    threshold_words = generate_words(54, "tie")
    texts = [
        # A sparse cluster with no central document, so most edges do not involve a pivot.
        *(replace_random_words(base_words, 2, seed) for seed in range(90)),
        *(f"{passage} {generate_text(8 + seed % 25, seed)}" for seed in range(60)),
        *(
            " ".join(generate_words(400, "chain")[i : i + 100])
            for i in range(0, 200, 8)
        ),
        *[generate_text(60, "copy")] * 40,
        *(generate_text(60, seed) for seed in range(100, 110)),
        *(" ".join(threshold_words[:count]) for count in (54, 44, 35)),
        *("ha " * count for count in (100, 95, 50)),
        *("Two words", "two\tWORDS", LONG_TEXT + " more"),
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    bags = {text or "": count_shingles(text or "") for _, text in records}
    clusters = {text: {text} for text in bags}
    for left, right in combinations(bags, 2):
        if jaccard_similarity(bags[left], bags[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = []
    for doc_id, text in records:
        member_ids = [
            other_id
            for other_id, other_text in records
            if (other_text or "") in clusters[text or ""]
        ]
        canonical_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append((doc_id, canonical_id, len(member_ids), doc_id == canonical_id))
    assert len(clusters[" ".join(threshold_words)]) == 2
    assert rows(
        find_near_duplicates(documents(spark, records)).drop("digest")
    ) == sort_rows(expected)


@pytest.mark.parametrize("repeats", [1, 3])
def test_deduplication_shuffles_only_near_duplicates_and_repeated_rows(
    spark, as_if_large, repeats
):
    records = [
        (1, generate_text(60, "a")),
        (2, generate_text(61, "a")),
        (None, generate_text(60, "b")),
        (3, None),
        (4, ""),
    ]
    unique_records = [(n, generate_text(20, n)) for n in range(10, 100)]
    deduplicated_df = drop_near_duplicates(
        create_padded_documents(spark, records * repeats + unique_records)
    )
    with measured(spark) as metrics:
        assert [row[0] for row in rows(deduplicated_df)] == [
            None,
            1,
            3,
            *range(10, 100),
        ]
    assert metrics.shuffled_bytes < (1 + len(records) * repeats) * 20_000


def test_bucket_splitting_preserves_clusters_of_templated_pages(spark, monkeypatch):
    def generate_page(seed: int) -> str:
        words = generate_words(150, "template")
        rng = random.Random(seed)
        for field in range(12):
            words[6 + 12 * field] = f"value{rng.randrange(3)}"
        return " ".join(words)

    monkeypatch.setattr(near_duplicates, "_PIVOTS", 2)
    monkeypatch.setattr(near_duplicates, "_SMALL_BUCKET", 100)
    bags, cluster_ids = [
        count_shingles(generate_page(seed)) for seed in range(300)
    ], list(range(300))
    for left, right in combinations(range(300), 2):
        if jaccard_similarity(bags[left], bags[right]) >= 0.8:
            ids_to_merge = cluster_ids[left], cluster_ids[right]
            cluster_ids = [
                min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                for cluster_id in cluster_ids
            ]
    assert 100 < len(set(cluster_ids)) < 200
    result_df = find_near_duplicates(
        documents(spark, [(seed, generate_page(seed)) for seed in range(300)])
    )
    assert rows(result_df, "doc_id", "class_id") == list(enumerate(cluster_ids))


def test_finds_all_pairs_just_above_threshold_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PIVOTS", 0)
    monkeypatch.setattr(near_duplicates, "_SMALL_BUCKET", 40)
    # Pages in different sections share 79 of 99 shingles; pages in the same section share 80 of 98.
    passage = " ".join(f"word{n}" for n in range(83))
    pages = [f"{passage} section{n // 2}" + f" a{n} b{n} c{n}" * 3 for n in range(120)]
    # Near duplicates of the first page form one cluster that is larger than a block.
    duplicates = [f"{pages[0]}x{n}" for n in range(50)]
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(pages + duplicates)))
    )
    expected = [n - n % 2 for n in range(120)] + [0] * 50
    assert rows(result_df, "doc_id", "class_id") == list(enumerate(expected))


def test_tile_returns_one_spanning_edge_per_near_duplicate():
    texts = pa.array([f"{generate_text(100, 'page')} end{n}" for n in range(300)])
    nodes = np.arange(300)
    bags = SimilarityConfig().tokens(texts)
    tile = {"node": nodes, "root": nodes, "size": bags.field("tokens").value_lengths()}
    tile |= {name: bags.field(name) for name in ("tokens", "parity")}
    tile |= dict.fromkeys(("block", "low", "high"), [0] * 300)
    edges = near_duplicates._find_spanning_edges(pa.table(tile), 0.8)
    assert edges.to_pydict() == {"node": [0] * 299, "other": list(range(1, 300))}


def test_candidate_pairs_match_pairwise_parity_bound():
    parities = np.random.default_rng(0).integers(0, 16, (150, 16))
    nodes = np.arange(150)
    bucket = {
        "node": nodes,
        "root": nodes // 2,
        "size": 60 + nodes,
        "parity": list(parities),
    }
    expected = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if a // 2 != b // 2
        and 9 * np.bitwise_count(parities[a] ^ parities[b]).sum() <= 120 + a + b
    ]
    candidates = near_duplicates._find_candidate_pairs(pa.table(bucket), 0.8)
    assert (
        0 < len(expected) < 11_000
        and list(zip(*candidates.to_pydict().values())) == expected
    )
