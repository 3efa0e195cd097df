"""Tests for bin packing and for reconstructing documents from packed sequences."""

import random
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_token_files import expected_token_ids, unpack_token_ids
from tests.support import sort_rows, collect_dicts
from tidemark.llm.packing import (
    DEFAULT_COSTS,
    best_fit_decreasing,
    pack_documents,
    training_costs,
)
from tidemark.llm.queries import default_encoder


def test_items_are_assigned_to_best_fitting_bin():
    assert best_fit_decreasing([6, 1, 8, 3, 2], {10: 1}) == [
        (10, [2, 4]),
        (10, [0, 3, 1]),
    ]


def test_new_bins_minimize_cost_per_token_and_ties_are_stable():
    assert best_fit_decreasing([4, 4, 4], {4: 5, 8: 8}) == [(8, [0, 1]), (4, [2])]
    assert best_fit_decreasing([4, 4, 4], {4: 3, 8: 8}) == [
        (4, [0]),
        (4, [1]),
        (4, [2]),
    ]


def test_underfilled_bins_are_downsized():
    assert best_fit_decreasing([6, 6], {6: 7, 10: 10}) == [(6, [0]), (6, [1])]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)))
def test_each_item_is_packed_once_and_bins_use_smallest_sufficient_capacity(sizes):
    bins = best_fit_decreasing(sizes, training_costs([8, 16, 32]))
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(sizes))
    )
    for capacity, items in bins:
        load = sum(sizes[item] for item in items)
        assert capacity == min(size for size in (8, 16, 32) if size >= load)


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)), st.sampled_from([4, 64, 49_152]))
def test_bins_match_linear_scan_reference(sizes, attention_span):
    costs = training_costs([8, 16, 32], 8, attention_span)
    bins = []

    def find_cheapest_capacity(min_capacity: int, expected_load: int) -> int:
        candidates = (capacity for capacity in costs if capacity >= min_capacity)
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, expected_load),
        )

    for step, item in enumerate(
        sorted(range(len(sizes)), key=lambda item: -sizes[item])
    ):
        if not any(bin_["room"] >= sizes[item] for bin_ in bins):
            capacity_shortfall = sum(sizes) - sum(bin_["capacity"] for bin_ in bins)
            capacity = find_cheapest_capacity(
                sizes[item], max(sizes[item], capacity_shortfall)
            )
            bins.append(
                {"capacity": capacity, "room": capacity, "items": [], "used": step}
            )
        candidate_bins = (bin_ for bin_ in bins if bin_["room"] >= sizes[item])
        best_bin = min(candidate_bins, key=lambda bin_: (bin_["room"], -bin_["used"]))
        best_bin |= {
            "room": best_bin["room"] - sizes[item],
            "items": [*best_bin["items"], item],
            "used": step,
        }
    loads = (bin_["capacity"] - bin_["room"] for bin_ in bins)
    assert best_fit_decreasing(sizes, costs) == [
        (find_cheapest_capacity(n, n), bin_["items"]) for n, bin_ in zip(loads, bins)
    ]


def test_mixed_sequence_lengths_cost_less_than_max_length_only():
    rng = random.Random(0)
    sizes = [min(1 + int(rng.lognormvariate(6.5, 1)), 8192) for _ in range(5_000)]
    capacities = [capacity for capacity, _ in best_fit_decreasing(sizes, DEFAULT_COSTS)]
    assert sum(sizes) > 0.99 * sum(capacities)
    assert (
        sum(map(DEFAULT_COSTS.get, capacities))
        < sum(sizes) / 8192 * DEFAULT_COSTS[8192]
    )


def test_sequences_contain_each_token_exactly_once(spark):
    encoder = default_encoder()
    records = [(n, generate_text(n % 70, n)) for n in range(200)] + EDGE_CASE_ROWS
    costs = training_costs([64, 128, 256])
    sequences = collect_dicts(
        pack_documents(documents(spark, records), encoder, costs, lot_bytes=300_000)
    )
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    chunks = []
    for row in sequences:
        ids, ends = unpack_token_ids(row["ids"]), list(accumulate(row["lengths"]))
        assert len(ids) == row["capacity"] in costs
        assert ends[-1] == row["n_tokens"] and not any(ids[ends[-1] :])
        chunks += zip(
            row["doc_ids"],
            row["starts"],
            (ids[start:end] for start, end in zip([0, *ends], ends)),
        )
    doc_ids, texts = zip(*records)
    assert sort_rows(chunks) == sort_rows(
        (doc_id, start, ids[start : start + 256])
        for doc_id, ids in zip(doc_ids, expected_token_ids(encoder, texts))
        for start in range(0, len(ids), 256)
    )
