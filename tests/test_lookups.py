"""Tests that ID range lookups on a stored history find every match while limiting the scan."""

import random

import pytest
from tests.support import create_df, rows
from tidemark.sources.lookups import MAX_RANGES, compute_id_ranges, in_ranges
from tidemark.sources.tables import ENVELOPES

MAX_LONG = 2**63 - 1


@pytest.mark.parametrize(
    "ids, highest",
    [
        ([], 5),
        ([None, 6], 5),
        ([-MAX_LONG - 1, -1, 0, MAX_LONG - 1, MAX_LONG], MAX_LONG),
        (random.Random(0).sample(range(10**6), 5_000), 900_000),
        ([10**18 + n * n for n in range(500)], 10**18 + 10**6),
    ],
)
def test_bounded_number_of_ranges_covers_all_ids_up_to_highest(spark, ids, highest):
    ids_df = create_df(spark, "id bigint", zip(ids))
    ranges = compute_id_ranges(ids_df, "id", highest)
    assert sum(first < last for first, last in ranges) <= MAX_RANGES
    assert rows(ids_df.filter(in_ranges("id", ranges))) == rows(
        ids_df.filter(ids_df.id <= highest)
    )
