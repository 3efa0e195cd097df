"""Tests that parallel run planning matches a sequential pass over the backlog."""

import random

import pytest

from tests.support import at, make_journal_row, create_df, rows
from tidemark.operators.backlog import plan_runs
from tidemark.sources.tables import JOURNAL, VERSION_LOG


@pytest.mark.parametrize("limit", [1, 10, 400])
def test_plan_runs_matches_sequential_reference(spark, as_if_large, limit):
    choice = random.Random(limit).choice
    end_versions = {1: 300, 2: 9}
    watermarks = {1: 4, 2: 0}
    change_counts = {
        (e, v): choice([1, 1, 1, 2, 3, 9, 10, 11])
        for e in end_versions
        for v in range(1, end_versions[e])
    }
    journal = [
        make_journal_row(n, v, entity=e)
        for (e, v), count in change_counts.items()
        for n in range(count)
    ]

    expected = []
    for entity_id, watermark in watermarks.items():
        runs = []
        for version in range(watermark + 1, end_versions[entity_id]):
            count = change_counts[entity_id, version]
            if not runs or runs[-1][4] + count > limit:
                runs.append([entity_id, len(runs) + 1, version - 1, None, 0, 0])
            runs[-1][3:] = version, runs[-1][4] + count, max(runs[-1][5], count)
        expected += map(tuple, runs)

    version_log_df = create_df(spark, VERSION_LOG, [(1, 1, watermarks[1], 0, at(0), 0)])
    assert (
        rows(
            plan_runs(
                create_df(spark, JOURNAL, journal + journal[::5]), version_log_df, limit
            )
        )
        == expected
    )
