"""Boundary tests for reports, using small inputs with hand-computed results."""

from datetime import timedelta

from tests.support import (
    at,
    make_journal_row,
    append_rows,
    create_df,
    key,
    register_tables,
    rows,
)
from tidemark.operators.changes import key_lifetimes
from tidemark.reports import activity, audits, health
from tidemark.sources.tables import (
    AUTHORITIES,
    ENTITIES,
    ERROR_LOG,
    ITEM_LOG,
    JOURNAL,
    VERSION_LOG,
)

HEALTH_TABLES = (JOURNAL, VERSION_LOG, ENTITIES, AUTHORITIES)


def test_exact_five_minute_gap_does_not_split_error_burst(spark):
    offset_seconds = {2: 0, 1: 0, 3: 300, 4: 600.000001}
    errors = [
        (n, 7, "", at(0) + timedelta(seconds=s)) for n, s in offset_seconds.items()
    ]
    bursts = health.error_bursts(create_df(spark, ERROR_LOG, errors))
    assert rows(bursts, "first_error_id", "error_count") == [(1, 3), (4, 1)]


def test_lag_percentiles_use_nearest_rank(spark):
    # Twenty lags from -10 to 9 hours, plus one change that has not been extracted yet.
    changes = [make_journal_row(n, n + 1, hour=n) for n in range(21)]
    runs = create_df(spark, VERSION_LOG, [(1, 1, 20, 20, at(9)), (2, 1, 20, 0, at(50))])
    lag = health.extraction_lag(create_df(spark, JOURNAL, changes * 2), runs)
    assert rows(lag) == [(1, 20, 1, -3600, 8 * 3600, 9 * 3600)]


def test_retention_loss_excludes_changes_exactly_at_deadline(store):
    register_tables(store, 1)
    append_rows(
        store,
        JOURNAL,
        [
            make_journal_row("a", 1, hour=1),
            make_journal_row("a", 2, hour=2),
            make_journal_row("b", 1, hour=1),
        ],
    )
    loss = health.retention_loss(*map(store.read, HEALTH_TABLES), at(50))
    assert rows(loss, "lost_changes", "lost_keys", "next_deadline") == [(2, 1, at(50))]


def test_delete_without_prior_insert_has_null_inserted_version(spark):
    lifetimes = key_lifetimes(
        create_df(
            spark,
            JOURNAL,
            [make_journal_row("a", 3, "D"), make_journal_row("a", 5, "I")],
        )
    )
    actual = rows(lifetimes, "life_no", "inserted_version", "deleted_version")
    assert actual == [(1, None, 3), (2, 5, None)]


def test_top_changed_keys_breaks_ties_by_entity_then_key(spark):
    changes = [
        make_journal_row("a", 1, entity=2),
        make_journal_row("c", 1),
        make_journal_row("b", 1),
        make_journal_row("b", 1),
    ]
    changes += [make_journal_row("z", version, entity=2) for version in (1, 2)]
    entities = create_df(spark, ENTITIES, [(1, 1), (2, 1)])
    assert rows(
        activity.hottest_keys(create_df(spark, JOURNAL, changes), entities, top=3)
    ) == [
        (1, 1, 2, key("z"), 2, 0.4),
        (1, 2, 1, key("b"), 1, 0.2),
        (1, 3, 1, key("c"), 1, 0.2),
    ]


def test_find_duplicate_items_breaks_start_time_ties_by_lowest_run_id(spark):
    runs = create_df(
        spark, VERSION_LOG, [(n, 1, 5, 1, at(hour)) for n, hour in enumerate([9, 0, 0])]
    )
    items = create_df(
        spark, ITEM_LOG, [(10 - run, run, 5, "U", None, key("a")) for run in range(3)]
    )
    assert rows(audits.find_duplicate_items(items, runs), "run_id") == [(0,), (2,)]
