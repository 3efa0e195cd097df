"""Tests that estimates stay within their error bounds and models outperform naive baselines."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import (
    at,
    make_journal_row,
    append_rows,
    create_df,
    collect_dicts,
    rows,
    run_sql,
)
from tidemark.errors import TidemarkError
from tidemark.plans import publishing
from tidemark.queries import estimates
from tidemark.queries.common import CHANGES_CTE, read
from tidemark.reports.estimates import cumulative_changed_keys, find_heavy_keys
from tidemark.reports.forecast import forecast_changes
from tidemark.reports.profiles import DAY_PARTS, activity_profiles, cluster_profiles
from tidemark.sources.tables import ENTITIES, JOURNAL, SNAPSHOTS, VERSION_LOG


def test_approx_changed_keys_within_ten_percent(spark, fleet_dir):
    _, exact = run_sql(
        fleet_dir,
        f"""WITH {CHANGES_CTE},
        owned AS (SELECT *, commit_ts::DATE AS day FROM changes JOIN entities USING (entity_id))
        SELECT authority_id, d.day, max(version) FILTER (o.day = d.day),
            count(DISTINCT (entity_id, row_key)) FILTER (o.day = d.day),
            count(DISTINCT (entity_id, row_key))
        FROM (SELECT DISTINCT authority_id, day FROM owned) d JOIN owned o USING (authority_id)
        WHERE o.day <= d.day GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    for actual, expected in zip(
        rows(estimates.approx_changed_keys(spark, fleet_dir)), exact, strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.1, abs=2
        )


def test_approx_key_profile_within_five_percent(spark, fleet_dir):
    snapshot_rows = collect_dicts(fleet_dir, SNAPSHOTS)
    actual = rows(estimates.approx_key_profile(spark, fleet_dir))
    assert len(actual) == 6 * len({row["snapshot_no"] for row in snapshot_rows})
    for snapshot_no, candidate_key, row_count, null_key_rows, distinct_keys in actual:
        keys = [
            tuple(row[c] for c in candidate_key.split(","))
            for row in snapshot_rows
            if row["snapshot_no"] == snapshot_no
        ]
        non_null_keys = [key for key in keys if None not in key]
        assert (row_count, null_key_rows) == (len(keys), len(keys) - len(non_null_keys))
        assert distinct_keys == pytest.approx(len(set(non_null_keys)), rel=0.05, abs=2)


def test_delay_percentiles_within_rank_error_bounds(spark, fleet_dir):
    _, exact = run_sql(
        fleet_dir,
        """SELECT authority_id, list_sort(list(date_diff('second', commit_ts, landed_ts)))
        FROM change_journal JOIN entities USING (entity_id) GROUP BY 1 ORDER BY 1""",
    )
    for actual, (authority_id, delays) in zip(
        rows(estimates.approx_landing_delay(spark, fleet_dir)), exact, strict=True
    ):
        assert actual[:3] == (authority_id, len(delays), delays[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), actual[3:]):
            min_rank = math.floor((quantile - 0.002) * len(delays))
            max_rank = math.ceil((quantile + 0.002) * len(delays))
            assert value in delays[max(min_rank - 1, 0) : max_rank]


def test_finds_heavy_key_spread_across_partitions(spark):
    journal_df = spark.range(200_000, numPartitions=50).selectExpr(
        "1L AS entity_id",
        "CASE WHEN id % 990 = 0 THEN 'over' WHEN id % 1010 = 1 THEN 'under' "
        "ELSE string(id) END AS row_key",
    )
    assert rows(find_heavy_keys(journal_df)) == [(1, "over", 203)]


def test_duration_model_handles_constant_features_and_empty_training_set(store):
    append_rows(
        store,
        VERSION_LOG,
        [(1, 1, 1, 7, at(1), 1), (2, 1, 1, 7, at(2), 7), (3, 1, 1, 999, at(9), 20)],
    )
    publishing.train_duration_model(store, at(5))
    assert rows(publishing.score_runs(store, at(5))) == [
        (3, 1, 20, pytest.approx(3), True)
    ]
    publishing.train_duration_model(store, at(0))
    assert rows(publishing.score_runs(store, at(0))) == []


def test_clusters_are_compact_converged_and_deterministic(spark, fleet_dir):
    result_df = estimates.cluster_activity_profiles(spark, fleet_dir)
    actual = np.array(rows(result_df))
    proportions_sql = ", ".join(
        f"avg((hour(commit_ts) // 6 = {n})::INT)" for n in range(4)
    )
    _, exact = run_sql(
        fleet_dir,
        f"WITH {CHANGES_CTE} SELECT entity_id, {proportions_sql} FROM changes GROUP BY 1 ORDER BY 1",
    )
    np.testing.assert_allclose(actual[:, :5], exact)

    points = actual[:, 1:5]
    labels = actual[:, 5].astype(int)
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(3)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(distances.argmin(axis=1), labels)
    np.testing.assert_allclose(distances.min(axis=1), actual[:, 6], atol=1e-12)
    assert (actual[:, 6] ** 2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert rows(
        cluster_profiles(result_df.select("entity_id", *DAY_PARTS).repartition(5))
    ) == rows(result_df)


@pytest.mark.parametrize(("hours", "clusters"), [([], 0), ([1, 2], 1), ([1, 2, 13], 2)])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    journal_df = create_df(
        spark,
        JOURNAL,
        [make_journal_row("a", 1, entity=hour, hour=hour) for hour in hours],
    )
    actual = rows(
        cluster_profiles(activity_profiles(journal_df)), "cluster_no", "distance"
    )
    assert len(actual) == len(hours) and set(actual) == {
        (cluster_no, 0.0) for cluster_no in range(clusters)
    }


def test_forecast_outperforms_naive_baseline_on_holdout_day(spark, sample_dir):
    holdout_date = date(2024, 5, 6)
    _, counts = run_sql(
        sample_dir,
        f"WITH {CHANGES_CTE} SELECT entity_id, count(*) FROM changes "
        f"WHERE commit_ts::DATE = '{holdout_date}' GROUP BY 1",
    )
    forecasts = collect_dicts(
        forecast_changes(*read(spark, sample_dir, JOURNAL, ENTITIES), holdout_date)
    )
    actual = np.array([dict(counts).get(row["entity_id"], 0) for row in forecasts])
    typical, mean, upper_bound, baseline = (
        np.array([row[name] for row in forecasts])
        for name in (
            "typical_changes",
            "mean_changes",
            "high_changes",
            "last_day_changes",
        )
    )
    assert len(forecasts) == len(collect_dicts(sample_dir, ENTITIES))
    assert np.abs(typical - actual).mean() < 0.9 * np.abs(baseline - actual).mean()
    assert mean.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert 0.9 <= (actual <= upper_bound).mean() <= 0.99


def test_forecast_is_constant_for_constant_change_rate(spark):
    entities_df = create_df(spark, ENTITIES, [(1, 1), (2, 1)])
    journal_df = create_df(
        spark,
        JOURNAL,
        [
            make_journal_row(n, day + 1, hour=24 * day)
            for day in range(3)
            for n in range(5)
        ],
    )
    assert rows(forecast_changes(journal_df, entities_df)) == [
        (1, 1, date(2024, 5, 4), 5, *[pytest.approx(5)] * 3),
        (2, 1, date(2024, 5, 4), 0, *[pytest.approx(0)] * 3),
    ]
    assert rows(forecast_changes(journal_df.filter("false"), entities_df)) == []


def test_forecast_uses_old_history_and_tolerates_clock_skew(spark):
    old_rows = [make_journal_row(n, 1) for n in range(99)]
    future_dated_row = make_journal_row("a", 2, hour=24 * 400, landed=24 * 49)
    journal_df = create_df(spark, JOURNAL, [*old_rows, future_dated_row])
    forecast_df = forecast_changes(journal_df, create_df(spark, ENTITIES, [(1, 1)]))
    assert rows(forecast_df, "forecast_date", "last_day_changes") == [
        (date(2024, 6, 20), 1)
    ]
    old_history_forecast_df = forecast_changes(
        journal_df, create_df(spark, ENTITIES, [(1, 1)]), date(2024, 6, 10)
    )
    assert old_history_forecast_df.first().mean_changes > 0


def test_clustering_isolates_rare_profiles_and_raises_if_not_converged(spark):
    profiles_df = spark.range(5_000).selectExpr(
        "id AS entity_id",
        *(f"double(least(id, 2) = {n}) AS {name}" for n, name in enumerate(DAY_PARTS)),
    )
    cluster_sizes_df = cluster_profiles(profiles_df).groupBy("cluster_no").count()
    assert rows(cluster_sizes_df, "count") == [(1,), (1,), (4_998,)]
    with pytest.raises(TidemarkError, match="not settled"):
        cluster_profiles(profiles_df, max_passes=2)
