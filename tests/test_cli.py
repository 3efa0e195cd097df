"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from tidemark import cli
from tidemark.sources.tables import ITEM_LOG, VERSION_LOG


@pytest.fixture
def run(spark, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--store", store.root])


def test_initializes_extracts_and_truncates_store(
    spark, store, run, small_dir, tmp_path, capsys
):
    assert run("extract", "--input", small_dir, "--output", tmp_path / "runs") == 0
    new_run_count = spark.read.parquet(str(tmp_path / "runs")).count()
    assert (
        store.read(VERSION_LOG).count() - VERSION_LOG.read(spark, small_dir).count()
        == new_run_count
        > 0
    )

    assert run("feed", "--output", tmp_path / "feed") == 0
    assert spark.read.parquet(str(tmp_path / "feed")).count() == 0

    assert run("truncate", "version_log") == 1
    assert "item_log.run_id" in capsys.readouterr().err
    assert run("truncate", "item_log") == 0 and store.is_blank(ITEM_LOG)


def test_extract_entity_fails_for_unregistered_entity(run, capsys):
    assert run("extract-entity", 404) == 1
    assert run("show", "errors") == 0
    assert "The entity is not registered." in capsys.readouterr().out
