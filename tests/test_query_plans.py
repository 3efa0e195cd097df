"""Tests that physical plans use the pushdowns and shuffle counts needed for large inputs."""

import re

import pytest

from tests.support import explain_plan
from tidemark.queries import all_queries


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: explain_plan(all_queries()[name](spark, small_dir))


def test_version_filters_and_projection_are_pushed_down(plan):
    plan_text = plan("net_changes_between")
    assert (
        "GreaterThan(version,30000000)" in plan_text
        and "LessThanOrEqual(version,50000000)" in plan_text
    )
    assert "commit_ts" not in plan_text


def test_entity_filter_is_pushed_down(plan):
    assert plan("pending_changes_with_rows").count("EqualTo(entity_id,3)") == 2


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("split_distinct_tokens", 0),
        ("format_templates", 0),
        ("decode_row_keys", 0),
        ("net_changes_between", 1),
        ("key_lifetimes", 1),
        ("key_audit_trails", 1),
        ("commit_summaries", 1),
        ("approx_key_profile", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_top_keys_are_limited_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("hottest_keys"))


def test_row_key_is_parsed_once(plan):
    assert plan("net_changes_ignore_case").count("RLIKE") == 1
