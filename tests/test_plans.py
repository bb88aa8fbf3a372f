"""What the physical plans of event jobs send through their shuffles."""

from __future__ import annotations

import re

import pytest

from fernlake.plans import activity, catalog

REPORTS = ["daily_stats", "internal_logins", "all_logins", "weighted_interest", "push_cadence",
           "top_contributors", "enrichment_targets", "transform_stats"]


def shuffled_columns(spark, df) -> list[str]:
    """The input columns of every shuffle in the plan."""
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_shuffle_no_payload(spark, small_dir, name):
    shuffles = shuffled_columns(spark, getattr(activity, name)(spark, small_dir))
    assert shuffles
    assert not [s for s in shuffles if re.search(r"payload(_text|_v)?#", s)]


def test_typed_tables_filter_their_type_before_the_shuffle(spark, small_dir):
    df = activity.flatten_release(spark, small_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(type,ReleaseEvent)" in plan
    assert not [s for s in shuffled_columns(spark, df) if "payload_text#" in s]


def test_search_ranks_only_the_head_of_each_group(spark, small_dir):
    df = catalog.search_all(spark, small_dir)
    assert "WindowGroupLimit" in spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
