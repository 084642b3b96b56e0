"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from annals.plans import audits, bronze, feed, gold, histories, reports, serving
from annals.sources.tables import repartition_small_scan


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(job):
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (serving.current_trips, 0),
        (audits.history_audit_sample, 0),
        (audits.history_row_defects, 0),
        (bronze.message_schema_drift, 1),
        (feed.before_image_breaks, 1),
        (histories.supply_terms_history, 1),
        (reports.fare_periods, 1),
        (reports.trip_revision_summary, 1),
        (serving.history_diff_between, 1),
        (serving.point_in_time_lookup, 1),
        (gold.merge_action_preview, 2),
        (histories.history_change_feed, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, job, shuffles
):
    operators = extract_operators(plan_of(job))
    assert operators.count("Exchange") == shuffles
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]


def test_merge_filters_prunes_and_preaggregates_before_shuffle(plan_of):
    plan = plan_of(gold.merge_action_preview)
    assert "In(op, [c,u])" in plan
    assert "EqualTo(is_current,true)" in plan
    assert "before:" not in plan
    assert "row_number(), 1, Partial" in plan
    assert "partial_count(1)" in plan


@pytest.mark.parametrize(("splits", "shuffles"), [(1, 1), (100, 0)])
def test_only_scans_with_few_splits_are_repartitioned(spark, capsys, splits, shuffles):
    repartition_small_scan(spark.range(0, 1000, 1, splits)).explain("formatted")
    assert extract_operators(capsys.readouterr().out).count("Exchange") == shuffles
