from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from annals.operators.quality import CHECKS, CheckInputs, QualityError, run_checks
from annals.plans.audits import quality_gate
from annals.plans.silver import to_silver
from annals.trips import TRIP_SPEC
from tests.support import event, make_feed_df, make_history_df, trip, version

# Maps each check to a layer and a corruption of that layer that fails only this check.
CORRUPTIONS = {
    "single_current": ("history", lambda df: df.withColumn("is_current", lit(True))),
    "bronze_schema": (
        "bronze",
        lambda df: df.withColumn("before", col("before").dropFields("fare_amount")),
    ),
    "real_changes": ("bronze", lambda df: df.withColumn("before", col("after"))),
    "silver_schema": ("silver", lambda df: df.drop("pickup_zip")),
    "closed_have_end": ("history", lambda df: df.withColumn("valid_to", lit(None))),
    "history_present": (
        "history",
        lambda df: df.withColumn("is_current", expr("nullif(is_current, false)")),
    ),
    "minimum_rows": ("history", lambda df: df.where("is_current")),
}


@pytest.fixture(scope="module")
def sound(spark):
    bronze_df = make_feed_df(spark, event(1, 20, trip("a", 2.0), before=trip("a", 1.0)))
    history_df = make_history_df(
        spark, version("a", 2.0, 20), version("a", 1.0, 10, 20)
    )
    return CheckInputs(bronze_df, to_silver(bronze_df), history_df)


def damaged(inputs, check):
    layer, corrupt = CORRUPTIONS[check]
    return replace(inputs, **{layer: corrupt(getattr(inputs, layer))})


def test_valid_layers_pass_all_checks(sound):
    run_checks(sound, TRIP_SPEC).enforce()


@pytest.mark.parametrize("check", CHECKS)
def test_each_check_detects_its_corruption_and_raises(sound, check):
    with pytest.raises(QualityError, match=check) as exc_info:
        run_checks(damaged(sound, check), TRIP_SPEC).enforce()
    assert exc_info.value.failed == {check: 1}


def test_multiple_current_rows_are_traced_in_order(sound):
    rows = (
        run_checks(damaged(sound, "single_current"), TRIP_SPEC)
        .offending_rows()
        .collect()
    )
    assert [(row.layer, row.fare_amount) for row in rows] == [
        ("gold", 1.0),
        ("gold", 2.0),
        ("silver", 2.0),
    ]


def test_enforced_quality_gate_reports_every_failed_check(spark, odd_dir):
    with pytest.raises(QualityError) as exc_info:
        quality_gate(spark, odd_dir, enforce=True)
    assert [*exc_info.value.failed] == [
        "single_current",
        "real_changes",
        "closed_have_end",
    ]
