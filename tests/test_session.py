import time

import pytest

from annals.session import run_concurrently, default_setting
from tests.support import configured

SETTING = "spark.sql.files.minPartitionNum"


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    first_context = default_setting(spark, SETTING, 3)
    first_context.__enter__()
    with default_setting(spark, SETTING, 4):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SETTING) == "3"
    assert spark.conf.get(SETTING, None) is None


def test_default_setting_does_not_override_user_config(spark):
    with configured(spark, {SETTING: 7}):
        with default_setting(spark, SETTING, 3):
            assert spark.conf.get(SETTING) == "7"
        assert spark.conf.get(SETTING) == "7"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
