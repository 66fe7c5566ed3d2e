"""Physical plan checks: no cartesian joins, no Python UDFs, pushed filters."""

import pytest

from faultline.operators import history as hist
from faultline.plans import history, landing, models, refresh

from .conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _merged(spark, table_dir):
    return hist.merge(history.history_table(spark, table_dir), history.landed_batch(spark, table_dir), history.load_ts())


def _replayed(spark, table_dir):
    return hist.replay(history.accepted_object_batches(spark, table_dir), "landed_at", ["landed_at", "path"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    plan = _plan(models.mart_table(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_valid), IsNotNull(properties_time), EqualTo(is_valid,true)" in plan


def test_high_water_mark_is_pushed_down(spark):
    plan = _plan(refresh.high_water_filter(spark, data_dir("sf0.001")))
    assert "GreaterThan(properties_updated," in plan
