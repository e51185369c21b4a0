"""Physical plans: no Python evaluation in the core chain, filters reach the scans, lookups broadcast."""

import contextlib
import io

from rivulet.jobs import harmonized


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_monthly_chain_stays_in_the_jvm(spark, test_data_root):
    plan = _plan(harmonized.monthly_climatology(spark, f"{test_data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_filters_and_pruning_reach_the_scans(spark, test_data_root):
    plan = _plan(harmonized.monthly_climatology(spark, f"{test_data_root}/sf0.001"))
    assert "EqualTo(parameter_water_body_category,RW)" in plan
    assert "EqualTo(water_type,River station)" in plan
    rules_scans = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema: struct<param_code:string,origin:string,divisor")]
    assert rules_scans, "the rule table is read"
