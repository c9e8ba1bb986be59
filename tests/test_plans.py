"""Physical plans stay distributed: no cartesian products, no row-at-a-time Python,
filters and column pruning reach the Parquet scans."""

import pytest

from docketflow.operators import spatial
from docketflow.plans import feeds, master, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [master.point_in_tract, feeds.tag_geographies, feeds.multi_geography_metrics,
                                 reports.collapse_cases, reports.fuzzy_city_match, reports.fuzzy_state_match,
                                 master.vintage_district_join, feeds.resolve_city])
def test_no_cartesian_or_python_rows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_pruning(spark, small_dir):
    # the polygons are read for their index, the cases for the join
    index = _plan(spatial.area_index(master._layer(spark, small_dir, "county").where("id = '90101'"), ["id"]))
    assert "EqualTo(layer,county)" in index and "EqualTo(id,90101)" in index
    plan = _plan(master.points_within_county(spark, small_dir))
    assert "ReadSchema: struct<case_number:string,filed_date:date,X:double,Y:double>" in plan


@pytest.mark.parametrize("job", [master.point_in_tract, master.points_within_county, master.vintage_district_join])
def test_points_are_placed_in_one_scan_without_a_shuffle(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert plan.count("case_master.parquet") == 1
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
