"""Physical plans: built-in expressions only, filters and pruning reaching the scan."""

import pytest

from rollbook.plans import change_jobs as CJ
from rollbook.plans import roster_jobs as RJ
from rollbook.plans import web_jobs as WJ

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [RJ.search_page, RJ.count_matches, RJ.lookup_ids, RJ.duplicate_students,
                                 CJ.change_outcomes, CJ.next_counter, WJ.parse_web_requests,
                                 WJ.search_request_totals])
def test_no_python_in_plans(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_search_prunes_columns(spark, data_root):
    text = plan_text(RJ.count_roster(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<>" in text or "struct<>" in text


def test_id_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    df = RJ.scan_roster(spark, f"{data_root}/sf0.001").where(F.col("id") == 7)
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in plan_text(df)
