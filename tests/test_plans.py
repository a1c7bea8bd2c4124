"""Physical plan checks: pruning, pushdown, no pair products, no Python in silver or gold."""

from layerflow.plans import gold, operations, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_needed_columns(spark, sf):
    plan = _plan(gold.summarize(spark, sf))
    assert "ReadSchema: struct<id:string,brewery_type:string,city:string,state_province:string>" in plan


def test_silver_and_gold_have_no_pair_products_or_python(spark, sf):
    for df in (silver.curate(spark, sf), gold.summarize(spark, sf), gold.top_cities(spark, sf),
               operations.overlapping_runs_report(spark, sf), operations.failed_run_retries_report(spark, sf)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_partition_bounds_reach_the_scan(spark, sf):
    plan = _plan(silver.raw_scan(spark, sf, from_date="2026-09-29"))
    assert "PushedFilters: [" in plan and "GreaterThan(year,2026)" in plan
