"""Physical plans: filters reach the scan, windows are keyed, no Python in the hot path."""

from __future__ import annotations

from rentlens import jobs
from rentlens.operators import silver, snapshot


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_annual_rent_pushes_filters_into_scan(spark, small):
    for job in (jobs.bronze_rents, jobs.missing_year_interpolation, jobs.gold_inflation_adjusted_rent):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "indicator_rows" in line]
        assert scans and all("EqualTo(indicator_id,1660)" in line for line in scans)


def test_adjusted_rent_window_is_partitioned(spark, small):
    df = jobs.gold_inflation_adjusted_rent(spark, small)
    text = plan_text(df)
    assert "SinglePartition" not in text
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text


def test_core_queries_stay_in_the_jvm(spark, small):
    for name in ("latest_series_snapshot", "silver_homes_finished", "gold_supply_rent_correlation",
                 "gold_inflation_adjusted_rent", "annual_series_all_indicators", "cell_revisions"):
        text = plan_text(getattr(jobs, name)(spark, small))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


NAME_JOBS = {"code_list_all_levels", "labelled_rent_panel", "neighbourhood_rent_panel"}
PURE_JOBS = [
    "latest_series_snapshot", "annual_series_all_indicators", "gold_started_vs_finished", "gold_before_after_average",
    "gold_supply_rent_correlation", "positional_supply_rent_correlation", "gold_inflation_adjusted_rent",
    "panel_as_of", "cell_revisions", "exact_duplicate_rows", "late_published_cells", "cell_parse_audit",
    "annual_quarter_conflicts", "quarter_completeness", "indicator_coverage", "series_year_gaps",
    "value_anomaly_flags", "approx_distinct_cells", "heavy_geographies", "stratified_cell_sample",
    "approx_rent_quantiles", "rent_growth_yoy", "missing_year_interpolation", "exponential_rent_smoothing",
    "rolling_homes_finished", "rent_trend_forecast", "construction_completion_ratio", "rent_affordability",
    "top_rent_municipalities", "lagged_supply_rent_correlation", "price_annual_summary", "price_revisions",
    "price_window_coverage", "cumulative_price_index", "rent_component_gap", "real_rent",
    "rent_vs_inflation_gap", "fetch_health_report", "approx_fetch_latency_quantiles", "unanswered_requests",
    "stale_series", "orphan_fetch_references", "document_validation_report", "bronze_neighborhoods",
    "rent_drivers_regression", "structural_break_years", "hierarchical_reconciliation", *sorted(NAME_JOBS),
]


def test_no_pairing_joins_and_python_only_for_names(spark, small):
    for name in PURE_JOBS:
        text = plan_text(getattr(jobs, name)(spark, small))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text, name
        if name not in NAME_JOBS:
            assert "ArrowEvalPython" not in text, name


def test_snapshot_leaves_the_panel_where_it_is_read(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        text = plan_text(jobs.latest_series_snapshot(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_newest_cells_are_grouped_after_the_shuffle(spark, small):
    text = plan_text(snapshot.newest_cells(spark.read.parquet(f"{small}/indicator_rows.parquet")))
    assert text.count("Exchange") == 1 and text.rindex("SortAggregate") < text.index("Exchange")


def test_reliability_sorts_figures_without_grouping_them_first(spark, small):
    text = plan_text(snapshot.figure_reliability(spark.read.parquet(f"{small}/indicator_rows.parquet")))
    assert text.count("HashAggregate(") == 2  # both for the report itself
    assert text.count("Sort [") == 1


def test_unfinished_years_are_grouped_without_sorting(spark, small):
    text = plan_text(silver.unfinished_years(spark.read.parquet(f"{small}/indicator_rows.parquet")))
    assert text.count("HashAggregate(") == 4 and "Sort" not in text
