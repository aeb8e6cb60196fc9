"""Plan properties: period filters reach the Parquet scan, columns are
pruned, and no plan holds a Python UDF, a Cartesian product or a
nested-loop join."""

import os

import pytest

from funnelworks.operators import dashboard, lead_analytics, quality, reports, views
from funnelworks.sources.schemas import SPECS

READ_QUERIES = [
    dashboard.run_sales_dashboard, dashboard.run_dashboard_stats, reports.run_sales_report,
    reports.run_sales_leaderboard, reports.run_lead_order_matches, reports.run_report_kpi_labels,
    reports.run_conversion_rate, views.run_list_leads, views.run_product_catalog, views.run_list_jobs,
    views.run_list_quotations, views.run_change_target_existence, lead_analytics.run_status_performance,
    
    quality.run_check_domains, quality.run_check_unique,
    quality.run_check_references,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    """The formatted plan, which lists every pushed filter in full."""
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("run", READ_QUERIES, ids=lambda f: f.__name__)
def test_no_python_or_cartesian_operators(spark, root, run):
    text = plan_text(run(spark, root))
    assert not [op for op in FORBIDDEN if op in text]


def test_rolling_period_reaches_the_scan(spark, root):
    text = plan_text(reports.run_order_kpis(spark, root, "Monthly"))
    assert "GreaterThanOrEqual(created_at," in text and "EqualTo(status,Delivered)" in text


def test_calendar_period_reaches_the_scan(spark, root):
    text = plan_text(dashboard.run_lead_stats(spark, root, "Quarterly"))
    assert "GreaterThanOrEqual(created_at," in text and "LessThan(created_at," in text


def test_only_needed_columns_are_read(spark, root):
    text = plan_text(reports.run_order_kpis(spark, root))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("notes" not in s and "shipping_address" not in s for s in schemas)


def scans(df, table):
    """How often the plan reads a table."""
    return sum(line.startswith("Location") and f"/{table}.parquet" in line for line in plan_text(df).splitlines())


@pytest.mark.parametrize("run, expected", [
    (dashboard.run_sales_dashboard, {"leads": 3, "lead_products": 1, "opportunities": 1}),
    (reports.run_sales_report, {"sales_orders": 3, "order_items": 1, "leads": 3}),
    (quality.run_check_references, {"employees": 1, "products": 1, "lead_products": 2}),
    (views.run_list_quotations, {"quotations": 1, "quotation_items": 1}),
    (views.run_list_leads, {"leads": 1, "lead_products": 1}),
    (views.run_page_summary, {"production_jobs": 1, "sales_orders": 0}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_tables_are_read_no_more_than_needed(spark, root, run, expected):
    df = run(spark, root)
    assert {table: scans(df, table) for table in expected} == expected


def test_references_take_one_join_per_parent(spark, root):
    parents = {parent for spec in SPECS.values() for _, parent in spec.references}
    assert plan_text(quality.run_check_references(spark, root)).count("Join type:") == len(parents)
