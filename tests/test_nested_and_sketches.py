"""Nested dashboard and report rows, sketches against exact answers, and the
quality scorecard against the checks it summarises."""

import os
import tempfile

import pytest

from builders import T0, bundle
from funnelworks.operators import dashboard as d
from funnelworks.operators import quality, reports
from funnelworks.sources.tables import load_tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_dashboard_arrays_equal_their_panels(spark, root):
    nested = d.run_sales_dashboard(spark, root, "Yearly").first()
    assert [tuple(r) for r in nested.recentLeads] == [tuple(r) for r in d.run_recent_leads(spark, root).collect()]
    assert [tuple(r) for r in nested.pipeline] == [tuple(r) for r in d.run_lead_status_funnel(spark, root).collect()]
    assert [tuple(r) for r in nested.salesByCategory] == \
        [tuple(r) for r in d.run_sales_by_category(spark, root).collect()]
    assert [tuple(r) for r in nested.opportunityPipeline] == \
        [tuple(r) for r in d.run_opportunity_stage_funnel(spark, root).collect()]
    assert tuple(nested.stats) == tuple(d.run_dashboard_stats(spark, root).first())


def test_empty_dashboard_panels_stay_empty(spark, root):
    nested = d.run_sales_dashboard(spark, root, "Custom", start="1990-01-01", end="1990-01-02").first()
    assert tuple(nested.stats) == (0, 0, 0, 0)
    assert nested.recentLeads == [] and nested.pipeline == [] and nested.salesByCategory == []


def test_empty_report_panels_get_placeholders(spark, root):
    r = reports.run_sales_report(spark, root, "Custom", start="1990-01-01", end="1990-01-02").first()
    assert [tuple(x) for x in r.revenue] == [("No Data", 0)]
    assert [tuple(x) for x in r.products] == [("No Data", 0, 0, 0)]
    assert tuple(r.kpis)[0] == "₹0" and tuple(r.kpis)[3] == "₹0"
    assert all(x.conversion == "0%" and x.revenue == "₹0.0L" for x in r.leaderboard)


def test_empty_sources_panel_is_one_hundred(spark):
    t = bundle(spark)
    r = reports.sales_report(t["sales_orders"], t["order_items"], t["leads"], t["employees"], "Yearly", T0).first()
    assert [tuple(x) for x in r.sources] == [("No Data", 100)]
    assert [tuple(x) for x in r.leaderboard] == [("No Data", 0, "0%", "₹0")]


def test_unknown_report_range_is_an_error(spark, root):
    with pytest.raises(ValueError):
        reports.run_order_kpis(spark, root, "Daily")


def test_scorecard_counts_the_check_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = load_tables(spark, root)
    out = tempfile.mkdtemp(prefix="fw-dq-", dir="/tmp") + "/run"
    card = {(r.table_name, r.check): r for r in quality.data_quality_summary(t, out).collect()}
    for check, fn in quality.CHECKS.items():
        rows = fn(t).collect()
        for (table, c), r in card.items():
            if c == check:
                mine = [x for x in rows if x.table_name == table]
                assert r.failures == len(mine) and r.failing_rows == len({x.id for x in mine})
    assert card[("leads", "required")].rows_checked == t["leads"].count()


def _half_up(x, places):
    from decimal import ROUND_HALF_UP, Decimal
    return str(Decimal(str(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _money(v, crore=True):
    from decimal import Decimal
    v = Decimal(str(v))
    if crore and v >= 10_000_000:
        return f"₹{_half_up(v / 10_000_000, 1)}Cr"
    if v >= 100_000:
        return f"₹{_half_up(v / 100_000, 1)}L"
    if v >= 1000:
        return f"₹{_half_up(v / 1000, 1)}K"
    return f"₹{_half_up(v, 0)}" if v > 0 else "₹0"


@pytest.mark.parametrize("range_", ["Yearly", "Quarterly", "Monthly", "Weekly"])
def test_kpi_labels_equal_labels_of_the_kpis(spark, root, range_):
    kpis = reports.run_order_kpis(spark, root, range_).first()
    leads = reports.run_total_leads(spark, root).first().total_leads
    labels = reports.run_report_kpi_labels(spark, root, range_).first()
    conv = 100.0 * kpis.total_orders / leads if leads else 0.0
    assert labels.rev == _money(kpis.total_revenue)
    assert labels.avg == _money(kpis.avg_order_value, crore=False)
    assert labels.leads == (f"{_half_up(leads / 1000, 1)}K" if leads >= 1000 else str(leads))
    assert labels.conv == f"{_half_up(conv, 1)}%"
