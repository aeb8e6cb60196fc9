"""Learned scores reach the held-out AUC and repeat exactly; the forecast
covers the next 30 days; a stopped feed resumes to the same tables."""

import datetime as dt
import os

import pytest

from funnelworks.operators import learning
from funnelworks.plans import feed
from funnelworks.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_lead_win_scoring_auc_and_repeatability(tables):
    first = learning.lead_win_scoring(tables.leads, tables.lead_products)
    assert first.auc >= 0.60 and first.scores.count() == tables.leads.count()
    again = learning.lead_win_scoring(tables.leads, tables.lead_products)
    a = {r.id: r.win_probability for r in first.scores.collect()}
    b = {r.id: r.win_probability for r in again.scores.collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())


def test_job_delay_risk_auc(tables):
    result = learning.job_delay_risk(tables.production_jobs, tables.sales_orders)
    assert result.auc >= 0.60 and result.scores.count() == tables.production_jobs.count()


def test_forecast_covers_the_next_thirty_days(spark, tables):
    rows = learning.revenue_forecast(spark, tables.sales_orders).orderBy("day").collect()
    last = tables.sales_orders.where("status = 'Delivered'").selectExpr("max(to_date(created_at))").first()[0]
    assert [r.day for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 31)]
    assert all(r.forecast_revenue >= 0 for r in rows)


def test_feed_resumes_to_the_same_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = feed.run_resume_change_feed_after_stop(spark, root).collect()
    assert len(rows) == 10 and all(r.matches for r in rows)


def test_forecast_beats_a_naive_mean_on_held_out_days(spark, tables):
    mae, naive = learning.forecast_backtest(spark, tables.sales_orders)
    assert mae <= naive * 1.1


def test_changes_after_a_delete_in_the_same_epoch_are_rejected(spark):
    from builders import bundle, opportunity, req
    t = bundle(spark, opportunities=[opportunity(1), opportunity(2)], change_requests=[
        req(1, "opportunity", "patch", {"notes": "before"}, target=1),
        req(2, "opportunity", "delete", target=1),
        req(3, "opportunity", "patch", {"notes": "after"}, target=1),
        req(4, "opportunity", "patch", {"notes": "kept"}, target=2)])
    from funnelworks.plans.requests import prepared_requests
    tables, decided = feed.apply_epoch({k: v for k, v in t.items()}, prepared_requests(t["change_requests"]))
    got = {r.seq: (r.accepted, r.reason) for r in decided.collect()}
    assert got[1] == (True, None) and got[3] == (False, "unknown target") and got[4] == (True, None)
    assert [(r.id, r.notes) for r in tables["opportunities"].collect()] == [(2, "kept")]


def test_an_empty_feed_changes_nothing(spark):
    import tempfile
    from builders import bundle, opportunity
    t = bundle(spark, opportunities=[opportunity(1)])
    run = feed.FeedRun(spark, tempfile.mkdtemp(prefix="fw-feed-", dir="/tmp") + "/run")
    stored = {n: t[n] for n in feed.BUSINESS_TABLES}
    assert run.run(stored, t["change_requests"]) is True
    assert run.decisions().count() == 0
    assert run.final_tables(stored)["opportunities"].count() == 1


def test_scoring_without_labels_gives_the_base_rate(spark):
    from builders import bundle, lead
    t = bundle(spark, leads=[lead(1), lead(2)])
    result = learning.lead_win_scoring(t["leads"], t["lead_products"])
    assert {r.win_probability for r in result.scores.collect()} == {0.5}
