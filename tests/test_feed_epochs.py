"""How often a feed passes over the tables; all rows are made up."""

import tempfile

from builders import bundle, lead, opportunity, req

from funnelworks.plans import feed, history
from funnelworks.plans.replay import _touched, merged
from funnelworks.sources.schemas import BUSINESS_TABLES


def far_apart(spark):
    return bundle(spark, leads=[lead(1, status="Won"), lead(2)], opportunities=[opportunity(1)], change_requests=[
        req(1, "opportunity", "patch", {"status": "Won"}, target=1), req(3_000_000, "lead", "delete", target=1),
        req(9_000_000, "opportunity", "patch", {"notes": "late"}, target=1)])


def new_run(spark, **kw):
    return feed.FeedRun(spark, tempfile.mkdtemp(prefix="fw-feed-", dir="/tmp") + "/run", **kw)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")


def test_a_feed_is_one_epoch_unless_a_width_is_given(spark):
    t = far_apart(spark)
    stored = {n: t[n] for n in BUSINESS_TABLES}
    run = new_run(spark)
    assert run.run(stored, t["change_requests"]) and run.committed() == [0]
    assert sorted((r.seq, r.accepted) for r in run.decisions().collect()) == [(1, True), (3_000_000, True), (9_000_000, True)]
    final = run.final_tables(stored)
    assert [r.id for r in final["leads"].collect()] == [2]
    assert [(r.status, r.notes) for r in final["opportunities"].collect()] == [("Won", "late")]


def test_totals_follow_a_feed_in_one_epoch(spark):
    t = far_apart(spark)
    run = new_run(spark, follow=history.total_changes)
    totals = history.keep_totals(run, {n: t[n] for n in BUSINESS_TABLES}, t["change_requests"]).collect()
    assert run.committed() == [0]
    assert max(totals)[1:3] == (1, 0)


def test_touched_rows_are_found_without_moving_the_table(spark):
    t = far_apart(spark)
    ids = t["change_requests"].select("target_id")
    rows = _touched(t["opportunities"], [("id", ids), ("lead_id", ids)])
    assert shuffles(rows) == 0 and [r.id for r in rows.collect()] == [1]


def test_tables_are_put_together_without_moving_them(spark):
    t = far_apart(spark)
    before, after = t["leads"].where("id = 1"), t["leads"].where("id = 1").selectExpr("* EXCEPT (notes)", "'new' AS notes").select(t["leads"].columns)
    rows = merged(t["leads"], [(before, after)])
    assert shuffles(rows) == 0
    assert sorted((r.id, r.notes) for r in rows.collect()) == [(1, "new"), (2, None)]
