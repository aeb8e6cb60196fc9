"""Creates and replaces: whole-document acceptance, dense ids, codes."""

from decimal import Decimal

from builders import bundle, lead, money, req
from funnelworks.plans import deletes


def results(df):
    return {r["seq"]: r.asDict() for r in df.collect()}


def test_delete_cascades_leave_no_orphans(spark):
    t = bundle(spark, leads=[lead(1), lead(2)],
               lead_products=[{"id": 1, "lead_id": 1, "product_name": "a"}, {"id": 2, "lead_id": 2, "product_name": "b"}],
               opportunities=[{"id": 5, "opp_id": "OP005", "company_name": "c", "lead_id": 1}],
               quotations=[{"id": 6, "quote_id": "QT-006", "company_name": "c", "lead_id": 1}],
               change_requests=[req(1, "lead", "delete", target=1), req(2, "lead", "delete", target=1),
                                req(3, "lead", "delete", target=9)])
    after = deletes.delete_cascade(t, t["change_requests"], "lead")
    assert [r["id"] for r in after["leads"].collect()] == [2]
    assert [r["lead_id"] for r in after["lead_products"].collect()] == [2]
    assert after["opportunities"].first()["lead_id"] is None and after["quotations"].first()["lead_id"] is None
    summary = {r["table_name"]: tuple(r)[1:] for r in deletes.delete_summary(
        t, t["change_requests"], "lead", after).collect()}
    assert summary == {"leads": (1, 0, 1), "lead_products": (1, 0, 1), "opportunities": (0, 1, 1),
                       "quotations": (0, 1, 1)}
