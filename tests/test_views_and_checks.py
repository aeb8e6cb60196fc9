"""List filters, catalogue enrichment and check rules on hand-built rows."""

import datetime as dt

from builders import T0, bundle, employee, lead, money
from funnelworks.operators import quality, views


def ids(df):
    return [r.id for r in df.collect()]


def test_list_filters_skip_all_and_ignore_case(spark):
    # Made-up leads.
    t = bundle(spark, leads=[lead(1, status="Won", company_name="Acme 50% Off"),
                             lead(2, status="won", company_name="Other"),
                             lead(3, status="Lost", company_name="ACME")])
    run = lambda **kw: views.list_leads(t["leads"], t["lead_products"], t["products"], t["employees"],
                                        limit=None, **kw)
    assert sorted(ids(run(status="All"))) == [1, 2, 3]
    assert sorted(ids(run(status="WON"))) == [1, 2]
    assert sorted(ids(run(search="acme"))) == [1, 3]
    assert ids(run(search="50%")) == [1]


def test_lists_sort_newest_first_then_by_id(spark):
    t = bundle(spark, leads=[lead(1), lead(2), lead(3, created_at=T0 + dt.timedelta(days=1))])
    out = views.list_leads(t["leads"], t["lead_products"], t["products"], t["employees"], limit=None)
    assert ids(out) == [3, 2, 1]


def test_catalogue_name_fills_an_empty_line_name(spark):
    products = [{"id": 5, "name": "Cooler", "category": "Cold", "price": money(9), "is_active": False,
                 "created_at": T0}]
    lines = [{"id": 1, "lead_id": 1, "product_id": 5, "product_name": "", "quantity": 1},
             {"id": 2, "lead_id": 1, "product_id": None, "product_name": "Free text", "quantity": 1}]
    t = bundle(spark, leads=[lead(1, assigned_to=3)], products=products, lead_products=lines,
               employees=[employee(3, active=False, name="Inactive Person")])
    row = views.list_leads(t["leads"], t["lead_products"], t["products"], t["employees"], limit=None).first()
    assert row.assigned_to_name == "Inactive Person"
    assert [(p.id, p.product_name, p.category, p.original_price) for p in row.products] == \
        [(1, "Cooler", "Cold", money(9)), (2, "Free text", None, None)]


def test_rolling_list_period_has_no_upper_bound(spark):
    orders = [{"id": i, "order_id": f"ORD-{i:03d}", "customer_name": "c", "created_at": T0 + dt.timedelta(days=d)}
              for i, d in ((1, -40), (2, -3), (3, 5))]
    t = bundle(spark, sales_orders=orders)
    out = views.list_orders(t["sales_orders"], t["order_items"], t["employees"], range_="Monthly", as_of=T0,
                            limit=None)
    assert ids(out) == [3, 2]


def test_required_checks_blank_text_passes_and_order_matters(spark):
    t = bundle(spark, leads=[lead(1, company_name=" ", phone=""), lead(2, company_name="", phone="")],
               employees=[employee(1), dict(employee(2), is_active=None)],
               sales_orders=[{"id": 7, "order_id": "ORD-007", "customer_name": "x", "created_at": T0}])
    got = {(r.table_name, r.id): r.field for r in quality.check_required(t).collect()}
    assert got == {("leads", 1): "phone", ("leads", 2): "company_name", ("employees", 2): "is_active",
                   ("sales_orders", 7): "items"}


def test_unique_keeps_lowest_id_and_folds_email_case(spark):
    t = bundle(spark, employees=[employee(3, email="A@x.test"), employee(1, email="a@X.test"),
                                 employee(2, user_id="E001")])
    got = {(r.column_name, r.id): (r.value, r.kept_id) for r in quality.check_unique(t).collect()}
    assert got == {("email", 3): ("A@x.test", 1), ("user_id", 2): ("E001", 1)}


def test_references_ignore_nulls(spark):
    t = bundle(spark, leads=[lead(1, assigned_to=None, created_by=9)], employees=[employee(1)])
    got = {(r.table_name, r.id, r.column_name, r.missing) for r in quality.check_references(t).collect()}
    assert got == {("leads", 1, "created_by", 9)}
