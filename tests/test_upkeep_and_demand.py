"""Merging and handing over leads, paging, forecasts and delete jobs: properties
that hold on the stored tables, and small made-up cases."""

import os
from collections import Counter

import pytest
from builders import bundle, employee, lead

from funnelworks.functions.periods import data_clock
from funnelworks.operators import deals, demand
from funnelworks.plans import deletes, jobs, upkeep
from funnelworks.plans.requests import body_map
from funnelworks.sources.tables import load_tables
from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_merge_keeps_the_first_and_fills_its_gaps(spark):
    rows = [lead(1, company_name="Ada  Ltd", phone="+1 23", email=None, city="", notes="own"),
            lead(2, company_name="ada ltd ", phone="123", email="", city="Bonn", notes="other"),
            lead(3, company_name="ADA LTD", phone="1-2-3", email="c@x.test", city="Rome"), lead(4, phone="123"), lead(5, phone="123")]
    t = bundle(spark, leads=rows, lead_products=[{"id": k, "lead_id": p, "product_name": "x"} for k, p in enumerate((1, 2, 3, 4, 9, None))])
    merged = upkeep.merge_duplicate_leads(t)
    got = {r.id: (r.email, r.city, r.notes, r.merged_leads, r.line_count) for r in upkeep.with_merge_counts(merged).collect()}
    assert got == {1: ("c@x.test", "Bonn", "own", 2, 3), 4: (None, None, None, 0, 1), 5: (None, None, None, 0, 0)}
    assert Counter(r.lead_id for r in merged["lead_products"].collect()) == {1: 3, 4: 1, 9: 1, None: 1}
    assert upkeep.merge_duplicate_leads(merged | {"opportunities": t["opportunities"], "quotations": t["quotations"]})["merges"].isEmpty()


def test_merge_of_stored_leads_loses_none(spark, root):
    t = load_tables(spark, root)
    rows = upkeep.run_merge_duplicate_leads(spark, root)
    assert rows.selectExpr("sum(merged_leads + 1)").first()[0] == t.leads.count()
    assert rows.selectExpr("sum(quotation_count)").first()[0] <= t.quotations.count()


def test_open_leads_go_out_in_even_shares(spark, root):
    t = load_tables(spark, root)
    new, moves = upkeep.reassign_open_leads(t.leads, t.employees, data_clock(t.leads))
    again, _ = [sorted(map(tuple, m.collect())) for m in (moves, upkeep.reassign_open_leads(t.leads.repartition(7), t.employees, data_clock(t.leads))[1])]
    assert sorted(map(tuple, moves.collect())) == again
    receivers = [r.id for r in t.employees.where("is_active AND role = 'salesperson'").collect()]
    shares = Counter({i: 0 for i in receivers}) + Counter(r.new_owner for r in moves.collect())
    given = [shares[i] for i in receivers]
    assert set(shares) <= set(receivers) and max(given) - min(given) <= 1 and sum(given) == moves.count() > 0
    assert upkeep.reassign_open_leads(new, t.employees, data_clock(t.leads))[1].isEmpty()


def test_nobody_to_take_open_leads_is_an_error(spark):
    t = bundle(spark, leads=[lead(1), lead(2, status="Won")], employees=[employee(1, active=False)])
    with pytest.raises(ValueError, match="salesperson"):
        upkeep.reassign_open_leads(t["leads"], t["employees"], data_clock(t["leads"]))
    assert upkeep.reassign_open_leads(t["leads"].where("id = 2"), t["employees"], data_clock(t["leads"]))[1].isEmpty()


def test_a_page_opens_from_its_bounds(spark, root):
    orders = load_tables(spark, root).sales_orders
    listed = [r.id for r in orders.orderBy(*deals._newest_first()).select("id").collect()]
    pages = deals.order_pages(orders, 300).orderBy("page").collect()
    for p in (pages[0], pages[len(pages) // 2], pages[-1]):
        rows = deals.page_between(orders, (p.after_created_at, p.after_id), (p.last_created_at, p.last_id)).select("id").collect()
        assert [r.id for r in rows] == listed[(p.page - 1) * 300:p.page * 300]
    with pytest.raises(ValueError):
        deals.order_pages(orders, 0)


def test_demand_forecast_beats_repeating_the_last_month(spark, root):
    t = load_tables(spark, root)
    as_of = data_clock(t.sales_orders)
    monthly = demand.monthly_units(t.sales_orders, t.order_items).checkpoint()
    forecasts = demand.forecast_units(monthly, as_of).checkpoint()
    errors = demand.forecast_errors(forecasts, monthly, as_of).first()
    assert errors.forecast_error <= 0.7 * errors.simple_error
    assert forecasts.groupBy("month", "product").count().where("count > 1").isEmpty()
    assert forecasts.where("forecast_units < 0 OR forecast_units IS NULL").isEmpty()
    # What comes later does not change a forecast.
    month = forecasts.selectExpr("add_months(max(month), -6)").first()[0]
    early = demand.forecast_units(monthly.where(monthly.month < month), as_of).where(f"month = '{month}'")
    assert {tuple(r) for r in early.collect()} == {tuple(r) for r in forecasts.where(f"month = '{month}'").collect()}


def _baskets(spark, baskets):
    """Delivered orders of made-up products, by order id."""
    return bundle(spark, sales_orders=[{"id": i, "status": "Delivered"} for i in baskets] + [{"id": 99, "status": "Pending"}],
                  order_items=[{"id": n, "order_id": i, "product_name": p} for n, (i, p) in enumerate(
                      [(i, p) for i, held in baskets.items() for p in held] + [(99, "Desk"), (99, "Sofa"), (None, "Desk")])])


@pytest.mark.parametrize("part", [demand.BASKET_PART, 2])
def test_pairs_of_odd_baskets(spark, monkeypatch, part):
    """Whether or not baskets are cut: repeated lines and other spellings count once, lines without a name only as a basket."""
    monkeypatch.setattr(demand, "BASKET_PART", part)
    t = _baskets(spark, {1: ["desk", "Desk", "Lamp", "Lamp"], 2: ["Desk", "lamp", "Chair", "Bed", "Sofa"], 3: [None], 4: ["Lamp", None], 5: []})
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in demand.products_bought_together(t["sales_orders"], t["order_items"]).collect()}
    n = {"Bed": 1, "Chair": 1, "Desk": 2, "Lamp": 3, "Sofa": 1}
    both = {(a, b): 2 if (a, b) == ("Desk", "Lamp") else 1 for a in n for b in n if a < b}
    assert got == {(a, b): (k, n[a], n[b], k * 4.0 / (n[a] * n[b])) for (a, b), k in both.items()}
    assert demand.products_bought_together(t["sales_orders"].limit(0), t["order_items"]).isEmpty()


def test_small_baskets_are_paired_where_they_lie(spark):
    t = _baskets(spark, {1: ["Desk", "Lamp"]})
    plan = demand.products_bought_together(t["sales_orders"], t["order_items"])._jdf.queryExecution().executedPlan().toString()
    dealt = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # By order, by pair or by product; nothing is dealt by basket once more.
    assert dealt and not [keys for keys in dealt if keys.startswith("basket")]


TOUCHED = {"opportunity": [("opportunities", "id", "removed"), ("quotations", "opportunity_id", "nulled")],
           "quotation": [("quotations", "id", "removed"), ("quotation_items", "quotation_id", "removed"), ("sales_orders", "quotation_id", "nulled")],
           "order": [("sales_orders", "id", "removed"), ("order_items", "order_id", "removed"), ("production_jobs", "order_id", "nulled")],
           "job": [("production_jobs", "id", "removed")]}


@pytest.mark.parametrize("entity", sorted(TOUCHED))
def test_delete_jobs(spark, root, entity):
    t, con = load_tables(spark, root), duck(root)
    after = deletes.delete_cascade(t, t.change_requests, entity)
    summary = {r.table_name: (r.rows_removed, r.rows_nulled, r.rows_after) for r in jobs._delete_job(spark, root, entity).collect()}
    parent = TOUCHED[entity][0][0]
    gone = f"(SELECT target_id FROM change_requests WHERE entity = '{entity}' AND op = 'delete' AND target_id IN (SELECT id FROM {parent}))"
    want = {}
    for table, column, what in TOUCHED[entity]:
        total, hit = con.execute(f"SELECT count(*), count(*) FILTER ({column} IN {gone}) FROM {table}").fetchone()
        want[table] = (hit, 0, total - hit) if what == "removed" else (0, hit, total)
        named = con.execute(f"SELECT DISTINCT target_id FROM change_requests WHERE target_id IN {gone}").fetchall()
        assert after[table].where(after[table][column].isin([r[0] for r in named])).isEmpty()
    assert summary == want


BODIES = {'{"a":1}': {"a": "1"}, ' \n\t{"a":null} ': {"a": None}, "{}": {}, '{"a":[1,2],"b":{"c":"x"}}': {"a": "[1,2]", "b": '{"c":"x"}'},
          '{"a":1}] x': None, '{"a":1}] [{"b":2}': None, '{"a":NaN}': None, '{"a":1},{"b":2}': None, '{"a":1}{"b":2}': None, '{"a":1': None,
          '{"a":1}]': None, "[1]": None, "null": None, "": None, "7": None, "{'a':1}": None, None: None}


def test_a_body_is_one_complete_object(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string").select("body", body_map("body").alias("m")).collect()
    assert {r.body: r.m for r in rows} == BODIES
