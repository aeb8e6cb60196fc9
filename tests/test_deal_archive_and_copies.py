"""Archiving deals, preparing a load, masking a copy: the whole tables against
plain Python, and small made-up cases."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from builders import T0, bundle, employee, lead, money, opportunity

from funnelworks.functions.periods import data_clock
from funnelworks.operators.catalogue import catalogue_links, delivered_revenue
from funnelworks.plans import archive, masking, store_load
from funnelworks.sources.schemas import BUSINESS_TABLES
from funnelworks.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_deals_are_archived_whole(spark, tables):
    as_of = data_clock(tables.leads)
    frames = archive.archive_closed_deals(tables, as_of)
    rows = {(n, r.id): r for n in archive.CLOSED for r in tables[n].collect()}
    parent = {k: k for k in rows}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for (name, i), r in rows.items():
        for column, of in (("lead_id", "leads"), ("opportunity_id", "opportunities"), ("quotation_id", "quotations"), ("order_id", "sales_orders")):
            target = (of, getattr(r, column, None))
            if of != name and target in rows:
                parent[root((name, i))] = root(target)
    deals = defaultdict(list)
    for k in rows:
        deals[root(k)].append(k)
    limit = as_of - dt.timedelta(days=365)
    over = lambda k: rows[k].status in archive.CLOSED[k[0]] and all(s is None or s < limit for s in (rows[k].created_at, rows[k].updated_at))
    want = {k: (len(deal), done) for deal in deals.values() for done in [all(map(over, deal))] for k in deal}
    assert {(r.table_name, r.id): (r.deal_rows, r.archived) for r in frames["deals"].collect()} == want
    assert any(done for _, done in want.values())
    for name in (*archive.CLOSED, *archive.LINES):
        parts = [{r.id for r in frames[f"{p}/{name}"].select("id").collect()} for p in ("working", "archive")]
        assert not parts[0] & parts[1] and len(parts[0] | parts[1]) == tables[name].count()


def test_references_to_missing_rows_connect_nothing(spark):
    old = {"created_at": T0, "updated_at": None}
    t = bundle(spark, leads=[lead(1, status="Won", updated_at=None)],
               opportunities=[opportunity(1, status="Won", lead_id=9, **old), opportunity(2, status="Active", lead_id=9, **old), opportunity(3, status="Lost", lead_id=1, **old)],
               lead_products=[{"id": 1, "lead_id": 1, "product_name": "x"}, {"id": 2, "lead_id": 9, "product_name": "x"}])
    frames = archive.archive_closed_deals(t, T0 + dt.timedelta(days=366))
    assert {(r.table_name, r.id): (r.deal_rows, r.archived) for r in frames["deals"].collect()} == {
        ("leads", 1): (2, True), ("opportunities", 3): (2, True), ("opportunities", 1): (1, True), ("opportunities", 2): (1, False)}
    assert [r.id for r in frames["working/lead_products"].collect()] == [2]
    # A row of exactly the last day kept is recent.
    assert archive.closed_deals(t, T0 + dt.timedelta(days=365)).where("archived").isEmpty()


def test_prepared_tables_load_without_faults(spark, tables):
    frames = store_load.prepare_store_load(tables)
    for name in BUSINESS_TABLES:
        assert frames[f"load/{name}"].count() + frames[f"quarantine/{name}"].count() == tables[name].count()
        assert frames[f"quarantine/{name}"].exceptAll(tables[name]).isEmpty()
    assert store_load.load_faults({n: frames[f"load/{n}"] for n in BUSINESS_TABLES}).isEmpty()


def test_refused_parents_take_their_lines_along(spark):
    line = lambda i, of, **more: {"id": i, "lead_id": of, "product_name": "x", **more}
    t = bundle(spark, employees=[employee(1)], leads=[lead(1, status="?", assigned_to=7), lead(2, assigned_to=7, created_by=1), lead(3)],
               lead_products=[line(1, 1), line(2, 2, product_id=5), line(3, 8, quantity=-1, product_id=5), line(4, None)],
               opportunities=[opportunity(1, lead_id=1), opportunity(2, lead_id=2)])
    frames = store_load.prepare_store_load(t)
    got = {(r.table_name, r.id): (r.refused, sorted(c.column_name for c in r.cleared)) for r in frames["faults"].collect()}
    assert got == {("leads", 1): (["status"], []), ("leads", 2): ([], ["assigned_to"]), ("lead_products", 1): (["lead_id"], []),
                   ("lead_products", 2): ([], ["product_id"]), ("lead_products", 3): (["lead_id", "quantity"], []),
                   ("lead_products", 4): (["lead_id"], []), ("opportunities", 1): ([], ["lead_id"])}
    assert {r.id: (r.assigned_to, r.created_by) for r in frames["load/leads"].collect()} == {2: (None, 1), 3: (None, None)}


def test_few_faults_meet_the_tables_without_a_shuffle(spark):
    t = bundle(spark, leads=[lead(1, status="?"), lead(2, assigned_to=7)])
    frames = store_load.prepare_store_load(t)
    for part in ("load", "quarantine"):
        for name in BUSINESS_TABLES:
            assert "Exchange hashpartitioning" not in frames[f"{part}/{name}"]._jdf.queryExecution().toString()


@pytest.mark.parametrize("sent", [store_load.SENT_FAULTS, 0])
def test_faults_of_rows_with_odd_ids(spark, monkeypatch, sent):
    """However the faults are joined: rows that share an id share its faults, and a row without an id is loaded."""
    monkeypatch.setattr(store_load, "SENT_FAULTS", sent)
    t = bundle(spark, leads=[lead(5, lead_id="a", status="?"), lead(5, lead_id="b"), lead(6, lead_id="c", id=None, status="?"), lead(7, lead_id="d", assigned_to=9)],
               lead_products=[{"id": 1, "lead_id": 5, "product_name": "x"}, {"id": 2, "lead_id": 7, "product_name": "x"}])
    frames = store_load.prepare_store_load(t)
    assert {(r.table_name, r.id) for r in frames["faults"].collect()} == {("leads", 5), ("leads", None), ("leads", 7), ("lead_products", 1)}
    codes = lambda part: sorted(r.lead_id for r in frames[f"{part}/leads"].collect())
    assert (codes("load"), codes("quarantine")) == (["c", "d"], ["a", "b"])
    assert [r.id for r in frames["load/lead_products"].collect()] == [2]
    assert frames["load/leads"].where("assigned_to IS NOT NULL").isEmpty()


def test_masks_agree_where_the_originals_do(spark, tables):
    masks = masking.Masks("a made-up secret")
    levels = {"name": (str.lower, lambda s: re.sub(r"\s+", " ", s.lower().strip(" "))), "email": (lambda s: re.sub(r"\s", "", s.lower()),),
              "phone": (lambda s: re.sub(r"[^0-9]", "", s),)}
    pairs = defaultdict(set)
    for table, column in (("leads", "company_name"), ("sales_orders", "customer_name")):
        new = masks.masked(tables[table], table).selectExpr("id AS i", f"{column} AS n", "email AS e", "phone AS p")
        for r in tables[table].join(new, tables[table].id == new.i).select(column, "email", "phone", "n", "e", "p").collect():
            for kind, old, mask in zip(levels, r[:3], r[3:]):
                if old and old.strip():
                    pairs[kind].add((old, mask))
                else:
                    assert old == mask
    for kind, same in levels.items():
        assert not {o for o, _ in pairs[kind]} & {m for _, m in pairs[kind]}
        for fold in same:
            folded = {(fold(o), fold(m)) for o, m in pairs[kind]}
            assert len({o for o, _ in folded}) == len(folded) == len({m for _, m in folded})


def test_masks_of_odd_names(spark):
    names = ["Ada Ltd", "ADA LTD", " ada  ltd", "ada ltd ", "ada\tltd", "Ada", "", "  ", None]
    rows = bundle(spark, leads=[lead(i, company_name=n, phone="n/a", notes="call Ada", city="Pune") for i, n in enumerate(names)])["leads"]
    mask = lambda secret: [(r.company_name, r.phone, r.notes, r.city) for r in masking.Masks(secret).masked(rows, "leads").orderBy("id").collect()]
    got = [n for n, *_ in mask("one")]
    assert got[0] == got[1] and got[6:] == names[6:] and len(set(got[:6])) == 5
    assert len({" ".join(n.split()) for n in got[:5]}) == 1 and not any("ada" in n.lower().split() for n in got[:6])
    assert mask("one") == mask("one") and mask("two")[0] != mask("one")[0]
    assert all(not re.search(r"\d", p) and p != "n/a" and n is None and c == "Pune" for _, p, n, c in mask("one"))
    with pytest.raises(ValueError):
        masking.Masks("")


def test_lines_find_their_product(spark):
    product = lambda i, name, active, category: {"id": i, "name": name, "is_active": active, "category": category}
    t = bundle(spark, products=[product(1, "Oak  Desk", False, "old"), product(2, "oak desk", True, "desks"), product(3, "OAK DESK", True, "late"), product(4, " ", True, "blank")],
               lead_products=[{"id": 1, "lead_id": 1, "product_id": 1, "product_name": "Lamp"}, {"id": 2, "lead_id": 1, "product_id": 9, "product_name": "\tOak desk "}],
               order_items=[{"id": 1, "order_id": 1, "product_name": "OAK   desk", "total_price": money(5)}, {"id": 2, "order_id": 1, "product_name": " ", "total_price": money(2)},
                            {"id": 3, "order_id": 2, "product_name": "oak desk", "total_price": money(9)}],
               sales_orders=[{"id": 1, "status": "Delivered"}, {"id": 2, "status": "Pending"}])
    links = catalogue_links(t)
    assert Counter(tuple(r) for r in links.collect()) == Counter([
        ("lead_products", 1, "id", 1, "old"), ("lead_products", 2, "name", 2, "desks"), ("order_items", 1, "name", 2, "desks"),
        ("order_items", 2, "none", None, None), ("order_items", 3, "name", 2, "desks")])
    assert {(r.category, r.lines, r.revenue) for r in delivered_revenue(t, links).collect()} == {("desks", 1, money(5)), (None, 1, money(2))}
