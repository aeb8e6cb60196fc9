"""A made-up feed of mixed requests against a plain Python replay, one request
at a time, for several epoch widths."""

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from builders import T0, bundle, employee, lead, money, opportunity, req

from funnelworks.plans import feed, history
from funnelworks.sources.schemas import BUSINESS_TABLES, columns

TABLE = {"lead": "leads", "opportunity": "opportunities", "quotation": "quotations", "order": "sales_orders", "job": "production_jobs"}
FIRST = {"lead": "New", "opportunity": "Active", "quotation": "Draft", "order": "Pending", "job": "Pending"}
STATUSES = {"opportunity": ["Active", "won", "Lost"], "quotation": ["Sent", "accepted", "Draft"], "order": ["Delivered", "Processing"],
            "job": ["completed", "Delayed"], "lead": ["Won", "Lost", "qualified"]}
CASCADES = {"lead": [("lead_products", "lead_id", "drop"), ("opportunities", "lead_id", "clear"), ("quotations", "lead_id", "clear")],
            "opportunity": [("quotations", "opportunity_id", "clear")],
            "quotation": [("quotation_items", "quotation_id", "drop"), ("sales_orders", "quotation_id", "clear")],
            "order": [("order_items", "order_id", "drop"), ("production_jobs", "order_id", "clear")], "job": []}


def made_up_feed(rng, n=170):
    requests, day = [], dt.timedelta(hours=7)
    for seq in range(1, n + 1):
        entity = rng.choice(["lead", "opportunity", "quotation", "order", "job", "opportunity"])
        op = rng.choice({"job": ["patch", "delete"], "lead": ["create", "replace", "delete"], "quotation": ["create", "patch", "set_status", "delete"]}
                        .get(entity, ["create", "patch", "patch", "delete"]))
        lines = [{"product_name": f"p{rng.randint(1, 3)}", "quantity": rng.randint(1, 4), "unit_price": rng.randint(1, 9)} for _ in range(rng.randint(1, 3))]
        body = {}
        if op in ("create", "replace"):
            body = {"company_name": f"c{seq}", "customer_name": f"c{seq}", "phone": "1", "products" if entity == "lead" else "items": lines}
            body |= {"lead_id": rng.randint(1, 9), "opportunity_id": rng.randint(1, 9), "quotation_id": rng.randint(1, 9)}
            body |= {"value": rng.randint(0, 50)} if entity == "opportunity" else {"status": rng.choice(STATUSES["lead"])} if op == "replace" else {}
        elif op == "patch":
            body = {k: v for k, v in {"status": rng.choice(STATUSES[entity]), "notes": f"n{seq}", "value": rng.randint(1, 50)}.items() if rng.random() < 0.6}
        elif op == "set_status":
            body = {"status": rng.choice(["Sent", "Accepted", "sent"])}
        requests.append(req(seq, entity, op, body, target=None if op == "create" else rng.randint(1, 12), actor=rng.randint(1, 3), at=T0 + day * (seq + rng.randint(-9, 9))))
    return requests + requests[3:6]


def replay(tables, requests):
    """Tables (id: row), accepted seqs, status changes and totals by day, from applying each request in turn."""
    rows = {n: {r["id"]: {c: r.get(c) for c in columns(n)} for r in tables.get(n, [])} for n in BUSINESS_TABLES}
    last = {n: max(found, default=0) for n, found in rows.items()}
    accepted, changes, previous, daily = set(), [], {}, Counter()

    def add(name, row):
        last[name] += 1
        rows[name][last[name]] = {c: None for c in columns(name)} | row | {"id": last[name]}
        return last[name]

    def totals():
        won = {i for i, r in rows["leads"].items() if r["status"] == "Won"}
        done = [r["total_amount"] or 0 for r in rows["sales_orders"].values() if r["status"] == "Delivered"]
        return (len(rows["leads"]), len(won), sum(r["total_price"] or 0 for r in rows["lead_products"].values() if r["lead_id"] in won)
                + sum(r["value"] or 0 for r in rows["opportunities"].values() if r["status"] == "Won"), len(done), sum(done))

    before_all = totals()
    for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
        import json
        entity, op, target, body, seq = r["entity"], r["op"], r["target_id"], json.loads(r["body"]), r["seq"]
        name, was = TABLE[entity], totals()
        lines = [{"product_name": x["product_name"], "quantity": x["quantity"], "unit_price": money(x["unit_price"]),
                  "total_price": money(x["quantity"] * x["unit_price"])} for x in body.get("products") or body.get("items") or []]
        total = sum(x["total_price"] for x in lines)
        statuses = {(e, i): x["status"] for e, n in TABLE.items() for i, x in rows[n].items()}
        if op == "create":
            row = {"status": FIRST[entity]} | {c: body[c] for c in ("lead_id", "opportunity_id", "quotation_id") if c in columns(name) and c != TABLE[entity][:-1] + "_id"}
            row.pop("lead_id", None) if entity == "lead" else None
            row |= {"opportunity": {"value": money(body.get("value"))}, "order": {"total_amount": money(total)}, "quotation": {"total": money(total)}}.get(entity, {})
            new = add(name, row)
            for x in lines:
                if entity != "opportunity":
                    add({"lead": "lead_products", "quotation": "quotation_items", "order": "order_items"}[entity],
                        x | {{"lead": "lead_id", "quotation": "quotation_id", "order": "order_id"}[entity]: new})
                if entity == "order":
                    add("production_jobs", {"order_id": new, "product_name": x["product_name"], "status": "Pending"})
        elif target not in rows[name]:
            if (entity, op) == ("lead", "delete"):
                accepted.add(seq)
            continue
        elif op == "delete":
            del rows[name][target]
            for other, column, what in CASCADES[entity]:
                for i in [i for i, x in rows[other].items() if x[column] == target]:
                    if what == "drop":
                        del rows[other][i]
                    else:
                        rows[other][i][column] = None
        elif op == "replace":
            rows[name][target]["status"] = body["status"].capitalize()
            for i in [i for i, x in rows["lead_products"].items() if x["lead_id"] == target]:
                del rows["lead_products"][i]
            for x in lines:
                add("lead_products", x | {"lead_id": target})
        else:
            known = {k: v for k, v in body.items() if k in ("status", "notes") or (k, entity) == ("value", "opportunity")}
            if not known or (op == "set_status" and body["status"] == "sent"):
                continue
            known |= {"status": known["status"].capitalize()} if "status" in known else {}
            known |= {"value": money(known["value"])} if "value" in known else {}
            rows[name][target] |= known
        accepted.add(seq)
        for e, n in TABLE.items():
            for i, x in rows[n].items():
                if statuses.get((e, i)) != x["status"]:
                    changes.append((seq, e, i, statuses.get((e, i)), x["status"], r["at"], r["actor_id"], previous.get((e, i))))
                    previous[e, i] = seq
        for k, (a, b) in enumerate(zip(totals(), was)):
            daily[r["at"].date(), k] += a - b
    days = {r["at"].date() for r in requests}
    by_day = {(d, *(before_all[k] + sum(v for (day, j), v in daily.items() if j == k and day <= d) for k in range(5))) for d in days}
    return rows, accepted, changes, by_day


COMPARED = {"leads": ["status"], "lead_products": ["lead_id", "product_name", "total_price"], "opportunities": ["lead_id", "value", "status", "notes"],
            "quotations": ["lead_id", "opportunity_id", "status", "notes"], "quotation_items": ["quotation_id", "total_price"],
            "sales_orders": ["quotation_id", "total_amount", "status", "notes"], "order_items": ["order_id", "total_price"],
            "production_jobs": ["order_id", "product_name", "status", "notes"]}


def stored_rows():
    line = {"product_name": "old", "quantity": 1, "unit_price": money(7), "total_price": money(7)}
    return {"employees": [employee(1), employee(2), employee(3)], "leads": [lead(1, status="Won"), lead(2), lead(5)],
            "lead_products": [line | {"id": i, "lead_id": p} for i, p in ((1, 1), (2, 1), (4, 5))],
            "opportunities": [opportunity(1, lead_id=1, status="Won"), opportunity(3, lead_id=2)],
            "sales_orders": [{"id": 2, "order_id": "ORD-002", "customer_name": "x", "status": "Delivered", "total_amount": money(70)}]}


@pytest.mark.parametrize("width", [1000, 60])
def test_feed_equals_a_replay_in_order(spark, width):
    requests = made_up_feed(random.Random(4))
    given = stored_rows()
    rows, accepted, changes, by_day = replay(given, requests)
    t = bundle(spark, **given, change_requests=requests)
    stored = {n: t[n] for n in BUSINESS_TABLES}
    run = feed.FeedRun(spark, tempfile.mkdtemp(prefix="fw-feed-", dir="/tmp") + "/run", follow=history.total_changes)
    totals = history.keep_totals(run, stored, t["change_requests"], width)
    decisions = run.decisions().collect()
    assert {r.seq for r in decisions if r.accepted} == accepted and len(decisions) == 170
    final = run.final_tables(stored)
    for name, compared in COMPARED.items():
        got = {r.id: tuple(r[c] for c in compared) for r in final[name].collect()}
        assert got == {i: tuple(x[c] for c in compared) for i, x in rows[name].items()}, name
    assert Counter(map(tuple, history.status_history(run.events(), stored).collect())) == Counter(changes)
    assert {tuple(r) for r in totals.collect()} == {(d, a, b, Decimal(c), n, Decimal(m)) for d, a, b, c, n, m in by_day}
    last = max(totals.collect())
    assert tuple(last)[1:] == tuple(history.recount(final).first())
    if width == 1000:
        outcome = history.replay(stored, history.prepared_requests(t["change_requests"]).checkpoint())
        got = {(r.table_name, r.id): r.change for r in history.row_changes(outcome.before, outcome.after).collect()}
        old = {(n, r["id"]) for n, found in given.items() for r in found}
        new = {(n, i) for n, found in rows.items() for i in found}
        assert {k for k, c in got.items() if c == "added"} == new - old
        assert {k for k, c in got.items() if c == "removed"} == old - new
