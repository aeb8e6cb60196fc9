"""Small hand-built tables for edge-case tests.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from funnelworks.sources.schemas import ALL_TABLES, SCHEMAS

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def frame(spark, table, rows=()):
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def bundle(spark, **given):
    """Every table, empty unless rows are given for it."""
    return {t: frame(spark, t, given.get(t, ())) for t in ALL_TABLES}


def req(seq, entity, op, body=None, target=None, actor=1, at=None, raw=None):
    """One change request; ``raw`` gives a body text verbatim."""
    stamp = at or T0 + dt.timedelta(minutes=seq)
    text = raw if raw is not None else json.dumps(body if body is not None else {})
    return {"seq": seq, "actor_id": actor, "at": stamp, "received_at": stamp, "entity": entity,
            "op": op, "target_id": target, "body": text}


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def employee(i, user_id=None, email=None, active=True, name=None):
    return {"id": i, "user_id": user_id or f"E{i:03d}", "name": name or f"Person {i}",
            "email": email or f"p{i}@example.test", "role": "salesperson", "is_active": active,
            "created_at": T0, "updated_at": T0}


def opportunity(i, **kw):
    row = {"id": i, "opp_id": f"OP{i:03d}", "company_name": f"Co {i}", "value": money(100),
           "stage": "Discovery", "priority": "Medium", "status": "Active", "created_at": T0, "updated_at": T0}
    row.update(kw)
    return row


def lead(i, **kw):
    row = {"id": i, "lead_id": f"LD-{i:03d}", "company_name": f"Co {i}", "phone": f"+91 90000{i:05d}",
           "status": "New", "priority": "Medium", "created_at": T0, "updated_at": T0}
    row.update(kw)
    return row
