"""Declared schemas and business rules of the sales-funnel tables.

One declarative spec per table drives typed scans, data-quality checks,
patch batches and cascades, so every job agrees on names, enums and keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "employees": _schema(
        ("id", L), ("user_id", S), ("name", S), ("email", S), ("designation", S),
        ("role", S), ("phone", S), ("is_active", B), ("last_login", TS),
        ("created_at", TS), ("updated_at", TS)),
    "products": _schema(
        ("id", L), ("name", S), ("category", S), ("price", MONEY), ("is_active", B),
        ("created_at", TS)),
    "leads": _schema(
        ("id", L), ("lead_id", S), ("company_name", S), ("contact_person", S),
        ("phone", S), ("email", S), ("address", S), ("city", S), ("state", S),
        ("gst_number", S), ("lead_source", S), ("priority", S), ("status", S),
        ("expected_close_date", D), ("followup_date", D), ("notes", S),
        ("assigned_to", L), ("created_by", L), ("created_at", TS), ("updated_at", TS)),
    "lead_products": _schema(
        ("id", L), ("lead_id", L), ("product_id", L), ("product_name", S),
        ("variant", S), ("quantity", I), ("unit_price", MONEY), ("total_price", MONEY)),
    "opportunities": _schema(
        ("id", L), ("opp_id", S), ("lead_id", L), ("company_name", S),
        ("contact_person", S), ("phone", S), ("email", S), ("value", MONEY),
        ("stage", S), ("priority", S), ("source", S), ("expected_close_date", D),
        ("assigned_to", L), ("notes", S), ("status", S), ("created_at", TS),
        ("updated_at", TS), ("created_by", L)),
    "quotations": _schema(
        ("id", L), ("quote_id", S), ("opportunity_id", L), ("lead_id", L),
        ("company_name", S), ("contact_person", S), ("email", S), ("phone", S),
        ("quotation_date", D), ("valid_until", D), ("subtotal", MONEY),
        ("discount", MONEY), ("tax", MONEY), ("total", MONEY), ("status", S),
        ("notes", S), ("created_by", L), ("created_at", TS), ("updated_at", TS),
        ("billing_address", S), ("shipping_address", S), ("gst_number", S),
        ("payment_terms", S), ("delivery_terms", S), ("currency", S),
        ("terms_conditions", S)),
    "quotation_items": _schema(
        ("id", L), ("quotation_id", L), ("product_name", S), ("quantity", I),
        ("unit_price", MONEY), ("total_price", MONEY), ("description", S),
        ("discount", MONEY), ("tax", MONEY)),
    "sales_orders": _schema(
        ("id", L), ("order_id", S), ("quotation_id", L), ("customer_name", S),
        ("email", S), ("phone", S), ("shipping_address", S), ("order_date", D),
        ("total_amount", MONEY), ("status", S), ("sales_rep_id", L), ("notes", S),
        ("created_at", TS), ("updated_at", TS)),
    "order_items": _schema(
        ("id", L), ("order_id", L), ("product_name", S), ("quantity", I),
        ("unit_price", MONEY), ("total_price", MONEY)),
    "production_jobs": _schema(
        ("id", L), ("job_id", S), ("order_id", L), ("product_name", S),
        ("quantity", I), ("stage", S), ("status", S), ("started_at", D),
        ("completed_at", D), ("assigned_to", L), ("created_at", TS),
        ("updated_at", TS), ("notes", S)),
    "change_requests": _schema(
        ("seq", L), ("actor_id", L), ("at", TS), ("received_at", TS), ("entity", S),
        ("op", S), ("target_id", L), ("body", S)),
}

BUSINESS_TABLES = [
    "employees", "products", "leads", "lead_products", "opportunities",
    "quotations", "quotation_items", "sales_orders", "order_items",
    "production_jobs",
]
ALL_TABLES = BUSINESS_TABLES + ["change_requests"]

# Declared enum domains (values exactly as the store's DDL lists them).
ROLES = ["admin", "manager", "salesperson"]
PRIORITIES = ["Low", "Medium", "High"]
LEAD_STATUSES = ["New", "Contacted", "Qualified", "Quotation", "Won", "Lost"]
OPPORTUNITY_STAGES = ["Discovery", "Proposal", "Negotiation", "Closed Won", "Closed Lost"]
OPPORTUNITY_STATUSES = ["Active", "Won", "Lost"]
QUOTATION_STATUSES = ["Draft", "Sent", "Accepted", "Rejected"]
ORDER_STATUSES = ["Pending", "Processing", "Delivered", "Cancelled"]
JOB_STATUSES = ["Pending", "In Progress", "Completed", "Delayed"]


@dataclass(frozen=True)
class TableSpec:
    """Business rules of one table."""

    name: str
    code_column: str | None = None
    enums: dict[str, list[str]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    money: list[str] = field(default_factory=list)
    quantities: list[str] = field(default_factory=list)
    # (column, parent table) for every foreign key; parents are keyed by id.
    references: list[tuple[str, str]] = field(default_factory=list)
    time_column: str | None = "created_at"


SPECS: dict[str, TableSpec] = {
    "employees": TableSpec(
        "employees", code_column="user_id",
        enums={"role": ROLES},
        lengths={"user_id": 20, "phone": 20, "name": 100, "email": 100, "designation": 100}),
    "products": TableSpec(
        "products",
        lengths={"category": 100, "name": 200}, money=["price"]),
    "leads": TableSpec(
        "leads", code_column="lead_id",
        enums={"priority": PRIORITIES, "status": LEAD_STATUSES},
        lengths={"lead_id": 20, "phone": 20, "lead_source": 50, "gst_number": 50,
                 "contact_person": 100, "email": 100, "city": 100, "state": 100,
                 "company_name": 200},
        references=[("assigned_to", "employees"), ("created_by", "employees")]),
    "lead_products": TableSpec(
        "lead_products",
        lengths={"variant": 100, "product_name": 200},
        money=["unit_price", "total_price"], quantities=["quantity"],
        references=[("product_id", "products"), ("lead_id", "leads")],
        time_column=None),
    "opportunities": TableSpec(
        "opportunities", code_column="opp_id",
        enums={"stage": OPPORTUNITY_STAGES, "priority": PRIORITIES,
               "status": OPPORTUNITY_STATUSES},
        lengths={"opp_id": 20, "phone": 20, "source": 50, "contact_person": 100,
                 "email": 100, "company_name": 200},
        money=["value"],
        references=[("assigned_to", "employees"), ("created_by", "employees"),
                    ("lead_id", "leads")]),
    "quotations": TableSpec(
        "quotations", code_column="quote_id",
        enums={"status": QUOTATION_STATUSES},
        lengths={"quote_id": 20, "phone": 20, "gst_number": 50, "contact_person": 100,
                 "email": 100, "company_name": 200},
        money=["subtotal", "discount", "tax", "total"],
        references=[("created_by", "employees"), ("lead_id", "leads"),
                    ("opportunity_id", "opportunities")]),
    "quotation_items": TableSpec(
        "quotation_items",
        lengths={"product_name": 200},
        money=["unit_price", "total_price", "discount", "tax"], quantities=["quantity"],
        references=[("quotation_id", "quotations")], time_column=None),
    "sales_orders": TableSpec(
        "sales_orders", code_column="order_id",
        enums={"status": ORDER_STATUSES},
        lengths={"order_id": 20, "phone": 20, "email": 100, "customer_name": 200},
        money=["total_amount"],
        references=[("sales_rep_id", "employees"), ("quotation_id", "quotations")]),
    "order_items": TableSpec(
        "order_items",
        lengths={"product_name": 200},
        money=["unit_price", "total_price"], quantities=["quantity"],
        references=[("order_id", "sales_orders")], time_column=None),
    "production_jobs": TableSpec(
        "production_jobs", code_column="job_id",
        enums={"status": JOB_STATUSES},
        lengths={"job_id": 20, "stage": 50, "product_name": 200},
        quantities=["quantity"],
        references=[("assigned_to", "employees"), ("order_id", "sales_orders")]),
}

# Entity names used by change requests, and the table each one changes.
ENTITY_TABLES = {
    "lead": "leads",
    "opportunity": "opportunities",
    "quotation": "quotations",
    "order": "sales_orders",
    "job": "production_jobs",
    "employee": "employees",
}


def columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
