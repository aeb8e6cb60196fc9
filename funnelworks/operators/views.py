"""Entity views: searchable paged lists, detail views and the product catalogue.

Lists filter (equality ignoring case, contains-search, period), sort newest
first with ties by id, and page.  ``limit=None`` returns the whole enriched
table, the usual form for a batch consumer.  Children are nested only after
paging, so a page never groups more lines than it shows.  Detail views take a
DataFrame (or list) of ids and semi-join it, so the id set may be as large as
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import data_clock, keep_period, rolling_bounds, sql_rolling
from ..functions.text import (equals_ignoring_case, search_any, sql_equals_ignoring_case,
                              sql_search_any, where_all)
from ..sources.schemas import ENTITY_TABLES, columns
from ..sources.tables import load_tables
from .enrich import nest_children, with_child_count, with_employee_name

LEAD_SEARCH = ["company_name", "lead_id", "phone"]
OPPORTUNITY_SEARCH = ["company_name", "opp_id"]
QUOTATION_SEARCH = ["company_name", "quote_id"]
ORDER_SEARCH = ["customer_name", "order_id"]
JOB_SEARCH = ["product_name", "job_id", "customer_name"]
EMPLOYEE_SEARCH = ["name", "email", "user_id"]
PRODUCT_SEARCH = ["name", "category"]
EMPLOYEE_COLUMNS = ["id", "user_id", "name", "email", "designation", "role", "phone",
                    "is_active", "created_at"]


def check_paging(page, limit) -> None:
    if page is None or int(page) < 1:
        raise ValueError("page must be 1 or more")
    if limit is not None and int(limit) < 1:
        raise ValueError("limit must be 1 or more")


def sort_newest(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("created_at"), F.desc("id"))


def cut_page(df: DataFrame, page: int = 1, limit: int | None = None) -> DataFrame:
    """The rows of one page in newest-first order; all rows when no limit.

    A page is a top-k with offset (no global sort of the table).  Joins that
    enrich the page may reorder it, so list views sort once more at the end.
    """
    check_paging(page, limit)
    if limit is None:
        return df
    offset = (int(page) - 1) * int(limit)
    ordered = sort_newest(df)
    return (ordered.offset(offset) if offset else ordered).limit(int(limit))


def _ids_frame(ids, column: str = "__id") -> DataFrame | list:
    return ids.select(F.col(ids.columns[0]).alias(column)) if isinstance(ids, DataFrame) else ids


def keep_ids(df: DataFrame, ids, key: str = "id") -> DataFrame:
    """Rows whose key is in ``ids`` (a one-column DataFrame or a list)."""
    if isinstance(ids, DataFrame):
        wanted = _ids_frame(ids).where(F.col("__id").isNotNull())
        return df.join(wanted, F.col(key) == F.col("__id"), "left_semi")
    return df.where(F.col(key).isin(list(ids)))


def lines_shown(lines: DataFrame, key: str, rows: DataFrame, limit: int | None) -> DataFrame:
    """The lines of a page's rows.  Without a limit all lines stay: the later
    join to the rows leaves out strays by itself."""
    if limit is None:
        return lines
    return lines.join(rows.select(F.col("id").alias("__shown")), F.col(key) == F.col("__shown"), "left_semi")


# --- leads ----------------------------------------------------------------

def filter_leads(leads: DataFrame, status=None, priority=None, search=None) -> DataFrame:
    return where_all(leads, equals_ignoring_case("status", status),
                     equals_ignoring_case("priority", priority), search_any(LEAD_SEARCH, search))


def catalogue_lines(lead_products: DataFrame, products: DataFrame) -> DataFrame:
    """Lead lines with catalogue category and price; an empty line name falls
    back to the catalogue name (inactive products included)."""
    cat = products.select(F.col("id").alias("__pid"), F.col("name").alias("__pname"),
                          F.col("category"), F.col("price").alias("original_price"))
    return (lead_products.join(cat, F.col("product_id") == F.col("__pid"), "left")
            .withColumn("product_name",
                        F.coalesce(F.nullif(F.col("product_name"), F.lit("")), F.col("__pname"))))


LEAD_LINE_FIELDS = ["id", "product_id", "product_name", "variant", "quantity", "unit_price",
                    "total_price", "category", "original_price"]


def list_leads(leads, lead_products, products, employees, status=None, priority=None, search=None,
               page: int = 1, limit: int | None = 100) -> DataFrame:
    rows = cut_page(filter_leads(leads, status, priority, search), page, limit)
    rows = with_employee_name(rows, employees, "assigned_to", "assigned_to_name")
    lines = catalogue_lines(lines_shown(lead_products, "lead_id", rows, limit), products)
    out = nest_children(rows, lines, "id", "lead_id", LEAD_LINE_FIELDS, "products")
    return sort_newest(out.select(*columns("leads"), "assigned_to_name", "products"))


def lead_detail(leads, lead_products, employees, ids) -> DataFrame:
    rows = keep_ids(leads, ids)
    rows = with_employee_name(rows, employees, "assigned_to", "assigned_to_name")
    lines = lead_products.join(rows.select(F.col("id").alias("__l")),
                               F.col("lead_id") == F.col("__l"), "left_semi")
    out = nest_children(rows, lines, "id", "lead_id", columns("lead_products"), "products")
    return out.select(*columns("leads"), "assigned_to_name", "products")


def variant_fields() -> list:
    return [F.col("id").alias("variant_id"), F.col("variant").alias("variant_name"),
            "quantity", "unit_price", "total_price", "lead_code", "company_name", "lead_status"]


def product_variants(lead_products: DataFrame, leads: DataFrame) -> DataFrame:
    """Flat form of the catalogue's variants: one row per lead line that names
    a product with a variant, with its lead's code, company and status."""
    lead_cols = leads.select(F.col("id").alias("__lid"), F.col("lead_id").alias("lead_code"),
                             "company_name", F.col("status").alias("lead_status"))
    return (lead_products.where(F.col("variant").isNotNull() & F.col("product_id").isNotNull())
            .join(lead_cols, F.col("lead_id") == F.col("__lid"), "left")
            .drop("__lid"))


def product_catalog(products: DataFrame, lead_products: DataFrame, leads: DataFrame,
                    search=None) -> DataFrame:
    """Active products, each with every lead line naming it with a variant,
    sorted by variant then line id (not deduplicated)."""
    active = where_all(products.where(F.col("is_active")), search_any(PRODUCT_SEARCH, search))
    # Lines of products that are not shown are dropped before any is gathered.
    shown = lead_products.join(active.select(F.col("id").alias("__shown")), F.col("product_id") == F.col("__shown"),
                               "left_semi")
    variants = product_variants(shown, leads)
    out = nest_children(active, variants, "id", "product_id", variant_fields(), "variants",
                        sort_by=["variant", "id"])
    return out.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                      "category", F.col("price").alias("base_price"), "is_active", "created_at",
                      "variants")


# --- opportunities --------------------------------------------------------

def filter_opportunities(opps, stage=None, status=None, search=None) -> DataFrame:
    return where_all(opps, equals_ignoring_case("stage", stage), equals_ignoring_case("status", status),
                     search_any(OPPORTUNITY_SEARCH, search))


def _with_owner_and_creator(df, employees):
    df = with_employee_name(df, employees, "assigned_to", "assigned_to_name")
    return with_employee_name(df, employees, "created_by", "created_by_name")


def list_opportunities(opps, employees, stage=None, status=None, search=None, page: int = 1,
                       limit: int | None = 10) -> DataFrame:
    rows = cut_page(filter_opportunities(opps, stage, status, search), page, limit)
    return sort_newest(_with_owner_and_creator(rows, employees).select(
        *columns("opportunities"), "assigned_to_name", "created_by_name"))


def _day_text(df, cols):
    for c in cols:
        df = df.withColumn(c, F.date_format(c, "yyyy-MM-dd"))
    return df


def opportunity_detail(opps, employees, ids) -> DataFrame:
    rows = _with_owner_and_creator(keep_ids(opps, ids), employees)
    rows = _day_text(rows, ["expected_close_date", "created_at", "updated_at"])
    return rows.select(*columns("opportunities"), "assigned_to_name", "created_by_name")


# --- quotations -----------------------------------------------------------

QUOTE_LINE_FIELDS = ["id", "product_name", "description", "quantity", "unit_price", "total_price",
                     "discount", "tax"]


def quotation_item_counts(quotations, quotation_items) -> DataFrame:
    return with_child_count(quotations.select("id"), quotation_items, "id", "quotation_id",
                            "item_count", distinct="id")


def list_quotations(quotations, quotation_items, employees, status=None, search=None, page: int = 1,
                    limit: int | None = 10) -> DataFrame:
    rows = cut_page(where_all(quotations, equals_ignoring_case("status", status),
                              search_any(QUOTATION_SEARCH, search)), page, limit)
    rows = with_employee_name(rows, employees, "created_by", "created_by_name")
    out = nest_children(rows, lines_shown(quotation_items, "quotation_id", rows, limit), "id", "quotation_id",
                        QUOTE_LINE_FIELDS, "products")
    ids = F.array_compact(F.array_distinct(F.transform("products", lambda x: x["id"])))
    out = out.withColumn("item_count", F.size(ids).cast("long"))
    return sort_newest(out.select(*columns("quotations"), "created_by_name", "item_count", "products"))


def quotation_detail(quotations, quotation_items, employees, ids) -> DataFrame:
    rows = with_employee_name(keep_ids(quotations, ids), employees, "created_by", "created_by_name")
    lines = quotation_items.join(rows.select(F.col("id").alias("__q")),
                                 F.col("quotation_id") == F.col("__q"), "left_semi")
    out = nest_children(rows, lines, "id", "quotation_id", QUOTE_LINE_FIELDS, "products")
    out = _day_text(out, ["quotation_date", "valid_until", "created_at"])
    return out.select(*columns("quotations"), "created_by_name", "products")


# --- orders ---------------------------------------------------------------

def filter_orders(orders, status=None, search=None, range_=None, as_of=None, start=None, end=None):
    period = rolling_bounds(range_, as_of, start, end, otherwise="all")
    return where_all(keep_period(orders, period), equals_ignoring_case("status", status),
                     search_any(ORDER_SEARCH, search))


def list_orders(orders, order_items, employees, status=None, search=None, range_=None, as_of=None,
                start=None, end=None, page: int = 1, limit: int | None = 10) -> DataFrame:
    rows = cut_page(filter_orders(orders, status, search, range_, as_of, start, end), page, limit)
    rows = with_employee_name(rows, employees, "sales_rep_id", "sales_rep_name")
    rows = with_child_count(rows, lines_shown(order_items, "order_id", rows, limit), "id", "order_id", "item_count")
    return sort_newest(rows.select(*columns("sales_orders"), "sales_rep_name", "item_count"))


def order_detail(orders, order_items, employees, ids=None) -> DataFrame:
    """Orders with all their lines; every order when no ids are given."""
    rows = orders if ids is None else keep_ids(orders, ids)
    lines = order_items if ids is None else order_items.join(
        rows.select(F.col("id").alias("__o")), F.col("order_id") == F.col("__o"), "left_semi")
    rows = with_employee_name(rows, employees, "sales_rep_id", "sales_rep_name")
    out = nest_children(rows, lines, "id", "order_id", columns("order_items"), "items")
    return out.select(*columns("sales_orders"), "sales_rep_name", "items")


# --- production jobs ------------------------------------------------------

def jobs_with_customer(jobs, orders, employees) -> DataFrame:
    """Every job with its order's customer name and its assignee's name."""
    customers = orders.select(F.col("id").alias("__oid"), "customer_name")
    out = jobs.join(customers, F.col("order_id") == F.col("__oid"), "left").drop("__oid")
    out = with_employee_name(out, employees, "assigned_to", "assigned_to_name")
    return out.select(*columns("production_jobs"), "customer_name", "assigned_to_name")


def _jobs_of(jobs, status=None, stage=None, range_=None, as_of=None, start=None, end=None) -> DataFrame:
    period = rolling_bounds(range_, as_of, start, end, otherwise="all")
    return where_all(keep_period(jobs, period), equals_ignoring_case("status", status),
                     equals_ignoring_case("stage", stage))


def filter_jobs(jobs, orders, employees, status=None, stage=None, search=None, range_=None,
                as_of=None, start=None, end=None) -> DataFrame:
    base = _jobs_of(jobs, status, stage, range_, as_of, start, end)
    # Search covers the joined customer name, so it runs after the lookup.
    return where_all(jobs_with_customer(base, orders, employees), search_any(JOB_SEARCH, search))


def list_jobs(jobs, orders, employees, status=None, stage=None, search=None, range_=None, as_of=None,
              start=None, end=None, page: int = 1, limit: int | None = 10) -> DataFrame:
    return sort_newest(cut_page(filter_jobs(jobs, orders, employees, status, stage, search, range_,
                                            as_of, start, end), page, limit))


def job_detail(jobs, orders, employees, ids) -> DataFrame:
    return jobs_with_customer(keep_ids(jobs, ids), orders, employees)


# --- employees ------------------------------------------------------------

def list_employees(employees, search=None, is_active=None) -> DataFrame:
    flag = None if is_active is None or is_active == "" else F.col("is_active") == F.lit(bool(int(is_active)))
    rows = where_all(employees, search_any(EMPLOYEE_SEARCH, search), flag)
    return rows.orderBy(F.desc("created_at"), F.desc("id")).select(*EMPLOYEE_COLUMNS)


def employee_detail(employees, ids) -> DataFrame:
    return keep_ids(employees, ids).select(*EMPLOYEE_COLUMNS)


# --- paging summary and change targets ------------------------------------

def page_summary(filtered: DataFrame, page: int = 1, limit: int = 10) -> DataFrame:
    """Total rows of a list under its predicate, and pages of ``limit``."""
    check_paging(page, limit)
    return filtered.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(int(page)).cast("long").alias("page"), F.lit(int(limit)).cast("long").alias("limit"),
        "total", F.ceil(F.col("total") / F.lit(int(limit))).cast("long").alias("pages"))


def list_predicate_rows(t, view: str, **filters) -> DataFrame:
    """The rows a list view would show with no paging (its own predicate)."""
    if view == "list_leads":
        return filter_leads(t.leads, filters.get("status"), filters.get("priority"), filters.get("search"))
    if view == "list_opportunities":
        return filter_opportunities(t.opportunities, filters.get("stage"), filters.get("status"),
                                    filters.get("search"))
    if view == "list_quotations":
        return where_all(t.quotations, equals_ignoring_case("status", filters.get("status")),
                         search_any(QUOTATION_SEARCH, filters.get("search")))
    if view == "list_orders":
        return filter_orders(t.sales_orders, filters.get("status"), filters.get("search"),
                             filters.get("range_"), filters.get("as_of"), filters.get("start"),
                             filters.get("end"))
    if view == "list_jobs" and not filters.get("search"):  # nothing to look up
        return _jobs_of(t.production_jobs, **{k: v for k, v in filters.items() if k != "search"})
    if view == "list_jobs":
        return filter_jobs(t.production_jobs, t.sales_orders, t.employees, filters.get("status"),
                           filters.get("stage"), filters.get("search"), filters.get("range_"),
                           filters.get("as_of"), filters.get("start"), filters.get("end"))
    raise ValueError(f"unknown list view {view!r}")


def change_target_existence(requests: DataFrame, tables) -> DataFrame:
    """Per (entity, target_id) named by requests: does the row exist, and how
    many distinct requests name it.  Each table's ids are kept where a target
    names them, so the few targets travel and not the ids; unknown entities are
    never found."""
    # Checkpointed once: every entity's probe reads it, and a per-entity
    # filter would otherwise be pushed below the aggregation in each branch.
    targets = (requests.where(F.col("target_id").isNotNull())
               .groupBy("entity", "target_id").agg(F.count_distinct("seq").alias("requests"))).checkpoint()
    found = None
    for entity, table in ENTITY_TABLES.items():
        named = targets.where(F.col("entity") == entity).select("target_id")
        hit = (tables[table].select("id").join(named, F.col("id") == F.col("target_id"), "left_semi").distinct()
               .select(F.lit(entity).alias("entity"), F.col("id").alias("target_id")))
        found = hit if found is None else found.unionByName(hit)
    flags = found.withColumn("__found", F.lit(True))
    return (targets.join(flags, ["entity", "target_id"], "left")
            .select("entity", "target_id", F.coalesce("__found", F.lit(False)).alias("found"),
                    "requests"))


# --- jobs over stored tables ----------------------------------------------

def requested_ids(t, entity: str) -> DataFrame:
    """Ids that change requests of one entity name: the working set of the
    detail views when run as batch jobs."""
    return (t.change_requests.where((F.col("entity") == entity) & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("id")).distinct())


def run_list_leads(spark, root, status=None, priority=None, search=None, page=1, limit=None):
    t = load_tables(spark, root)
    return list_leads(t.leads, t.lead_products, t.products, t.employees, status, priority, search,
                      page, limit)


def run_lead_detail(spark, root, ids=None):
    t = load_tables(spark, root)
    return lead_detail(t.leads, t.lead_products, t.employees,
                       requested_ids(t, "lead") if ids is None else ids)


def run_product_catalog(spark, root, search=None):
    t = load_tables(spark, root)
    return product_catalog(t.products, t.lead_products, t.leads, search)


def run_product_variants_flat(spark, root):
    """Catalogue variants as flat rows: active product and each lead line
    naming it with a variant, with the line's lead code, company and status."""
    t = load_tables(spark, root)
    active = t.products.where(F.col("is_active")).select(F.col("id").alias("product_id"),
                                                          F.col("name").alias("product_name"))
    lines = product_variants(t.lead_products, t.leads).select(
        F.col("product_id").alias("__p"), *variant_fields())
    return active.join(lines, F.col("product_id") == F.col("__p")).drop("__p")


def run_list_opportunities(spark, root, stage=None, status=None, search=None, page=1, limit=None):
    t = load_tables(spark, root)
    return list_opportunities(t.opportunities, t.employees, stage, status, search, page, limit)


def run_opportunity_detail(spark, root, ids=None):
    t = load_tables(spark, root)
    return opportunity_detail(t.opportunities, t.employees,
                              requested_ids(t, "opportunity") if ids is None else ids)


def run_list_quotations(spark, root, status=None, search=None, page=1, limit=None):
    t = load_tables(spark, root)
    return list_quotations(t.quotations, t.quotation_items, t.employees, status, search, page, limit)


def run_quotation_detail(spark, root, ids=None):
    t = load_tables(spark, root)
    return quotation_detail(t.quotations, t.quotation_items, t.employees,
                            requested_ids(t, "quotation") if ids is None else ids)


def run_quotation_item_counts(spark, root):
    t = load_tables(spark, root)
    return quotation_item_counts(t.quotations, t.quotation_items)


def _list_period(t, range_, as_of, table="sales_orders"):
    if as_of is None and range_ in ("Weekly", "Monthly", "Quarterly", "Yearly"):
        as_of = data_clock(t[table])
    return as_of


def run_list_orders(spark, root, status=None, search=None, range_="Yearly", as_of=None, start=None,
                    end=None, page=1, limit=None):
    t = load_tables(spark, root)
    as_of = _list_period(t, range_, as_of)
    return list_orders(t.sales_orders, t.order_items, t.employees, status, search, range_, as_of,
                       start, end, page, limit)


def run_order_detail(spark, root, ids=None):
    t = load_tables(spark, root)
    return order_detail(t.sales_orders, t.order_items, t.employees,
                        requested_ids(t, "order") if ids is None else ids)


def run_jobs_with_customer(spark, root):
    t = load_tables(spark, root)
    return jobs_with_customer(t.production_jobs, t.sales_orders, t.employees)


def run_list_jobs(spark, root, status=None, stage=None, search=None, range_="Yearly", as_of=None,
                  start=None, end=None, page=1, limit=None):
    t = load_tables(spark, root)
    as_of = _list_period(t, range_, as_of, "production_jobs")
    return list_jobs(t.production_jobs, t.sales_orders, t.employees, status, stage, search, range_,
                     as_of, start, end, page, limit)


def run_job_detail(spark, root, ids=None):
    t = load_tables(spark, root)
    return job_detail(t.production_jobs, t.sales_orders, t.employees,
                      requested_ids(t, "job") if ids is None else ids)


def run_list_employees(spark, root, search=None, is_active=None):
    return list_employees(load_tables(spark, root).employees, search, is_active)


def run_employee_detail(spark, root, ids=None):
    t = load_tables(spark, root)
    return employee_detail(t.employees, requested_ids(t, "employee") if ids is None else ids)


def run_page_summary(spark, root, view="list_jobs", page=1, limit=10, **filters):
    t = load_tables(spark, root)
    if "range_" in filters:
        filters["as_of"] = _list_period(t, filters["range_"], filters.get("as_of"),
                                        "production_jobs" if view == "list_jobs" else "sales_orders")
    return page_summary(list_predicate_rows(t, view, **filters), page, limit)


def run_change_target_existence(spark, root):
    t = load_tables(spark, root)
    return change_target_existence(t.change_requests, t)


# --- the same results in DuckDB SQL, for cross-checks ----------------------

LIST_LEADS_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id),
lines AS (
  SELECT lp.lead_id, list(struct_pack(id := lp.id, product_id := lp.product_id,
           product_name := coalesce(nullif(lp.product_name, ''), p.name), variant := lp.variant,
           quantity := lp.quantity, unit_price := lp.unit_price, total_price := lp.total_price,
           category := p.category, original_price := p.price) ORDER BY lp.id) AS products
  FROM lead_products lp LEFT JOIN products p ON lp.product_id = p.id GROUP BY lp.lead_id)
SELECT * FROM (
  SELECT l.*, e.name AS assigned_to_name, coalesce(lines.products, []) AS products
  FROM leads l LEFT JOIN e ON l.assigned_to = e.id LEFT JOIN lines ON lines.lead_id = l.id)
WHERE {status} AND {priority} AND {search}
"""

LEAD_DETAIL_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id),
lines AS (SELECT lead_id, list(lp ORDER BY lp.id) AS products FROM lead_products lp GROUP BY lead_id)
SELECT l.*, e.name AS assigned_to_name, coalesce(lines.products, []) AS products
FROM leads l LEFT JOIN e ON l.assigned_to = e.id LEFT JOIN lines ON lines.lead_id = l.id
WHERE l.id IN (SELECT target_id FROM change_requests WHERE entity = 'lead')
"""

PRODUCT_CATALOG_SQL = """
WITH v AS (
  SELECT lp.product_id, list(struct_pack(variant_id := lp.id, variant_name := lp.variant,
           quantity := lp.quantity, unit_price := lp.unit_price, total_price := lp.total_price,
           lead_code := l.lead_id, company_name := l.company_name, lead_status := l.status)
           ORDER BY lp.variant, lp.id) AS variants
  FROM lead_products lp LEFT JOIN leads l ON lp.lead_id = l.id
  WHERE lp.variant IS NOT NULL AND lp.product_id IS NOT NULL GROUP BY lp.product_id)
SELECT p.id AS product_id, p.name AS product_name, p.category, p.price AS base_price, p.is_active,
       p.created_at, coalesce(v.variants, []) AS variants
FROM products p LEFT JOIN v ON v.product_id = p.id
WHERE p.is_active AND {search}
"""

LIST_OPPORTUNITIES_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id)
SELECT o.*, a.name AS assigned_to_name, c.name AS created_by_name
FROM opportunities o LEFT JOIN e a ON o.assigned_to = a.id LEFT JOIN e c ON o.created_by = c.id
WHERE {stage} AND {status} AND {search}
"""

OPPORTUNITY_DETAIL_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id)
SELECT o.id, o.opp_id, o.lead_id, o.company_name, o.contact_person, o.phone, o.email, o.value,
       o.stage, o.priority, o.source, strftime(o.expected_close_date, '%Y-%m-%d') AS expected_close_date,
       o.assigned_to, o.notes, o.status, strftime(o.created_at, '%Y-%m-%d') AS created_at,
       strftime(o.updated_at, '%Y-%m-%d') AS updated_at, o.created_by,
       a.name AS assigned_to_name, c.name AS created_by_name
FROM opportunities o LEFT JOIN e a ON o.assigned_to = a.id LEFT JOIN e c ON o.created_by = c.id
WHERE o.id IN (SELECT target_id FROM change_requests WHERE entity = 'opportunity')
"""

QUOTATION_ITEM_COUNTS_SQL = """
SELECT q.id, count(DISTINCT qi.id) AS item_count
FROM quotations q LEFT JOIN quotation_items qi ON qi.quotation_id = q.id GROUP BY q.id
"""

LIST_QUOTATIONS_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id),
lines AS (
  SELECT quotation_id, count(DISTINCT id) AS n,
         list(struct_pack(id := id, product_name := product_name, description := description,
              quantity := quantity, unit_price := unit_price, total_price := total_price,
              discount := discount, tax := tax) ORDER BY id) AS products
  FROM quotation_items GROUP BY quotation_id)
SELECT q.*, e.name AS created_by_name, coalesce(lines.n, 0) AS item_count,
       coalesce(lines.products, []) AS products
FROM quotations q LEFT JOIN e ON q.created_by = e.id LEFT JOIN lines ON lines.quotation_id = q.id
WHERE {status} AND {search}
"""

QUOTATION_DETAIL_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id),
lines AS (
  SELECT quotation_id,
         list(struct_pack(id := id, product_name := product_name, description := description,
              quantity := quantity, unit_price := unit_price, total_price := total_price,
              discount := discount, tax := tax) ORDER BY id) AS products
  FROM quotation_items GROUP BY quotation_id)
SELECT q.id, q.quote_id, q.opportunity_id, q.lead_id, q.company_name, q.contact_person, q.email,
       q.phone, strftime(q.quotation_date, '%Y-%m-%d') AS quotation_date,
       strftime(q.valid_until, '%Y-%m-%d') AS valid_until, q.subtotal, q.discount, q.tax, q.total,
       q.status, q.notes, q.created_by, strftime(q.created_at, '%Y-%m-%d') AS created_at,
       q.updated_at, q.billing_address, q.shipping_address, q.gst_number, q.payment_terms,
       q.delivery_terms, q.currency, q.terms_conditions, e.name AS created_by_name,
       coalesce(lines.products, []) AS products
FROM quotations q LEFT JOIN e ON q.created_by = e.id LEFT JOIN lines ON lines.quotation_id = q.id
WHERE q.id IN (SELECT target_id FROM change_requests WHERE entity = 'quotation')
"""

LIST_ORDERS_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id),
c AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id)
SELECT * FROM (
  SELECT o.*, e.name AS sales_rep_name, coalesce(c.n, 0) AS item_count
  FROM sales_orders o LEFT JOIN e ON o.sales_rep_id = e.id LEFT JOIN c ON c.order_id = o.id)
WHERE {status} AND {search} AND {period}
"""

ORDER_DETAIL_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id),
lines AS (SELECT order_id, list(oi ORDER BY oi.id) AS items FROM order_items oi GROUP BY order_id)
SELECT o.*, e.name AS sales_rep_name, coalesce(lines.items, []) AS items
FROM sales_orders o LEFT JOIN e ON o.sales_rep_id = e.id LEFT JOIN lines ON lines.order_id = o.id
WHERE o.id IN (SELECT target_id FROM change_requests WHERE entity = 'order')
"""

JOBS_WITH_CUSTOMER_SQL = """
WITH e AS (SELECT id, min(name) AS name FROM employees GROUP BY id)
SELECT j.*, o.customer_name, e.name AS assigned_to_name
FROM production_jobs j LEFT JOIN sales_orders o ON j.order_id = o.id
LEFT JOIN e ON j.assigned_to = e.id
"""

LIST_JOBS_SQL = """
SELECT * FROM ({jobs}) j WHERE {status} AND {stage} AND {search} AND {period}
"""

JOB_DETAIL_SQL = """
SELECT * FROM ({jobs}) j WHERE j.id IN (SELECT target_id FROM change_requests WHERE entity = 'job')
"""

LIST_EMPLOYEES_SQL = """
SELECT id, user_id, name, email, designation, role, phone, is_active, created_at
FROM employees WHERE {search} AND {active}
"""

EMPLOYEE_DETAIL_SQL = """
SELECT id, user_id, name, email, designation, role, phone, is_active, created_at
FROM employees WHERE id IN (SELECT target_id FROM change_requests WHERE entity = 'employee')
"""

CHANGE_TARGET_EXISTENCE_SQL = """
WITH t AS (SELECT entity, target_id, count(DISTINCT seq) AS requests FROM change_requests
           WHERE target_id IS NOT NULL GROUP BY entity, target_id)
SELECT t.entity, t.target_id,
  CASE t.entity
    WHEN 'lead' THEN t.target_id IN (SELECT id FROM leads)
    WHEN 'opportunity' THEN t.target_id IN (SELECT id FROM opportunities)
    WHEN 'quotation' THEN t.target_id IN (SELECT id FROM quotations)
    WHEN 'order' THEN t.target_id IN (SELECT id FROM sales_orders)
    WHEN 'job' THEN t.target_id IN (SELECT id FROM production_jobs)
    WHEN 'employee' THEN t.target_id IN (SELECT id FROM employees)
    ELSE FALSE END AS found,
  t.requests
FROM t
"""

PAGE_SUMMARY_SQL = """
SELECT CAST({page} AS BIGINT) AS page, CAST({limit} AS BIGINT) AS "limit", count(*) AS total,
       CAST(ceil(count(*) / {limit}) AS BIGINT) AS pages
FROM ({rows}) r
"""


def views_sql(template: str, status=None, priority=None, stage=None, search=None, search_columns=None,
              range_=None, as_of_sql: str = "(SELECT max(created_at) FROM sales_orders)", start=None,
              end=None, is_active=None) -> str:
    """Render one of the SQL texts above under a list's filters."""
    active = "TRUE" if is_active is None else f"is_active = {'TRUE' if int(is_active) else 'FALSE'}"
    return template.format(
        status=sql_equals_ignoring_case("status", status),
        priority=sql_equals_ignoring_case("priority", priority),
        stage=sql_equals_ignoring_case("stage", stage),
        search=sql_search_any(search_columns or [], search),
        period=sql_rolling("created_at", range_, as_of_sql, start, end, otherwise="all"),
        jobs=JOBS_WITH_CUSTOMER_SQL, active=active)

PRODUCT_VARIANTS_FLAT_SQL = """
SELECT p.id AS product_id, p.name AS product_name, lp.id AS variant_id, lp.variant AS variant_name,
       lp.quantity, lp.unit_price, lp.total_price, l.lead_id AS lead_code, l.company_name,
       l.status AS lead_status
FROM products p JOIN lead_products lp ON lp.product_id = p.id LEFT JOIN leads l ON lp.lead_id = l.id
WHERE p.is_active AND lp.variant IS NOT NULL
"""


# --- follow-ups ---------------------------------------------------------------

PENDING_FOLLOWUPS_SQL = """
SELECT l.id, l.lead_id, l.company_name, l.contact_person, l.phone, l.status, l.priority, l.followup_date,
       date_diff('day', l.followup_date, CAST(c.at AS DATE)) AS days_overdue, l.assigned_to, e.name AS assigned_to_name,
       count(*) OVER (PARTITION BY l.assigned_to) AS owner_pending
FROM leads l CROSS JOIN (SELECT max(created_at) AS at FROM leads) c LEFT JOIN employees e ON e.id = l.assigned_to
WHERE l.followup_date <= CAST(c.at AS DATE) AND coalesce(l.status, '') NOT IN ('Won', 'Lost')
"""


def pending_followups(leads: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Open leads whose follow-up date has come, as a call list: how many days
    ago it was, the owner's name and how many such leads the owner has."""
    day = F.lit(as_of).cast("date")
    due = leads.where((F.col("followup_date") <= day) & F.coalesce(~F.col("status").isin("Won", "Lost"), F.lit(True)))
    # Counted per owner before the join, so a busy owner's leads never share one task.
    load = due.groupBy(F.col("assigned_to").alias("__owner")).agg(F.count(F.lit(1)).alias("owner_pending"))
    named = with_employee_name(due, employees, "assigned_to", "assigned_to_name")
    return named.join(load, F.col("assigned_to").eqNullSafe(F.col("__owner"))).select(
        "id", "lead_id", "company_name", "contact_person", "phone", "status", "priority", "followup_date",
        F.datediff(day, "followup_date").alias("days_overdue"), "assigned_to", "assigned_to_name", "owner_pending")


def run_pending_followups(spark, root, as_of=None):
    t = load_tables(spark, root)
    return pending_followups(t.leads, t.employees, as_of or data_clock(t.leads))
