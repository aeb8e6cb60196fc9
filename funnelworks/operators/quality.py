"""Table-wide data-quality checks and audits.

Each check returns the offending rows with a reason and works on stored
tables as well as on change batches.  Rules come from the declared table
specs (``sources.schemas.SPECS``), evaluated in one pass per table: every
rule of a row is one element of an array that is exploded and filtered, so a
table is scanned once however many rules it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import SUM_MONEY
from ..functions.text import digits_only, squeeze_blanks
from ..session import new_output_folder
from ..sources.schemas import SPECS
from ..sources.tables import load_tables
from ..sources.writes import read_parquet_all, write_parquet_all

MONEY_LIMIT = 10_000_000_000


def _missing_text(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _has_children(parents: DataFrame, children: DataFrame, child_key: str) -> DataFrame:
    keys = children.select(F.col(child_key).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    return (parents.join(keys.withColumn("__has", F.lit(True)), F.col("id") == F.col("__p"), "left")
            .withColumn("__has", F.coalesce("__has", F.lit(False))))


# Required fields per entity, in the order they are checked.
REQUIRED = {
    "leads": ["company_name", "phone"],
    "opportunities": ["company_name"],
    "quotations": ["company_name", "items"],
    "sales_orders": ["customer_name", "items"],
    "employees": ["name", "email", "is_active"],
}
ITEM_TABLES = {"quotations": ("quotation_items", "quotation_id"),
               "sales_orders": ("order_items", "order_id")}


def check_required(tables) -> DataFrame:
    """Rows missing a required field; the first missing field is reported."""
    out = None
    for table, fields in REQUIRED.items():
        df = tables[table]
        if "items" in fields:
            child, key = ITEM_TABLES[table]
            df = _has_children(df, tables[child], key)
        reason = None
        for f in fields:
            if f == "items":
                test = ~F.col("__has")
            elif f == "is_active":
                test = F.col(f).isNull()
            else:
                test = _missing_text(f)
            reason = F.when(test, F.lit(f)) if reason is None else reason.when(test, F.lit(f))
        rows = (df.select(F.lit(table).alias("table_name"), "id", reason.alias("field"))
                .where(F.col("field").isNotNull()))
        out = rows if out is None else out.unionByName(rows)
    return out


def _domain_rules(table: str) -> list[tuple[str, str, F.Column]]:
    spec = SPECS[table]
    rules = []
    for c, values in spec.enums.items():
        rules.append((c, "enum", F.col(c).isNotNull() & ~F.col(c).isin(values)))
    for c, n in spec.lengths.items():
        rules.append((c, "length", F.coalesce(F.length(c) > n, F.lit(False))))
    for c in spec.money:
        rules.append((c, "range", F.coalesce(F.abs(F.col(c)) >= F.lit(MONEY_LIMIT), F.lit(False))))
    for c in spec.quantities:
        rules.append((c, "range", F.coalesce(F.col(c) < 0, F.lit(False))))
    return rules


def check_domains(tables) -> DataFrame:
    """Values outside their enum, declared length or numeric range."""
    out = None
    for table in SPECS:
        rules = _domain_rules(table)
        if not rules:
            continue
        verdicts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                      bad.alias("bad")) for c, r, bad in rules])
        any_bad = F.lit(False)
        for _, _, bad in rules:
            any_bad = any_bad | bad
        # Clean rows (nearly all) are dropped before any verdict is exploded.
        rows = (tables[table].where(any_bad).select("id", F.explode(verdicts).alias("v"))
                .where(F.col("v.bad"))
                .select(F.lit(table).alias("table_name"), "id", "v.column_name", "v.rule"))
        out = rows if out is None else out.unionByName(rows)
    return out


# Columns that must be unique: (table, column, compare ignoring case).
UNIQUE = [("leads", "lead_id", False), ("opportunities", "opp_id", False),
          ("quotations", "quote_id", False), ("sales_orders", "order_id", False),
          ("production_jobs", "job_id", False), ("employees", "user_id", False),
          ("employees", "email", True)]


def check_unique(tables) -> DataFrame:
    """Rows repeating a unique value; the lowest id of each value is kept.

    Values seen twice or more are found by a partially aggregated group-by,
    then joined back, so one very common value never lands in a single
    window partition.
    """
    out = None
    for table, column, fold in UNIQUE:
        key = F.lower(column) if fold else F.col(column)
        rows = tables[table].select("id", F.col(column).alias("value"), key.alias("__k")).where(
            F.col("__k").isNotNull())
        repeated = (rows.groupBy("__k").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("__n"))
                    .where(F.col("__n") > 1).select(F.col("__k").alias("__rk"), "kept_id"))
        hits = (rows.join(repeated, F.col("__k") == F.col("__rk"))
                .where(F.col("id") != F.col("kept_id"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "value", "id", "kept_id"))
        out = hits if out is None else out.unionByName(hits)
    return out


def check_references(tables, parents=None) -> DataFrame:
    """Non-null foreign keys whose parent id does not exist: one join per
    parent table, over the keys of every table that refers to it.  Parents are
    looked up in ``parents`` if given, else in the same tables.

    An outer join, since an anti join would be pushed below the union and done
    once per referring table.
    """
    parents = parents or tables
    referring: dict[str, dict[str, list[str]]] = {}
    for table, spec in SPECS.items():
        for column, parent in spec.references:
            referring.setdefault(parent, {}).setdefault(table, []).append(column)

    def keys(table: str, columns: list[str]) -> DataFrame:
        named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])
        return (tables[table].select(F.lit(table).alias("table_name"), "id", F.explode(named).alias("k"))
                .select("table_name", "id", "k.*").where(F.col("missing").isNotNull()))

    return reduce(DataFrame.unionByName, (
        reduce(DataFrame.unionByName, (keys(t, c) for t, c in children.items())).join(
            parents[parent].select(F.col("id").alias("__pid")), F.col("missing") == F.col("__pid"), "left")
        .where(F.col("__pid").isNull()).drop("__pid")
        for parent, children in referring.items()))


CHECKS = {"required": check_required, "domains": check_domains, "unique": check_unique,
          "references": check_references}


def applicable_checks() -> list[tuple[str, str]]:
    pairs = [(t, "required") for t in REQUIRED]
    pairs += [(t, "domains") for t in SPECS if _has_domain_rules(t)]
    pairs += sorted({(t, "unique") for t, _, _ in UNIQUE})
    pairs += [(t, "references") for t, s in SPECS.items() if s.references]
    return pairs


def _has_domain_rules(table: str) -> bool:
    s = SPECS[table]
    return bool(s.enums or s.lengths or s.money or s.quantities)


def quality_scorecard(tables, failures: dict[str, DataFrame]) -> DataFrame:
    """One row per applicable (table, check): rows checked, failures, and
    distinct failing ids (zeros when clean)."""
    spark = next(iter(failures.values())).sparkSession
    counted = None
    for check, df in failures.items():
        c = (df.groupBy("table_name").agg(F.count(F.lit(1)).alias("failures"),
                                          F.count_distinct("id").alias("failing_rows"))
             .withColumn("check", F.lit(check)))
        counted = c if counted is None else counted.unionByName(c)
    sizes = None
    for table in sorted({t for t, _ in applicable_checks()}):
        s = tables[table].agg(F.count(F.lit(1)).alias("rows_checked")).withColumn("table_name", F.lit(table))
        sizes = s if sizes is None else sizes.unionByName(s)
    pairs = spark.createDataFrame(applicable_checks(), "table_name string, check string")
    return (pairs.join(sizes, "table_name", "left").join(counted, ["table_name", "check"], "left")
            .select("table_name", "check", "rows_checked",
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                    F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows")))


def data_quality_summary(tables, out_folder: str | None = None) -> DataFrame:
    """Run every check; with ``out_folder`` each check's failing rows and the
    scorecard are written there, and the scorecard is read back from its
    files so the checks run once."""
    failures = {name: fn(tables) for name, fn in CHECKS.items()}
    if out_folder is None:
        return quality_scorecard(tables, failures)
    spark = tables["leads"].sparkSession
    write_parquet_all(failures, out_folder)
    written = read_parquet_all(spark, failures, out_folder)
    quality_scorecard(tables, written).write.mode("errorifexists").parquet(f"{out_folder}/scorecard")
    return spark.read.parquet(f"{out_folder}/scorecard")


def order_total_audit(sales_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stored total is null or differs from their lines' sum."""
    sums = order_items.groupBy(F.col("order_id").alias("__o")).agg(F.sum("total_price").alias("__s"))
    rows = (sales_orders.join(sums, F.col("id") == F.col("__o"), "left")
            .withColumn("lines_total", F.coalesce("__s", F.lit(0)).cast(SUM_MONEY)))
    return (rows.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))
            .select("id", "order_id", "quotation_id", "total_amount", "lines_total",
                    (F.col("total_amount") - F.col("lines_total")).cast("decimal(23,2)").alias("difference")))


def quotation_total_audit(quotations: DataFrame, quotation_items: DataFrame) -> DataFrame:
    """Quotations whose subtotal or total disagree with lines and amounts."""
    sums = quotation_items.groupBy(F.col("quotation_id").alias("__q")).agg(F.sum("total_price").alias("__s"))
    zero = F.lit(0)
    rows = (quotations.join(sums, F.col("id") == F.col("__q"), "left")
            .withColumn("lines_subtotal", F.coalesce("__s", zero).cast(SUM_MONEY))
            .withColumn("expected_total", (F.coalesce("subtotal", zero) - F.coalesce("discount", zero)
                                           + F.coalesce("tax", zero)).cast("decimal(14,2)"))
            .withColumn("stale_total", F.coalesce(F.col("total") != F.col("expected_total"), F.lit(True))))
    bad_sub = F.coalesce(F.col("subtotal") != F.col("lines_subtotal"), F.lit(True))
    return (rows.where(bad_sub | F.col("stale_total"))
            .select("id", "quote_id", "subtotal", "lines_subtotal", "total", "expected_total", "stale_total"))


def job_date_anomalies(production_jobs: DataFrame) -> DataFrame:
    """Jobs with contradictory dates or statuses, or whose order is gone."""
    completed = F.coalesce(F.col("status") == "Completed", F.lit(False))
    rules = [
        ("completed_before_start", F.coalesce(F.col("completed_at") < F.col("started_at"), F.lit(False))),
        ("completed_without_date", completed & F.col("completed_at").isNull()),
        ("date_without_completion", F.col("completed_at").isNotNull() & ~completed),
        ("no_order", F.col("order_id").isNull()),
    ]
    verdicts = F.array(*[F.struct(F.lit(r).alias("rule"), bad.alias("bad")) for r, bad in rules])
    any_bad = F.lit(False)
    for _, bad in rules:
        any_bad = any_bad | bad
    return (production_jobs.where(any_bad).select("id", "job_id", F.explode(verdicts).alias("v"))
            .where(F.col("v.bad")).select("id", "job_id", "v.rule"))


def lead_identity_keys(leads: DataFrame) -> DataFrame:
    """Normalised company and phone of every lead with a usable phone."""
    return (leads.select("id", squeeze_blanks("company_name").alias("company_key"),
                         digits_only("phone").alias("phone_key"))
            .where(F.col("phone_key") != ""))


def duplicate_lead_members(leads: DataFrame) -> DataFrame:
    """Flat form: every lead in a repeated (company, phone) pair with the
    pair's first id.  Suited to any group size."""
    keys = lead_identity_keys(leads)
    groups = (keys.groupBy("company_key", "phone_key")
              .agg(F.count(F.lit(1)).alias("leads"), F.min("id").alias("first_id"))
              .where(F.col("leads") >= 2))
    return keys.join(groups, ["company_key", "phone_key"])


def duplicate_lead_groups(leads: DataFrame) -> DataFrame:
    """Leads sharing a normalised company name and phone digits.  Repeated
    pairs are found first, so ids are gathered for those alone."""
    return (duplicate_lead_members(leads).groupBy("company_key", "phone_key")
            .agg(F.first("leads").alias("leads"), F.sort_array(F.collect_list("id")).alias("lead_ids"),
                 F.first("first_id").alias("first_id")))


# --- jobs over stored tables ----------------------------------------------

def run_check_required(spark, root):
    return check_required(load_tables(spark, root))


def run_check_domains(spark, root):
    return check_domains(load_tables(spark, root))


def run_check_unique(spark, root):
    return check_unique(load_tables(spark, root))


def run_check_references(spark, root):
    return check_references(load_tables(spark, root))


def run_data_quality_summary(spark, root):
    return data_quality_summary(load_tables(spark, root), new_output_folder(spark, "data-quality"))


def run_order_total_audit(spark, root):
    t = load_tables(spark, root)
    return order_total_audit(t.sales_orders, t.order_items)


def run_quotation_total_audit(spark, root):
    t = load_tables(spark, root)
    return quotation_total_audit(t.quotations, t.quotation_items)


def run_job_date_anomalies(spark, root):
    return job_date_anomalies(load_tables(spark, root).production_jobs)


def run_duplicate_lead_members(spark, root):
    return duplicate_lead_members(load_tables(spark, root).leads).select(
        "id", "company_key", "phone_key", "leads", "first_id")


def run_duplicate_lead_groups(spark, root):
    return duplicate_lead_groups(load_tables(spark, root).leads)


# --- the same results in DuckDB SQL, for cross-checks ----------------------

CHECK_REQUIRED_SQL = """
SELECT 'leads' AS table_name, id, CASE WHEN coalesce(company_name, '') = '' THEN 'company_name'
  ELSE 'phone' END AS field
FROM leads WHERE coalesce(company_name, '') = '' OR coalesce(phone, '') = ''
UNION ALL
SELECT 'opportunities', id, 'company_name' FROM opportunities WHERE coalesce(company_name, '') = ''
UNION ALL
SELECT 'quotations', id, CASE WHEN coalesce(company_name, '') = '' THEN 'company_name' ELSE 'items' END
FROM quotations q WHERE coalesce(company_name, '') = ''
  OR NOT EXISTS (SELECT 1 FROM quotation_items i WHERE i.quotation_id = q.id)
UNION ALL
SELECT 'sales_orders', id, CASE WHEN coalesce(customer_name, '') = '' THEN 'customer_name' ELSE 'items' END
FROM sales_orders o WHERE coalesce(customer_name, '') = ''
  OR NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
UNION ALL
SELECT 'employees', id, CASE WHEN coalesce(name, '') = '' THEN 'name'
  WHEN coalesce(email, '') = '' THEN 'email' ELSE 'is_active' END
FROM employees WHERE coalesce(name, '') = '' OR coalesce(email, '') = '' OR is_active IS NULL
"""


def _domains_sql() -> str:
    parts = []
    for table, spec in SPECS.items():
        for c, values in spec.enums.items():
            vals = ", ".join("'" + v + "'" for v in values)
            parts.append(f"SELECT '{table}' AS table_name, id, '{c}' AS column_name, 'enum' AS rule "
                         f"FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
        for c, n in spec.lengths.items():
            parts.append(f"SELECT '{table}', id, '{c}', 'length' FROM {table} WHERE length({c}) > {n}")
        for c in spec.money:
            parts.append(f"SELECT '{table}', id, '{c}', 'range' FROM {table} WHERE abs({c}) >= {MONEY_LIMIT}")
        for c in spec.quantities:
            parts.append(f"SELECT '{table}', id, '{c}', 'range' FROM {table} WHERE {c} < 0")
    return "\nUNION ALL\n".join(parts)


CHECK_DOMAINS_SQL = _domains_sql()


def _unique_sql() -> str:
    parts = []
    for table, column, fold in UNIQUE:
        key = f"lower({column})" if fold else column
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, id, "
            f"min(id) OVER (PARTITION BY {key}) AS kept_id FROM {table} WHERE {column} IS NOT NULL")
    return ("SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE id <> kept_id")


CHECK_UNIQUE_SQL = _unique_sql()


def _references_sql() -> str:
    parts = []
    for table, spec in SPECS.items():
        for column, parent in spec.references:
            parts.append(f"SELECT '{table}' AS table_name, id, '{column}' AS column_name, "
                         f"{column} AS missing FROM {table} WHERE {column} IS NOT NULL "
                         f"AND {column} NOT IN (SELECT id FROM {parent})")
    return "\nUNION ALL\n".join(parts)


CHECK_REFERENCES_SQL = _references_sql()

ORDER_TOTAL_AUDIT_SQL = """
WITH s AS (SELECT order_id, sum(total_price) AS s FROM order_items GROUP BY order_id)
SELECT o.id, o.order_id, o.quotation_id, o.total_amount,
       CAST(coalesce(s.s, 0) AS DECIMAL(22,2)) AS lines_total,
       CAST(o.total_amount - coalesce(s.s, 0) AS DECIMAL(23,2)) AS difference
FROM sales_orders o LEFT JOIN s ON s.order_id = o.id
WHERE o.total_amount IS NULL OR o.total_amount <> coalesce(s.s, 0)
"""

QUOTATION_TOTAL_AUDIT_SQL = """
WITH s AS (SELECT quotation_id, sum(total_price) AS s FROM quotation_items GROUP BY quotation_id),
a AS (SELECT q.id, q.quote_id, q.subtotal, CAST(coalesce(s.s, 0) AS DECIMAL(22,2)) AS lines_subtotal, q.total,
             CAST(coalesce(q.subtotal, 0) - coalesce(q.discount, 0) + coalesce(q.tax, 0) AS DECIMAL(14,2))
               AS expected_total
      FROM quotations q LEFT JOIN s ON s.quotation_id = q.id)
SELECT id, quote_id, subtotal, lines_subtotal, total, expected_total,
       coalesce(total <> expected_total, TRUE) AS stale_total
FROM a WHERE coalesce(subtotal <> lines_subtotal, TRUE) OR coalesce(total <> expected_total, TRUE)
"""

JOB_DATE_ANOMALIES_SQL = """
SELECT id, job_id, 'completed_before_start' AS rule FROM production_jobs WHERE completed_at < started_at
UNION ALL
SELECT id, job_id, 'completed_without_date' FROM production_jobs WHERE status = 'Completed' AND completed_at IS NULL
UNION ALL
SELECT id, job_id, 'date_without_completion' FROM production_jobs
WHERE completed_at IS NOT NULL AND (status IS NULL OR status <> 'Completed')
UNION ALL
SELECT id, job_id, 'no_order' FROM production_jobs WHERE order_id IS NULL
"""

DUPLICATE_LEAD_GROUPS_SQL = r"""
WITH k AS (SELECT id, regexp_replace(trim(lower(company_name)), '\s+', ' ', 'g') AS company_key,
                  regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key FROM leads)
SELECT company_key, phone_key, count(*) AS leads, list(id ORDER BY id) AS lead_ids, min(id) AS first_id
FROM k WHERE phone_key <> '' GROUP BY company_key, phone_key HAVING count(*) >= 2
"""

DUPLICATE_LEAD_MEMBERS_SQL = r"""
WITH k AS (SELECT id, regexp_replace(trim(lower(company_name)), '\s+', ' ', 'g') AS company_key,
                  regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key FROM leads),
g AS (SELECT company_key, phone_key, count(*) AS leads, min(id) AS first_id FROM k
      WHERE phone_key <> '' GROUP BY company_key, phone_key HAVING count(*) >= 2)
SELECT k.id, k.company_key, k.phone_key, g.leads, g.first_id FROM k JOIN g USING (company_key, phone_key)
"""
