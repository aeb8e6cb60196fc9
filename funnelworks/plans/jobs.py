"""Write jobs over the stored tables: each applies one kind of request from
the feed, writes its new tables and rejects to a fresh folder under the
cluster's checkpoint folder, and returns its result read back from those
files (which also cuts the lineage of everything it computed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_folder
from ..sources.schemas import columns
from ..sources.tables import load_tables
from ..sources.writes import read_parquet_all, write_parquet_all
from . import creates, deletes, patches
from .requests import ingest_change_requests, quarantined


def write_outputs(spark: SparkSession, folder: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each frame as Parquet under ``folder`` (concurrently) and read
    them back.  ``_COMPLETE`` is written last: a folder without it is what a
    failed run left behind and must not be used."""
    write_parquet_all(frames, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_COMPLETE")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return read_parquet_all(spark, frames, folder)


def rejects_of(decisions: DataFrame) -> DataFrame:
    return decisions.where(~F.col("accepted")).select("seq", "reason")


def run_ingest_change_requests(spark, root, folder: str | None = None):
    """Typed, deduplicated and parsed feed; unparsable bodies quarantined."""
    raw = load_tables(spark, root).change_requests
    folder = folder or new_output_folder(spark, "ingest")
    out = write_outputs(spark, folder, {"requests": ingest_change_requests(raw),
                                        "quarantine": quarantined(raw)})
    return out["requests"]


def _patch_job(spark, root, entity: str, table: str):
    t = load_tables(spark, root)
    new_table, decisions = patches.patch_batch(t[table], t.change_requests, entity)
    out = write_outputs(spark, new_output_folder(spark, f"patch-{entity}"),
                        {table: new_table, "rejects": rejects_of(decisions)})
    return out[table]


def run_patch_opportunities_batch(spark, root):
    return _patch_job(spark, root, "opportunity", "opportunities")


def run_patch_quotations_batch(spark, root):
    return _patch_job(spark, root, "quotation", "quotations")


def run_patch_orders_batch(spark, root):
    return _patch_job(spark, root, "order", "sales_orders")


def run_patch_jobs_batch(spark, root):
    return _patch_job(spark, root, "job", "production_jobs")


def run_patch_employees_batch(spark, root):
    return _patch_job(spark, root, "employee", "employees")


def run_set_quotation_status_batch(spark, root):
    t = load_tables(spark, root)
    new_table, decisions = patches.set_quotation_status(t.quotations, t.change_requests)
    out = write_outputs(spark, new_output_folder(spark, "quotation-status"),
                        {"quotations": new_table, "rejects": rejects_of(decisions)})
    return out["quotations"]


def run_set_employees_active_batch(spark, root):
    t = load_tables(spark, root)
    new_table, report = patches.set_employees_active(t.employees, t.change_requests)
    out = write_outputs(spark, new_output_folder(spark, "employee-active"),
                        {"employees": new_table, "report": report,
                         "rejects": report.where(~F.col("accepted")).select("seq", "reason")})
    return out["report"].drop("reason")


def _delete_job(spark, root, entity: str):
    t = load_tables(spark, root)
    after = deletes.delete_cascade(t, t.change_requests, entity)
    written = write_outputs(spark, new_output_folder(spark, f"delete-{entity}"), after)
    return deletes.delete_summary(t, t.change_requests, entity, written)


def run_delete_leads_cascade(spark, root):
    return _delete_job(spark, root, "lead")


def run_delete_opportunities_cascade(spark, root):
    return _delete_job(spark, root, "opportunity")


def run_delete_quotations_cascade(spark, root):
    return _delete_job(spark, root, "quotation")


def run_delete_orders_cascade(spark, root):
    return _delete_job(spark, root, "order")


def run_delete_jobs_batch(spark, root):
    return _delete_job(spark, root, "job")


def _create_job(spark, root, name: str, build):
    """Stored rows plus the new ones, written as new tables with the results."""
    t = load_tables(spark, root)
    made = build(t, t.change_requests)
    results = made.pop("results")
    frames = {table: t[table].unionByName(rows.select(*columns(table))) for table, rows in made.items()}
    frames["results"] = results
    frames["rejects"] = results.where(~F.col("accepted")).select("seq", "reason")
    return write_outputs(spark, new_output_folder(spark, name), frames)["results"]


def run_create_leads_batch(spark, root):
    return _create_job(spark, root, "create-leads", creates.create_leads)


def run_create_opportunities_batch(spark, root):
    return _create_job(spark, root, "create-opportunities", creates.create_opportunities)


def run_create_quotations_batch(spark, root):
    return _create_job(spark, root, "create-quotations", creates.create_quotations)


def run_create_orders_with_jobs(spark, root):
    return _create_job(spark, root, "create-orders", creates.create_orders)


def run_create_employees_batch(spark, root):
    return _create_job(spark, root, "create-employees", creates.create_employees)


def run_replace_leads_batch(spark, root):
    t = load_tables(spark, root)
    made = creates.replace_leads(t, t.change_requests)
    results = made.pop("results")
    made["results"] = results
    made["rejects"] = results.where(~F.col("accepted")).select("seq", "reason")
    return write_outputs(spark, new_output_folder(spark, "replace-leads"), made)["results"]


def run_price_lead_lines(spark, root):
    t = load_tables(spark, root)
    return creates.price_lead_lines(t.change_requests, t.products)


def run_check_lead_lines(spark, root):
    t = load_tables(spark, root)
    return creates.check_lead_lines(t.change_requests, t.lead_products, t.products)


def run_next_codes(spark, root):
    return creates.next_codes(load_tables(spark, root))
