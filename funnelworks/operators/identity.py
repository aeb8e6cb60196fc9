"""Buyer identity: connected components of leads and sales orders.

Two records are linked when their phones (digits only) or emails
(lower-cased, blanks removed) are equal and non-empty, or when an order's
quotation names the lead.  Links never use names.

Each shared phone or email becomes a *star*: every record holding the key is
linked to the key's smallest record, so a key shared by millions of records
adds one edge per record, never all pairs.  Components are then found by
alternating star steps (``components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits_only
from ..sources.tables import load_tables
from .components import connected_components

# Node keys: leads keep their id, orders are shifted above every lead, so the
# smallest node of a component is its smallest lead when it has one.
ORDER_OFFSET = 1 << 42


def identity_nodes(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """node, phone_key, email_key for every lead and order."""
    def keys(df, shift):
        return df.select(
            (F.col("id") + F.lit(shift)).alias("node"),
            digits_only("phone").alias("phone_key"),
            F.regexp_replace(F.lower("email"), r"\s", "").alias("email_key"))
    return keys(leads, 0).unionByName(keys(orders, ORDER_OFFSET))


def _stars(nodes: DataFrame, key: str, link: str) -> DataFrame:
    """Edges from every holder of a key to the key's smallest holder."""
    held = nodes.select("node", F.col(key).alias("__k")).where(F.col("__k").isNotNull() & (F.col("__k") != ""))
    anchors = held.groupBy("__k").agg(F.min("node").alias("anchor"))
    return (held.join(anchors, "__k").where(F.col("node") != F.col("anchor"))
            .select(F.col("node").alias("src"), F.col("anchor").alias("dst"), F.lit(link).alias("link")))


def identity_edges(leads: DataFrame, orders: DataFrame, quotations: DataFrame) -> DataFrame:
    nodes = identity_nodes(leads, orders)
    quote_leads = quotations.where(F.col("lead_id").isNotNull()).select(
        F.col("id").alias("__q"), F.col("lead_id").alias("__lead"))
    known_leads = leads.select(F.col("id").alias("__lid")).distinct()
    quote_edges = (orders.where(F.col("quotation_id").isNotNull())
                   .join(quote_leads, F.col("quotation_id") == F.col("__q"))
                   .join(known_leads, F.col("__lead") == F.col("__lid"))
                   .select((F.col("id") + F.lit(ORDER_OFFSET)).alias("src"), F.col("__lead").alias("dst"),
                           F.lit("quotation").alias("link")))
    return (_stars(nodes, "phone_key", "phone").unionByName(_stars(nodes, "email_key", "email"))
            .unionByName(quote_edges))


def _kind_and_id(node: str, prefix: str) -> list:
    order = F.col(node) >= F.lit(ORDER_OFFSET)
    return [F.when(order, F.lit("order")).otherwise(F.lit("lead")).alias(f"{prefix}_kind"),
            F.when(order, F.col(node) - F.lit(ORDER_OFFSET)).otherwise(F.col(node)).alias(f"{prefix}_id")]


def lead_identity_links(leads: DataFrame, orders: DataFrame, quotations: DataFrame) -> DataFrame:
    """The links behind the clusters: each record to the smallest record
    sharing its phone or email, and each order to its quotation's lead."""
    edges = identity_edges(leads, orders, quotations)
    return edges.select(*_kind_and_id("src", "from"), *_kind_and_id("dst", "to"), "link")


def company_identity_clusters(leads: DataFrame, orders: DataFrame, quotations: DataFrame) -> DataFrame:
    """kind, id, cluster (lead:<id> or order:<id> of its smallest member, a
    lead when there is one) and cluster_size for every lead and order."""
    linked = connected_components(identity_edges(leads, orders, quotations)).withColumnRenamed("label", "__to")
    labels = (identity_nodes(leads, orders).select("node").join(linked, "node", "left")
              .select("node", F.coalesce("__to", "node").alias("label")))
    sizes = labels.groupBy(F.col("label").alias("__l")).agg(F.count(F.lit(1)).alias("cluster_size"))
    is_order = F.col("node") >= F.lit(ORDER_OFFSET)
    lab_order = F.col("label") >= F.lit(ORDER_OFFSET)
    return (labels.join(sizes, F.col("label") == F.col("__l"))
            .select(F.when(is_order, F.lit("order")).otherwise(F.lit("lead")).alias("kind"),
                    F.when(is_order, F.col("node") - F.lit(ORDER_OFFSET)).otherwise(F.col("node")).alias("id"),
                    F.when(lab_order, F.concat(F.lit("order:"), (F.col("label") - F.lit(ORDER_OFFSET)).cast("string")))
                    .otherwise(F.concat(F.lit("lead:"), F.col("label").cast("string"))).alias("cluster"),
                    "cluster_size"))


def run_company_identity_clusters(spark, root):
    t = load_tables(spark, root)
    return company_identity_clusters(t.leads, t.sales_orders, t.quotations)


def run_lead_identity_links(spark, root):
    t = load_tables(spark, root)
    return lead_identity_links(t.leads, t.sales_orders, t.quotations)
