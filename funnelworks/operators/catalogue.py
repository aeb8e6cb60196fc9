"""The catalogue product behind every sold or offered line.

Lines carry a product's name as somebody typed it, few of them its id.  Each
name is looked up once in a catalogue with one product per name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import money_sum
from ..functions.text import squeeze_blanks
from ..plans.jobs import write_outputs
from ..session import new_output_folder
from ..sources.tables import load_tables

LINE_TABLES = ("lead_products", "quotation_items", "order_items")


def link_to_catalogue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines (product_name, maybe product_id) with matched_by, product_id
    and category: by ``id`` if that names a product, else by ``name``, else
    ``none``.  Of products with one name an active one goes first, then the
    smallest id.  Case and extra blanks in names do not matter."""
    name = F.trim(squeeze_blanks("product_name"))
    named = (products.select("id", "category", (~F.coalesce("is_active", F.lit(False))).alias("inactive"), F.trim(squeeze_blanks("name")).alias("__name"))
             .where("__name <> ''").groupBy("__name").agg(F.min_by(F.struct("id", "category"), F.struct("inactive", "id")).alias("__named")))
    rows = lines.withColumn("__key", name).join(named, F.col("__key") == F.col("__name"), "left")
    found = F.col("__named")
    if "product_id" in lines.columns:
        known = products.select(F.col("id").alias("__known"), F.struct("id", "category").alias("__own"))
        rows = rows.join(known, F.col("product_id") == F.col("__known"), "left")
        found = F.coalesce("__own", "__named")
        by = F.when(F.col("__own").isNotNull(), "id").when(F.col("__named").isNotNull(), "name").otherwise("none")
    else:
        by = F.when(F.col("__named").isNotNull(), "name").otherwise("none")
    kept = [c for c in lines.columns if c != "product_id"]
    return rows.select(*kept, by.alias("matched_by"), found["id"].alias("product_id"), found["category"].alias("category"))


def catalogue_links(t) -> DataFrame:
    """table_name, id, matched_by, product_id and category of every line."""
    return reduce(DataFrame.unionByName, (
        link_to_catalogue(t[name], t["products"]).select(F.lit(name).alias("table_name"), "id", "matched_by", "product_id", "category")
        for name in LINE_TABLES))


def delivered_revenue(t, links: DataFrame) -> DataFrame:
    """category, lines and revenue of the lines of Delivered orders; lines that
    no product matches stand under a null category."""
    delivered = t["sales_orders"].where("status = 'Delivered'").select(F.col("id").alias("__order"))
    category = links.where("table_name = 'order_items'").select(F.col("id").alias("__line"), "category")
    return (t["order_items"].join(delivered, F.col("order_id") == F.col("__order"), "left_semi").join(category, F.col("id") == F.col("__line"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("total_price")).alias("revenue")))


# --- jobs over stored tables ----------------------------------------------

def run_link_lines_to_catalogue(spark, root) -> DataFrame:
    """Writes the links and, from them, Delivered revenue per category."""
    t, folder = load_tables(spark, root), new_output_folder(spark, "catalogue-links")
    links = write_outputs(spark, f"{folder}/lines", {"links": catalogue_links(t)})["links"]
    write_outputs(spark, f"{folder}/revenue", {"delivered_by_category": delivered_revenue(t, links)})
    return links


LINK_LINES_TO_CATALOGUE_SQL = r"""
WITH p AS (SELECT *, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS k FROM products),
n AS (SELECT k, first(id ORDER BY coalesce(is_active, false) DESC, id) AS id FROM p WHERE k <> '' GROUP BY k),
l AS (SELECT 'lead_products' AS table_name, id, product_id, product_name FROM lead_products
      UNION ALL SELECT 'quotation_items', id, NULL, product_name FROM quotation_items
      UNION ALL SELECT 'order_items', id, NULL, product_name FROM order_items),
m AS (SELECT l.table_name, l.id, o.id AS own, n.id AS named FROM l LEFT JOIN products o ON o.id = l.product_id
      LEFT JOIN n ON n.k = trim(regexp_replace(lower(l.product_name), '\s+', ' ', 'g')))
SELECT m.table_name, m.id, CASE WHEN own IS NOT NULL THEN 'id' WHEN named IS NOT NULL THEN 'name' ELSE 'none' END,
       products.id, products.category
FROM m LEFT JOIN products ON products.id = coalesce(own, named)
"""
