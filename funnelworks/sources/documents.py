"""Files of JSON documents (one header-with-lines document per line).

Each line is parsed once into a map, header fields are converted to their
column types, and the ``products`` or ``items`` array becomes an array of
typed line structs.  Lines that are not one complete JSON object go to a
rejects output with their text unchanged.  Numbers sent as text read as
numbers, as the request feed does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.creates import EMPLOYEE_FIELDS, LEAD_HEADER, OPP_FIELDS, ORDER_FIELDS, QUOTE_FIELDS
from ..plans.requests import Field, body_map, line_maps, typed

HEADERS = {"lead": LEAD_HEADER, "opportunity": OPP_FIELDS, "quotation": QUOTE_FIELDS,
           "order": ORDER_FIELDS, "employee": EMPLOYEE_FIELDS}
LINE_KEYS = {"lead": "products", "quotation": "items", "order": "items"}
LINE_FIELDS = {
    "lead": [Field("product_id", "long"), Field("variant_id", "long"), Field("product_name"),
             Field("variant"), Field("quantity", "int"), Field("unit_price", "money")],
    "quotation": [Field("product_name"), Field("description"), Field("quantity", "int"),
                  Field("unit_price", "money"), Field("discount", "money"), Field("tax", "money")],
    "order": [Field("product_name"), Field("quantity", "int"), Field("unit_price", "money")],
}


def _typed_lines(m: Column, entity: str) -> Column:
    fields = LINE_FIELDS[entity]
    return F.transform(line_maps(m, LINE_KEYS[entity]),
                       lambda line: F.struct(*[typed(line[f.name], f).alias(f.name) for f in fields]))


def read_documents(spark: SparkSession, path: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) from JSON-lines files of one entity."""
    raw = spark.read.text(path).select(F.col("value").alias("body"))
    parsed = raw.withColumn("m", body_map("body"))
    m = F.col("m")
    cols = [typed(m[f.name], f).alias(f.name) for f in HEADERS[entity]]
    if entity in LINE_KEYS:
        cols.append(_typed_lines(m, entity).alias(LINE_KEYS[entity]))
    documents = parsed.where(m.isNotNull()).select(*cols)
    rejects = parsed.where(m.isNull()).select("body", F.lit("unparsable JSON").alias("reason"))
    return documents, rejects
