"""Typed scans, snapshots, the CSV report and JSON documents."""

import csv
import io
import json
import os
import tempfile

import pytest

from builders import  money
from funnelworks.sources import tables


def test_schema_mismatch_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="fw-src-", dir="/tmp")
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(f"{folder}/products.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.scan_table(spark, folder, "products")


def test_documents_round_trip_with_rejects(spark):
    from funnelworks.sources.documents import read_documents
    folder = tempfile.mkdtemp(prefix="fw-docs-", dir="/tmp")
    # Made-up order documents; the last line is cut short on purpose.
    lines = ['{"customer_name": "A", "items": [{"product_name": "p", "quantity": "2", "unit_price": 10.5}]}',
             '{"customer_name": "B", "quotation_id": 7, "items": []}',
             '{"customer_name": "C", "items": [{"product_n']
    with open(f"{folder}/orders.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    docs, rejects = read_documents(spark, folder, "order")
    got = sorted((r.customer_name, r.quotation_id, [tuple(i) for i in r["items"]]) for r in docs.collect())
    assert got == [("A", None, [("p", 2, money(10.5))]), ("B", 7, [])]
    assert [r.body for r in rejects.collect()] == [lines[2]]
