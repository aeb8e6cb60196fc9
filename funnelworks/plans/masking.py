"""A copy of the tables for testing and sharing that names no real person or company.

Masks are hashes keyed with a secret.  Values that agree (ignoring case, or
blanks, or all but a phone's digits) get masks that agree in the same way, in
every table, so counts, duplicates and matches come out as in the original.

The key is part of the query plan: run this where nobody else reads the
session's plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits_only, squeeze_blanks
from ..session import new_output_folder
from ..sources.schemas import BUSINESS_TABLES, columns
from ..sources.tables import load_tables
from .jobs import write_outputs

NAMES = ("company_name", "customer_name", "contact_person")
OTHERS = ("gst_number", "address", "billing_address", "shipping_address")
CLEARED = ("notes", "description", "terms_conditions")


class Masks:
    """Column expressions that mask values under one secret."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("masks need a secret")
        self._key = lambda kind: hmac.new(secret.encode(), kind.encode(), hashlib.sha256).hexdigest()

    def _hash(self, kind: str, value: Column) -> Column:
        """64 hex digits; hashed twice, with the key in front each time."""
        key = F.lit(self._key(kind))
        return F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)

    def _letters(self, kind: str, value: Column) -> Column:
        return F.translate(F.substring(self._hash(kind, value), 1, 20), "0123456789", "ghijklmnop")

    def name(self, value: Column) -> Column:
        """The first word becomes the mask of the whole name, each other word
        an x.  Blanks stay, so names that differ in them alone still do."""
        runs = F.regexp_extract_all(value, F.lit(r"(\s+|\S+)"), F.lit(1))
        mask = F.initcap(self._letters("name", squeeze_blanks(value)))
        first = F.when(value.rlike(r"^\s"), 1).otherwise(0)
        return F.array_join(F.transform(runs, lambda run, i: F.when(run.rlike(r"^\s"), run).when(i == first, mask).otherwise("x")), "")

    def email(self, value: Column) -> Column:
        return F.concat(self._letters("email", F.regexp_replace(F.lower(value), r"\s", "")), F.lit("@example.invalid"))

    def phone(self, value: Column) -> Column:
        """Twenty digits that stand for 64 bits; letters if there was no digit."""
        number = F.lpad(F.conv(F.substring(self._hash("phone", digits_only(value)), 1, 16), 16, 10), 20, "0")
        return F.when(digits_only(value) == "", self._letters("phone", value)).otherwise(number)

    def other(self, value: Column) -> Column:
        return self._letters("other", value)

    def masked(self, table: DataFrame, name: str) -> DataFrame:
        """The table with all personal columns masked and free texts cleared;
        null, empty and blank values stay."""
        ways = dict.fromkeys(NAMES, self.name) | dict.fromkeys(OTHERS, self.other) | {"email": self.email, "phone": self.phone}
        if name == "employees":
            ways["name"] = self.name

        def column(c: str) -> Column:
            if c in CLEARED:
                return F.lit(None).cast("string").alias(c)
            return F.when(F.col(c).rlike(r"\S"), ways[c](F.col(c))).otherwise(F.col(c)).alias(c) if c in ways else F.col(c)

        return table.select(*map(column, columns(name)))


def run_share_masked_copy(spark, root, secret: str | None = None) -> DataFrame:
    """Writes the masked tables and lists the contacts of leads and orders in
    them.  Without a ``secret`` a new one is drawn and forgotten."""
    t, masks = load_tables(spark, root), Masks(secret or secrets.token_hex(32))
    copy = write_outputs(spark, new_output_folder(spark, "masked-copy"), {n: masks.masked(t[n], n) for n in BUSINESS_TABLES})
    contacts = lambda table, name: copy[table].select(F.lit(table).alias("table_name"), "id", F.col(name).alias("name"), "email", "phone")
    return contacts("leads", "company_name").unionByName(contacts("sales_orders", "customer_name"))
