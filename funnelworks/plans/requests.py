"""The change-request feed: typed reading, redelivery removal and parsing.

A request body is a JSON object holding only the fields that were sent.  It
is parsed once into ``map<string,string>``: a key that is present with a
JSON null maps to null, while an absent key is missing from the map, so
patches can tell "clear this field" from "leave it alone".  Numbers sent as
text and numbers sent as numbers read the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_MAP = "map<string,string>"
LINES = "array<map<string,string>>"


def unique_requests(raw: DataFrame) -> DataFrame:
    """One row per seq: a redelivery is an identical row, so any copy will do."""
    return raw.dropDuplicates(["seq"])


def body_map(body: str | Column = "body") -> Column:
    """The parsed body, or null unless it is one complete JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    # The parser ignores what follows a complete value.  An empty object is put behind the body, in one array with it,
    # so whatever else the body holds changes the array's size.
    read = F.from_json(F.concat(F.lit("["), b, F.lit(",{}]")), f"array<{BODY_MAP}>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Inside the function the array is a variable, so each body is parsed once.
    return F.transform(F.array(read), lambda x: F.when(F.size(x) == 2, x[0]))[0]


def line_maps(m: Column, key: str) -> Column:
    """The body's array of line objects (``products`` or ``items``)."""
    return F.from_json(m[key], LINES)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Adds ``m`` (the body as a map, null if unparsable) and ``parsed``."""
    return (requests.withColumn("m", body_map("body"))
            .withColumn("parsed", F.col("m").isNotNull()))


def ingest_change_requests(raw: DataFrame) -> DataFrame:
    """The feed as typed, deduplicated and parsed rows.

    ``set_fields`` lists the body's top-level keys (null-valued ones too),
    ``line_count`` the length of its products or items array.
    """
    parsed = parse_requests(unique_requests(raw))
    lines = F.coalesce(F.json_array_length(F.col("m")["products"]),
                       F.json_array_length(F.col("m")["items"]))
    return parsed.select(
        "seq", "actor_id", "at", "received_at", "entity", "op", "target_id", "parsed",
        F.when(F.col("parsed"), F.sort_array(F.json_object_keys("body"))).alias("set_fields"),
        F.when(F.col("parsed"), lines).cast("int").alias("line_count"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Requests whose body is not one complete JSON object, body unchanged."""
    return parse_requests(unique_requests(raw)).where(~F.col("parsed")).drop("m", "parsed")


def requests_of(requests: DataFrame, entity: str, op: str) -> DataFrame:
    """Parsed requests of one entity and operation, once per seq.

    Requests that are already deduplicated and parsed (a ``m`` column, as
    ``prepared_requests`` makes them) are only filtered.
    """
    rows = requests.where((F.col("entity") == entity) & (F.col("op") == op))
    return rows if "m" in requests.columns else parse_requests(unique_requests(rows))


def prepared_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated and parsed once, for jobs that apply many operations."""
    return parse_requests(unique_requests(requests))


# --- typed field values ------------------------------------------------------

@dataclass(frozen=True)
class Field:
    """A body field: its name, value kind and, for enums, the allowed values."""

    name: str
    kind: str = "text"  # text, money, long, int, date, enum, flag
    values: tuple[str, ...] = ()
    column: str | None = None

    @property
    def target(self) -> str:
        return self.column or self.name


def whole_number(raw: Column, spark_type: str) -> Column:
    d = raw.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast(spark_type))


def typed(raw: Column, f: Field) -> Column:
    """The value converted to its column type; null when it does not fit."""
    if f.kind == "money":
        return raw.try_cast("decimal(12,2)")
    if f.kind == "long":
        return whole_number(raw, "long")
    if f.kind == "int":
        return whole_number(raw, "int")
    if f.kind == "date":
        return raw.try_cast("date")
    if f.kind == "enum":
        out = None
        for v in f.values:
            test = F.lower(raw) == F.lit(v.lower())
            out = F.when(test, F.lit(v)) if out is None else out.when(test, F.lit(v))
        return out
    if f.kind == "flag":
        return F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))
    return raw


def field_value(m: Column, f: Field) -> Column:
    return typed(m[f.name], f)


def present(m: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(m, name), F.lit(False))


def filled(m: Column, name: str) -> Column:
    """Present with a value that is neither null nor empty."""
    return F.coalesce(m[name].isNotNull() & (m[name] != ""), F.lit(False))


def invalid(m: Column, f: Field) -> Column:
    """A non-null value that does not convert to the column's type or enum."""
    return F.coalesce(m[f.name].isNotNull() & field_value(m, f).isNull(), F.lit(False))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, null when all pass."""
    out = None
    for test, reason in checks:
        out = F.when(test, F.lit(reason)) if out is None else out.when(test, F.lit(reason))
    return out
