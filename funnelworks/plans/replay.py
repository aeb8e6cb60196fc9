"""A batch of change requests with the outcome they have one at a time.

Every row has a lifetime: from the request that created it (rows that were
stored before have always been there) to the first later request that deleted
it.  A request finds its target if it falls between the two.  Ids are never
used twice, so lifetimes need no replay in order; they come from joins, and
with them each request is judged on its own:

* creates depend only on their body, and take ids in seq order;
* patches, replaces and status requests count if their target is alive, and the
  last one of each column wins;
* a delete takes the lines that are there, and clears the references of rows
  that exist by then; a row created later keeps its reference to a missing row.

Only rows that requests touch are read beyond their keys, changed and returned.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.id_sets import id_set, marked
from ..sources.schemas import BUSINESS_TABLES, columns
from . import creates, deletes, patches
from .numbering import number_rows
from .requests import requests_of

TABLES = {"lead": "leads", "opportunity": "opportunities", "quotation": "quotations", "order": "sales_orders",
          "job": "production_jobs", "employee": "employees"}
CREATES = {"opportunity": creates.create_opportunities, "quotation": creates.create_quotations,
           "order": creates.create_orders, "employee": creates.create_employees}
STATUS_OPS = {"quotation": "set_status", "employee": "set_active"}
#: Tables that each kind of request can change (deletes include their cascades).
TOUCHES = {
    ("lead", "create"): {"leads", "lead_products"}, ("lead", "replace"): {"leads", "lead_products"},
    ("lead", "delete"): {"leads", "lead_products", "opportunities", "quotations"},
    ("opportunity", "create"): {"opportunities"}, ("opportunity", "patch"): {"opportunities"},
    ("opportunity", "delete"): {"opportunities", "quotations"},
    ("quotation", "create"): {"quotations", "quotation_items"}, ("quotation", "patch"): {"quotations"},
    ("quotation", "set_status"): {"quotations"},
    ("quotation", "delete"): {"quotations", "quotation_items", "sales_orders"},
    ("order", "create"): {"sales_orders", "order_items", "production_jobs"},
    ("order", "patch"): {"sales_orders"},
    ("order", "delete"): {"sales_orders", "order_items", "production_jobs"},
    ("job", "patch"): {"production_jobs"}, ("job", "delete"): {"production_jobs"},
    ("employee", "create"): {"employees"}, ("employee", "patch"): {"employees"},
    ("employee", "set_active"): {"employees"},
}
DECISION = "seq bigint, entity string, op string, accepted boolean, reason string"
#: What an accepted request did to a row: a null ``status`` or ``amount`` was left alone, a struct gives the new value.
EVENT = ("seq bigint, at timestamp_ntz, actor_id bigint, entity string, id bigint, alive boolean, status struct<v:string>, "
         "amount struct<v:decimal(22,2)>")


@dataclass
class Outcome:
    """``before`` and ``after`` hold the rows of each table that requests
    touched, as they were and as they are; ``events`` what each accepted
    request did to the status and worth of rows (a lead's worth is the sum of
    its lines); ``starts`` where later ids go on from."""

    decisions: DataFrame
    before: dict[str, DataFrame]
    after: dict[str, DataFrame]
    events: DataFrame
    starts: creates.Starts


def first_starts(tables) -> creates.Starts:
    """Where new ids and codes go on from in tables as stored."""
    return dict(zip(BUSINESS_TABLES, at_once(lambda name: creates._start(tables, name, None), list(BUSINESS_TABLES))))


def _union(frames: list[DataFrame], spark, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], schema))


def _touched(table: DataFrame, keys: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows whose column is among the given ids, for any of the pairs."""
    out, hit = table, F.lit(False)
    for k, (column, ids) in enumerate(keys):
        out, hit = marked(out, column, id_set(ids), f"__k{k}"), hit | F.col(f"__k{k}")
    return out.where(hit).select(*table.columns)


def at_once(work: Callable, given: list) -> list:
    """``work`` on each of ``given``, as Spark jobs that run at the same time."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(work, given))


class _Replay:
    def __init__(self, tables, requests: DataFrame, starts: creates.Starts, variants: DataFrame | None):
        self.t, self.spark = {n: tables[n] for n in BUSINESS_TABLES}, requests.sparkSession
        self.starts = starts
        self.variants = tables["lead_products"] if variants is None else variants
        found = requests.select("entity", "op").distinct().collect()  # at most the pairs that exist
        self.kinds = {tuple(r) for r in found} & TOUCHES.keys()
        self.requests = requests
        self.decided: list[DataFrame] = []
        self.noted: list[DataFrame] = []
        self.made: dict[str, list[DataFrame]] = {name: [] for name in BUSINESS_TABLES}

    def decide(self, rows: DataFrame, entity: str, op: str, accepted: Column | str = "accepted", reason: Column | str = "reason") -> None:
        pick = [F.col(c) if isinstance(c, str) else c for c in (accepted, reason)]
        self.decided.append(rows.select("seq", F.lit(entity).alias("entity"), F.lit(op).alias("op"), pick[0].alias("accepted"),
                                        pick[1].alias("reason")))

    def note(self, rows: DataFrame, entity: str, row_id: str, status: Column | None = None, amount: Column | None = None,
             alive: bool = True) -> None:
        """``rows`` have a seq; when and by whom it was sent is added at the end."""
        self.noted.append(rows.select(
            "seq", F.lit(entity).alias("entity"), F.col(row_id).alias("id"), F.lit(alive).alias("alive"),
            (F.lit(None) if status is None else status).cast("struct<v:string>").alias("status"),
            (F.lit(None) if amount is None else amount).cast("struct<v:decimal(22,2)>").alias("amount")))

    def create(self) -> None:
        builds = {"lead": creates.lead_documents} | CREATES
        asked = [e for e in builds if (e, "create") in self.kinds]
        self.new_lines = []
        for entity, made in zip(asked, at_once(lambda e: builds[e](self.t, self.requests, self.starts), asked)):
            self.decide(made.pop("results"), entity, "create")
            if entity == "lead":
                lines = made.pop("lines")
                self.note(self.with_worth(made["leads"], lines), "lead", "id", F.struct(F.col("status").alias("v")), F.struct(F.col("__sum").alias("v")))
                self.new_lines.append(lines.select(*(c for c in columns("lead_products") if c != "id"), "seq", "pos"))
            for name, rows in made.items():
                self.made[name].append(rows)

    def judge_targets(self) -> None:
        """Adds ``__known`` to the requests: their target is alive."""
        asked = self.asked = self.requests.where("op <> 'create' AND target_id IS NOT NULL").select("seq", "entity", "op", "target_id").checkpoint()
        stored = at_once(lambda e: _touched(self.t[TABLES[e]].select("id"), [("id", self.targets(e))]), list(TABLES))
        rows = []
        for (entity, name), known in zip(TABLES.items(), stored):
            rows.append(known.select(F.lit(entity).alias("__e"), F.col("id").alias("__id"), F.lit(-1).cast("long").alias("__born")))
            rows += [new.select(F.lit(entity).alias("__e"), F.col("id").alias("__id"), F.col("seq").alias("__born")) for new in self.made[name]]
        born = reduce(DataFrame.unionByName, rows).groupBy("__e", "__id").agg(F.min("__born").alias("__born")).checkpoint()
        same = (F.col("entity") == F.col("__e")) & (F.col("target_id") == F.col("__id"))
        self.deaths = (asked.where("op = 'delete'").select("entity", "target_id", "seq").join(born, same).where("seq > __born")
                       .groupBy("entity", F.col("target_id").alias("gone")).agg(F.min("seq").alias("died")).checkpoint())
        died = self.deaths.select(F.col("entity").alias("__d"), "gone", "died")
        lives = born.join(died, (F.col("__e") == F.col("__d")) & (F.col("__id") == F.col("gone")), "left")
        alive = F.col("__born").isNotNull() & (F.col("seq") > F.col("__born")) & (F.col("died").isNull() | (F.col("seq") <= F.col("died")))
        self.requests = (self.requests.join(lives, same, "left").withColumn("__known", F.coalesce(alive, F.lit(False)))
                         .drop("__e", "__id", "__born", "__d", "gone", "died").checkpoint())

    def gone(self, entity: str) -> DataFrame:
        return self.deaths.where(F.col("entity") == entity).select("gone", "died")

    @staticmethod
    def with_worth(documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Adds ``__sum``, the total of each document's lines."""
        sums = lines.groupBy(F.col("seq").alias("__q")).agg(F.sum("total_price").alias("__sum"))
        return documents.join(sums, F.col("seq") == F.col("__q"), "left")

    def replace_leads(self) -> None:
        self.replaced = None
        if ("lead", "replace") in self.kinds:
            decided, checked = creates.lead_replacements(self.t | {"lead_products": self.variants}, self.requests)
            self.decide(decided, "lead", "replace")
            self.replaced = decided.where("accepted")
            self.note(self.with_worth(self.replaced, checked), "lead", "target_id", F.struct(creates.replaced_status().alias("v")), F.struct(F.col("__sum").alias("v")))
            accepted = self.replaced.select(F.col("seq").alias("__s"))
            self.new_lines.append(checked.join(accepted, F.col("seq") == F.col("__s"), "left_semi").withColumn("lead_id", F.col("target_id"))
                                  .select(*(c for c in columns("lead_products") if c != "id"), "seq", "pos"))
        if self.new_lines:
            lines = reduce(DataFrame.unionByName, self.new_lines)
            self.made["lead_products"].append(number_rows(lines, ["seq", "pos"], self.starts["lead_products"][0], alias="id").checkpoint())

    def targets(self, entity: str) -> DataFrame:
        return self.asked.where(F.col("entity") == entity).select("target_id")

    def with_new(self, name: str, before: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, (new.select(*columns(name), F.col("seq").alias("__born")) for new in self.made[name]),
                      before.withColumn("__born", F.lit(-1).cast("long")))

    def apply(self) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        before, after = {}, {}
        touched = set().union(*(TOUCHES[k] for k in self.kinds))
        parents: dict[str, list[tuple[str, str]]] = {}  # table: (column, entity whose deletes clear it)
        for entity, rule in deletes.CASCADES.items():
            for name, column in rule.nulled:
                parents.setdefault(name, []).append((column, entity))

        def one(entity: str) -> None:
            name = TABLES[entity]
            clearing = [(c, e) for c, e in parents.get(name, []) if (e, "delete") in self.kinds]
            keys = [("id", self.targets(entity)), *((c, self.gone(e).select("gone")) for c, e in clearing)]
            before[name] = _touched(self.t[name], keys).select(*columns(name)).checkpoint()
            rows = self.with_new(name, before[name])
            for column, parent in clearing:
                dead = self.gone(parent).toDF("__gone", "__died")
                cleared = F.coalesce(F.col("__died") > F.col("__born"), F.lit(False))
                rows = (rows.join(dead, F.col(column) == F.col("__gone"), "left")
                        .withColumn(column, F.when(~cleared, F.col(column))).drop("__gone", "__died"))
            rows = rows.join(self.gone(entity).select("gone"), F.col("id") == F.col("gone"), "left_anti").select(*columns(name))
            if entity in patches.PATCHES and {(entity, "patch"), (entity, STATUS_OPS.get(entity))} & self.kinds:
                rows = self.patch(rows, entity)
            elif self.replaced is not None and entity == "lead":
                rows = creates.with_replaced_headers(rows, creates.replaced_headers(creates.last_of_target(self.replaced)))
            after[name] = rows.checkpoint()

        def children(line: tuple[str, str, str]) -> None:
            before[line[1]], after[line[1]] = self.lines(*line)

        at_once(one, [e for e, n in TABLES.items() if n in touched])
        at_once(children, [(e, n, c) for e, rule in deletes.CASCADES.items() for n, c in rule.children if n in touched])
        return before, after

    def patch(self, rows: DataFrame, entity: str) -> DataFrame:
        spec = patches.PATCHES[entity]
        rows, (decisions, status) = patches.patches_with_status(rows, self.requests, entity) if entity in STATUS_OPS else (
            lambda out: (out[0], (out[1], None)))(patches.patch_batch(rows, self.requests, entity))
        self.decide(decisions, entity, "patch")
        if status is not None:
            self.decide(status, entity, STATUS_OPS[entity])
        return rows

    def lines(self, entity: str, name: str, column: str) -> tuple[DataFrame, DataFrame]:
        """A parent's lines go with it; those of a lead also when it is replaced."""
        dead, new = self.gone(entity).select(F.col("gone").alias("__p")), self.with_new(name, self.t[name].limit(0).select(*columns(name)))
        if self.replaced is not None and entity == "lead":
            last = self.replaced.groupBy(F.col("target_id").alias("__lead")).agg(F.max("seq").alias("__last"))
            new = new.join(last, F.col(column) == F.col("__lead"), "left").where("__last IS NULL OR __born >= __last")
            before = _touched(self.t[name], [(column, dead.unionByName(last.select(F.col("__lead").alias("__p"))))])
        else:
            before = _touched(self.t[name], [(column, dead)])
        return (before.select(*columns(name)).checkpoint(),
                new.join(dead, F.col(column) == F.col("__p"), "left_anti").select(*columns(name)).checkpoint())

    def note_changes(self) -> None:
        """What creates, patches, status requests and deletes did to rows."""
        worth = {"opportunity": "value", "order": "total_amount"}
        for entity, name in TABLES.items():
            if entity == "employee":
                continue
            if entity != "lead":
                for new in self.made[name]:
                    amount = F.struct(F.col(worth[entity]).alias("v")) if entity in worth else None
                    self.note(new, entity, "id", F.struct(F.col("status").alias("v")), amount)
            if (entity, "patch") in self.kinds:
                changed = patches.patch_decisions(self.requests, None, patches.PATCHES[entity]).where("accepted AND __known")
                self.note(changed, entity, "target_id", F.col("__p_status"), F.col("__p_value") if entity == "opportunity" else None)
            if entity == "quotation" and (entity, "set_status") in self.kinds:
                said = requests_of(self.requests, entity, "set_status")
                said = said.select("*", patches.status_decisions_reason(said)).where("reason IS NULL")
                self.note(said, entity, "target_id", F.struct(F.col("m")["status"].alias("v")))
            self.note(self.deaths.where(F.col("entity") == entity).select("gone", F.col("died").alias("seq")), entity, "gone", alive=False)

    def events(self) -> DataFrame:
        self.note_changes()
        sent = self.requests.select(F.col("seq").alias("__s"), "at", "actor_id")
        names = [c.split()[0] for c in EVENT.split(", ")]
        return reduce(DataFrame.unionByName, self.noted).join(sent, F.col("seq") == F.col("__s")).select(names)

    def judged(self) -> _Replay:
        self.create()
        self.judge_targets()
        self.replace_leads()
        return self

    def outcome(self) -> Outcome:
        self.judged()
        before, after = self.apply()
        for entity in TABLES:
            if (entity, "delete") in self.kinds:
                # Deleting a lead that is not there is no error.
                done = F.lit(entity == "lead") | F.col("__known")
                self.decide(self.requests.where((F.col("entity") == entity) & (F.col("op") == "delete")), entity, "delete",
                            done, F.when(~done, F.lit("unknown target")))
        starts = dict(self.starts)
        given = [(name, new) for name, made in self.made.items() for new in made]
        for (name, _), top in zip(given, at_once(lambda made: made[1].agg(F.max("id")).first()[0], given)):
            if top is not None:
                last, code = starts[name]
                starts[name] = top, code + top - last
        return Outcome(_union(self.decided, self.spark, DECISION), before, after, self.events(), starts)


def replay_events(tables, requests: DataFrame) -> DataFrame:
    """Only the events of a replay, for jobs that need no new tables."""
    return _Replay(tables, requests, first_starts(tables), None).judged().events()


def replay(tables, requests: DataFrame, starts: creates.Starts | None = None, variants: DataFrame | None = None) -> Outcome:
    """The outcome of prepared ``requests`` (see ``prepared_requests``) on ``tables``.

    When a feed is cut into batches, ``starts`` comes from the outcome of the
    batch before, and ``variants`` are the lead lines as stored before the
    first batch, among which replaces look up a variant.
    """
    return _Replay(tables, requests, starts or first_starts(tables), variants).outcome()


def merged(stored: DataFrame, outcomes: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """A table after several batches, given each one's (before, after) rows."""
    if not outcomes:
        return stored
    parts = [rows.withColumn("__batch", F.lit(2 * k + place)) for k, pair in enumerate(outcomes) for place, rows in enumerate(pair)]
    touched = reduce(DataFrame.unionByName, parts)
    # Of a row's versions the latest counts; one that is last seen before a batch was removed by it.
    latest = touched.groupBy(F.col("id").alias("__id")).agg(F.max_by(F.struct(*stored.columns, "__batch"), "__batch").alias("r")).checkpoint()
    kept = marked(stored, "id", id_set(latest.select("__id")), "__touched").where("NOT __touched").drop("__touched")
    return kept.unionByName(latest.where("r.__batch % 2 = 1").select("r.*").drop("__batch"))
