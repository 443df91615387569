"""Loads landed API responses into the stored base tables, all of them in one commit.

A load writes new files for the tables it changes and then one commit record that
lists the files of every table. Readers follow the last complete commit, so a load
that stops halfway changes nothing, and the next one does its work again. The
responses of a load are recorded too: each is loaded once, and unusable ones stay
in that record with the reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.merge import merge_upsert, with_common_types
from hearth.plans import ingest
from hearth.session import checkpoint_root, state_dir, use_utc
from hearth.sources.responses import unique_responses, with_parsed_body
from hearth.sources.tables import read_table
from hearth.sources.writers import current_snapshot, publish_table

#: The record of responses, which is stored like a base table but isn't one.
LEDGER = "responses"
COMMITS = "commits"
CATALOGUE = {"lego_sets": "set_num", "lego_alternates": "set_num", "lego_parts": "id", "lego_minifigs": "id"}
LEVELS = {"orgs": "org", "workspaces": "workspace", "docs": "doc", "tables": "table"}
#: Base tables by the source of their responses.
TABLES = {"bank_export": ["transactions"], "spreadsheet": [*LEVELS, *[t.lower() for t in ingest.SHEET_TABLES]], "task_sync": ingest.TASK_ENTITIES,
          "device_history": ["states"], "catalogue": list(CATALOGUE)}

Files = dict[str, list[tuple[str, int]]]


def committed_files(spark: SparkSession, out: str) -> Files:
    """Paths of each table's parts, with their row counts, in the last commit under ``out``."""
    path = current_snapshot(spark, out, COMMITS)
    files: Files = {}
    # One row per table and appended part: a short list.
    for row in spark.read.parquet(path).orderBy("table_name", "path").collect() if path else []:
        files.setdefault(row.table_name, []).append((row.path, row.rows))
    return files


def read_base_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A base table as of the last commit."""
    return _read(spark, committed_files(spark, out), name)


def _read(spark: SparkSession, files: Files, name: str) -> DataFrame:
    if name not in files:
        raise FileNotFoundError(f"nothing has been loaded into the table {name!r}")
    return spark.read.parquet(*[path for path, _ in files[name]])


class _Load:
    """One load: writes parts of tables and collects what the commit will list."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out, self.files = spark, out, committed_files(spark, out)

    def _write(self, rows: DataFrame, name: str) -> tuple[str, int]:
        path = publish_table(rows, self.out, name)
        return path, self.spark.read.parquet(path).count()

    def replace(self, name: str, rows: DataFrame) -> None:
        self.files[name] = [self._write(rows, name)]

    def append(self, name: str, rows: DataFrame) -> None:
        part = self._write(rows, name)
        if part[1]:
            self.files.setdefault(name, []).append(part)

    def upsert(self, name: str, rows: DataFrame, keys: list[str]) -> None:
        if rows.isEmpty():
            return
        if name in self.files:
            stored, rows = with_common_types(_read(self.spark, self.files, name), rows)
            rows = merge_upsert(stored, rows, keys)
        self.replace(name, rows)

    def commit(self) -> None:
        rows = [(name, path, count) for name, parts in self.files.items() for path, count in parts]
        publish_table(self.spark.createDataFrame(rows, "table_name string, path string, rows long").coalesce(1), self.out, COMMITS)


def _load_spreadsheet(load: _Load, new: DataFrame) -> None:
    levels = ingest.spreadsheet_hierarchy(new).checkpoint()
    for table, level in LEVELS.items():
        load.upsert(table, levels.where(F.col("level") == level).drop("level"), ["parent_id", "id"])
    for table in TABLES["spreadsheet"][len(LEVELS):]:
        if not ingest.sheet_records(new).where(F.col("table") == table).isEmpty():
            load.upsert(table, ingest.sheet_table(new, table), ["id"])


def _load_tasks(load: _Load, new: DataFrame) -> None:
    merged = ingest.task_sync_merge(new).checkpoint()
    for entity in ingest.TASK_ENTITIES:
        load.upsert(entity, merged.where(F.col("entity") == entity), ["id"])
    if "items" in load.files:
        load.replace("items__labels", ingest.task_item_labels(_read(load.spark, load.files, "items")))


def _load_catalogue(load: _Load, new: DataFrame) -> None:
    for resource, key in CATALOGUE.items():
        if not ingest.catalogue_records(new, resource).isEmpty():
            load.upsert(resource, ingest.catalogue_table(new, resource), [key])


def _load_transactions(load: _Load, new: DataFrame) -> None:
    # Each bank export is complete, so the latest one replaces the table.
    if not ingest.valid_bank_exports(new).isEmpty():
        load.replace("transactions", ingest.bank_export_load(new))


def _load_states(load: _Load, new: DataFrame) -> None:
    load.append("states", ingest.device_history_flatten(new))


LOADERS: dict[str, Callable[[_Load, DataFrame], None]] = {
    "bank_export": _load_transactions, "spreadsheet": _load_spreadsheet, "task_sync": _load_tasks, "device_history": _load_states, "catalogue": _load_catalogue}


def load_base_tables(responses: DataFrame, out: str) -> None:
    """Loads the responses that the tables under ``out`` don't hold yet.

    Keyed tables are upserted and ``states`` is appended to, so records that later
    responses leave out stay; only ``transactions`` is replaced. Runs over responses
    in order of time and id end in the same tables as one run over all of them. The
    labels of task items get a child table, ``items__labels``.
    """
    spark = responses.sparkSession
    checkpoint_root(spark)
    load = _Load(spark, out)
    new = unique_responses(responses)
    if LEDGER in load.files:
        new = new.join(_read(spark, load.files, LEDGER).select("response_id"), "response_id", "left_anti")
    judged = with_parsed_body(new).select("response_id", "source", "resource", "request_key", "fetched_at", "status", "verdict")
    known = len(load.files.get(LEDGER, []))
    load.append(LEDGER, judged)
    if len(load.files.get(LEDGER, [])) == known:
        return
    recorded = spark.read.parquet(load.files[LEDGER][-1][0])
    landed = {row.source for row in recorded.where("verdict = 'ok'").select("source").distinct().collect()}
    for source, loader in LOADERS.items():
        if source in landed:
            loader(load, new.where(F.col("source") == source))
    load.commit()


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Responses that could not be loaded, with the reason: ``http_error`` or ``malformed``."""
    return read_base_table(spark, out, LEDGER).where("verdict != 'ok'")


def base_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads new responses into the job's base tables; returns every table's row count."""
    use_utc(spark)
    out = state_dir(spark, "base")
    load_base_tables(read_table(spark, root, "api_responses"), out)
    files = committed_files(spark, out)
    rows = [(source, table, sum(n for _, n in files.get(table, []))) for source, tables in TABLES.items() for table in tables]
    return spark.createDataFrame(rows, "dataset string, table_name string, rows long")
