"""Grows the stored transactions table's schema as bank exports bring new fields and types.

A column keeps the type it began with. Values of another type go to a column of
their own, named after both. What a column takes, which export added it and how many
values it received is kept as metadata of the column in the stored table, so the
table itself is all the state there is: one write changes rows and schema together.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.ingest import bank_export_records, valid_bank_exports
from hearth.sources.responses import as_map, json_type, snake_case
from hearth.sources.writers import current_snapshot, publish_table

TABLE = "transactions"
#: Columns that the table starts with, and what each takes.
FIRST = {"id": "text", "date": "text", "account_name": "text", "description": "text", "amount": "number", "category_name": "text"}
_STORED = {"text": "string", "number": "double", "boolean": "boolean"}


@dataclass
class Grown:
    """What a column takes and, if an export added it, which one (``added_at`` in microseconds since 1970)."""

    takes: str
    response_id: int = -1
    added_at: int = -1
    records: int = 0


def _kind(value: Column) -> Column:
    kind = json_type(value)
    return F.when(kind == "string", "text").when(kind.isin("array", "object"), "json").when(kind != "null", kind)


def _fields(records: DataFrame) -> DataFrame:
    """Per field and value type: the first record that holds it (``first``) and how many do (``n``)."""
    values = records.select("fetched_at", "response_id", "position", F.explode(as_map(F.col("rec"))).alias("field", "value"))
    values = values.select(F.struct(F.unix_micros("fetched_at").alias("at"), "response_id", "position").alias("place"), "field", _kind(F.col("value")).alias("kind"))
    return values.where("kind is not null").groupBy("field", "kind").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))


def grow(columns: dict[str, Grown], fields: list) -> dict[str, list[tuple[str, str]]]:
    """Adds to ``columns`` what ``fields`` need, in order of their first values; returns the fields and types that each column receives."""
    received: dict[str, list[tuple[str, str]]] = {}
    for field in sorted(fields, key=lambda f: (tuple(f["first"]), f["field"])):
        name, kind = snake_case(field["field"]), field["kind"]
        while name in columns and columns[name].takes != kind:
            name += f"__v_{kind}"
        column = columns.setdefault(name, Grown(kind, field["first"]["response_id"], field["first"]["at"]))
        column.records += field["n"]
        received.setdefault(name, []).append((field["field"], kind))
    return received


def _value(sources: list[tuple[str, str]], takes: str) -> Column:
    """The first of a record's fields that holds the type a column takes."""
    found = [F.try_element_at(as_map(F.col("rec")), F.lit(name)) for name, _ in sources]
    cast = [F.to_json(v) if takes == "json" else F.try_variant_get(v, "$", _STORED[takes]) for v in found]
    options = [F.when(_kind(v) == takes, c) for v, c in zip(found, cast)]
    return F.coalesce(*options, F.lit(None)).cast(_STORED.get(takes, "string"))


def stored_columns(spark: SparkSession, out: str) -> tuple[dict[str, Grown], tuple[int, int]]:
    """Columns of the stored table, and time and id of the last export applied to it."""
    path = current_snapshot(spark, out, TABLE)
    if path is None:
        return {name: Grown(takes) for name, takes in FIRST.items()}, (-1 << 63, -1 << 63)
    fields = {f.name: f.metadata for f in spark.read.parquet(path).schema}
    return {name: Grown(**m["grown"]) for name, m in fields.items()}, tuple(fields["id"]["applied"])


def evolve_transactions(responses: DataFrame, out: str) -> None:
    """Applies the valid bank exports that the table under ``out`` doesn't know yet, in order of their time and id.

    The table then holds the records of the last one, in all columns that any export
    brought. Only the names and types of fields come to the driver.
    """
    spark = responses.sparkSession
    columns, (at, last) = stored_columns(spark, out)
    time = F.unix_micros("fetched_at")
    exports = valid_bank_exports(responses).where((time > at) | (time == at) & (F.col("response_id") > last))
    newest = exports.agg(F.max(F.struct(time.alias("at"), "response_id")).alias("newest")).first().newest
    if newest is None:
        return
    received = grow(columns, _fields(bank_export_records(exports)).collect())
    records = bank_export_records(exports.where(F.col("response_id") == newest.response_id))
    marks = {name: {"grown": asdict(column)} for name, column in columns.items()}
    marks["id"]["applied"] = list(newest)
    publish_table(records.select(*[_value(received.get(name, []), column.takes).alias(name, metadata=marks[name]) for name, column in columns.items()]), out, TABLE)


def added_columns(spark: SparkSession, out: str) -> DataFrame:
    """One row per column that an export added to the stored table, from the table's own schema."""
    columns, _ = stored_columns(spark, out)
    rows = [(name, c.takes, c.response_id, c.added_at, c.records) for name, c in columns.items() if c.added_at >= 0 or c.response_id >= 0]
    log = spark.createDataFrame(rows, "column_name string, data_type string, response_id long, added_at long, records long")
    return log.withColumn("added_at", F.timestamp_micros("added_at"))
