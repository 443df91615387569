"""Landed answers of the spreadsheet: the owned-set table, and what changed from one answer to the next."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearth.operators.merge import latest_per_key
from hearth.operators.ordered import Key, running_totals
from hearth.plans.ingest import latest_order, sheet_records
from hearth.plans.task_history import plain_value
from hearth.sources.responses import as_array, field, json_type, quarantined, usable
from hearth.sources.writers import current_snapshot, publish_table, read_published

# Executors get this module's helpers by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OWNED = "owned_sets"
VERSIONS = "owned_set_versions"
QUARANTINE = "quarantine"
ORDER = ["fetched_at", "response_id", "position"]


def _number_text(value: Column) -> Column:
    """A JSON number in plain decimal, without an exponent or closing zeros."""
    text = field(value, "$", "string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.rlike(r"^-?[0-9]+$"), text).otherwise(F.coalesce(plain, text))


def owned_set_records(responses: DataFrame) -> DataFrame:
    """The latest record of each id in the Sets sheet, typed, with the answer and position it comes from.

    Fields that a record lacks are null, also if an older version had them.
    """
    latest = latest_per_key(sheet_records(responses).where("_tables_id = 'Sets'"), ["id"], latest_order())

    def value(name: str) -> tuple[Column, Column]:
        v = F.try_variant_get("fields", f"$.{name}", "variant")
        return v, json_type(v)

    (number, number_type), (bought, bought_type), (price, price_type) = map(value, ("set_number", "bought", "price"))
    typed = field(price, "$", "string")
    return latest.select(
        "id",
        F.when(number_type == "string", field(number, "$", "string")).when(number_type == "number", _number_text(number)).alias("fields__set_number"),
        F.when(bought_type == "number", field(bought, "$", "double").try_cast("timestamp")).alias("fields__bought"),
        F.when(price_type == "number", field(price, "$", "double")).when(
            (price_type == "string") & typed.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), typed.try_cast("double")).alias("fields__price"),
        "_tables_id", *ORDER)


def load_owned_sets(responses: DataFrame, out: str) -> DataFrame:
    """Upserts the Sets sheet into the owned-set table under ``out`` and returns the table.

    Records that later answers lack stay. The answer of each record is stored beside
    the table, so loads may come in any order, or twice, and end in the same table.
    Answers that can't be used are listed in ``quarantine``.
    """
    spark = responses.sparkSession
    records = owned_set_records(responses)
    if current_snapshot(spark, out, VERSIONS):
        records = latest_per_key(read_published(spark, out, VERSIONS).unionByName(records), ["id"], latest_order())
    publish_table(records, out, VERSIONS)
    publish_table(read_published(spark, out, VERSIONS).drop(*ORDER), out, OWNED)
    bad = quarantined(responses, "spreadsheet")
    if current_snapshot(spark, out, QUARANTINE):
        bad = read_published(spark, out, QUARANTINE).unionByName(bad).dropDuplicates(["response_id"])
    publish_table(bad, out, QUARANTINE)
    return read_published(spark, out, OWNED)


def plain_fields(text: str | None) -> str:
    """A record's fields as a JSON object of texts that are equal where the parsed values are; nulls are left out."""
    fields = plain_value(json.loads(text)) if text else None
    return json.dumps({k: json.dumps(v, sort_keys=True) for k, v in fields.items()} if isinstance(fields, dict) else {})


@F.arrow_udf(StringType())
def _plain_fields(records: pa.Array) -> pa.Array:
    return pa.array([plain_fields(r) for r in records.to_pylist()], pa.string())


def sheet_change_log(responses: DataFrame) -> DataFrame:
    """One row per record that an answer adds, changes or removes, compared with the sheet's previous answer.

    ``request_key`` names the sheet, and its first answer is compared with an empty one.
    Values compare as parsed JSON, and a missing field equals null. Applying a sheet's
    rows in order gives the ids of its latest answer.

    Answers are numbered per sheet, and each record is then joined with the same record
    of the answer before, so no task reads a sheet's whole history.
    """
    answers = usable(responses, "spreadsheet", "records").withColumn("records", as_array(F.try_variant_get("doc", "$.records", "variant"))).where("records is not null")
    numbered = running_totals(answers.select("request_key", "response_id", "fetched_at"), [Key("fetched_at"), Key("response_id")],
                              [(F.date_trunc("day", "fetched_at"), True)], partition_by=["request_key"], row_number="answer")
    listed = answers.select("response_id", F.posexplode("records").alias("position", "record")).select(
        "response_id", "position", field(F.col("record"), "$.id", "bigint").alias("id"), F.to_json(F.try_variant_get("record", "$.fields", "variant")).alias("fields"))
    records = latest_per_key(listed, ["response_id", "id"], [F.col("position")]).select(
        "response_id", "id", F.from_json(_plain_fields("fields"), "map<string,string>").alias("fields"))
    now = records.join(numbered, "response_id").select("request_key", "answer", "id", "fields")
    before = now.select(F.col("request_key").alias("_key"), (F.col("answer") + 1).alias("_answer"), F.col("id").alias("_id"), F.col("fields").alias("_fields"))
    met = now.join(before, (F.col("request_key") == F.col("_key")) & (F.col("answer") == F.col("_answer")) & F.col("id").eqNullSafe(F.col("_id")), "full")
    names = F.array_union(F.map_keys("fields"), F.map_keys("_fields"))
    differing = F.sort_array(F.filter(names, lambda n: ~F.try_element_at("fields", n).eqNullSafe(F.try_element_at("_fields", n))))
    change = F.when(F.col("_key").isNull(), "added").when(F.col("request_key").isNull(), "removed").otherwise("changed")
    changes = met.select(F.coalesce("request_key", "_key").alias("request_key"), F.coalesce("answer", "_answer").alias("answer"), F.coalesce("id", "_id").alias("id"),
                         change.alias("change"), differing.alias("changed_fields")).where("change != 'changed' or size(changed_fields) > 0")
    # Records of the latest answer have no answer after them and drop out here.
    return changes.join(numbered, ["request_key", "answer"]).select(
        "request_key", "response_id", "id", F.col("fetched_at").alias("changed_at"), "change", F.when(F.col("change") == "changed", F.col("changed_fields")).alias("changed_fields"))
