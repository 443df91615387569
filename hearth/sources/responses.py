"""Landed API responses: dedupe, validate and parse JSON bodies on the executors.

Bodies are parsed once into Spark's VARIANT type, which keeps any JSON shape
(lists of lists, objects, mixed arrays) without a fixed schema and lets the
loaders pick fields with ``variant_get``. A body that is cut off or is an
HTML error page doesn't parse and is quarantined, never loaded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; a response landed twice is an exact copy."""
    return responses.dropDuplicates(["response_id"])


def strip_bom(body: Column) -> Column:
    """The body without one leading UTF-8 byte-order mark."""
    return F.when(body.startswith(BOM), F.substring(body, 2, 1 << 30)).otherwise(body)


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT, NULL when the body is not one complete JSON value) and ``verdict``."""
    # Objects may repeat a key; the last one counts.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores text after a value. Inside brackets and inside an object, such text
    # makes another element or an error, so a body that is one value in both is complete.
    body = strip_bom(F.col("body"))
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    single = (F.size(as_array(listed)) == 1) & named.isNotNull()
    out = responses.withColumn("doc", F.when(single, F.try_variant_get(listed, "$[0]", "variant")))
    verdict = (F.when(F.col("status") != 200, "http_error")
               .when(F.col("doc").isNull(), "malformed")
               .otherwise("ok"))
    return out.withColumn("verdict", verdict)


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its verdict: ``ok``, ``http_error`` or ``malformed``."""
    parsed = with_parsed_body(unique_responses(responses))
    return parsed.select("response_id", "source", "resource", "status",
                         F.char_length("body").cast("bigint").alias("body_chars"), "verdict")


def usable(responses: DataFrame, source: str, resource: str | None = None) -> DataFrame:
    """Valid responses of one source (and resource), deduplicated, with the parsed ``doc``."""
    rows = responses.where(F.col("source") == source)
    if resource is not None:
        rows = rows.where(F.col("resource") == resource)
    return with_parsed_body(unique_responses(rows)).where(F.col("verdict") == "ok")


def quarantined(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Responses that must not be loaded, with their verdict."""
    rows = responses if source is None else responses.where(F.col("source") == source)
    parsed = with_parsed_body(unique_responses(rows))
    return parsed.where(F.col("verdict") != "ok").select(
        "response_id", "source", "resource", "request_key", "fetched_at", "status", "verdict")


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT value: number, string, boolean, null, array or object."""
    schema = F.schema_of_variant(v)
    return (F.when(schema == "VOID", "null")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .otherwise("number"))


def is_array(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("ARRAY")


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def as_array(v: Column) -> Column:
    """The elements of a JSON array; NULL for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_map(v: Column) -> Column:
    """The fields of a JSON object; NULL for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def field(v: Column, path: str, type_: str) -> Column:
    """A field of a VARIANT as ``type_``; NULL when absent, JSON null or not convertible."""
    return F.try_variant_get(v, path, type_)


_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Column name for a JSON field: ``AccountName`` to ``account_name``, ``højde`` to ``h_jde``.

    Letters outside ASCII and any other symbol become ``_``.
    """
    s = _CAMEL.sub("_", name).lower()
    s = re.sub(r"[^a-z0-9_]", "_", s)
    return s
