"""Every version of each task-manager record with the time it was valid.

Records are compared by a digest of their parsed content, so only narrow rows are
ordered. The order is split by day (see :mod:`hearth.operators.ordered`): a record
that changes all the time doesn't end up in one task.
"""

from __future__ import annotations

import hashlib
import json
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearth.operators.merge import latest_per_key
from hearth.operators.ordered import Key, previous_row, running_totals
from hearth.plans.ingest import task_records
from hearth.sources.responses import field

# Executors get this module's helpers by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_value(value: Any) -> Any:
    """The value with nulls left out of objects and whole numbers in one form."""
    if isinstance(value, dict):
        return {k: plain_value(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [plain_value(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def content_digest(text: str | None) -> str | None:
    """Equal for JSON objects that differ only in key order, white space, null fields or their sync token."""
    if text is None:
        return None
    record = plain_value(json.loads(text))
    if isinstance(record, dict):
        record.pop("sync_token", None)
    return hashlib.sha256(json.dumps(record, sort_keys=True).encode()).hexdigest()


@F.arrow_udf(StringType())
def _digest(records: pa.Array) -> pa.Array:
    return pa.array([content_digest(r) for r in records.to_pylist()], pa.string())


def task_record_history(responses: DataFrame) -> DataFrame:
    """One row per version of a record, numbered from 1 per entity and id.

    A response starts a version if it brings a new record or other content than the
    current one. ``valid_to`` is when the next version came, null for the current one;
    a record that later responses leave out stays current.
    """
    key = ["entity", "id"]
    records = latest_per_key(task_records(responses), [*key, "response_id"], [F.col("position")])
    rows = records.select(*key, "fetched_at", "response_id", field(F.col("rec"), "$.name", "string").alias("name"),
                          field(F.col("rec"), "$.is_deleted", "boolean").alias("is_deleted"), _digest(F.to_json("rec")).alias("content"))
    order, day = [Key("fetched_at"), Key("response_id")], [(F.date_trunc("day", "fetched_at"), True)]
    rows = previous_row(rows, order, day, {"before": "content"}, partition_by=key)
    versions = running_totals(rows.where(~F.col("content").eqNullSafe(F.col("before"))).drop("content", "before"), order, day, partition_by=key, row_number="version")
    following = versions.select(*[F.col(k).alias(f"_{k}") for k in key], (F.col("version") - 1).alias("_version"), F.col("fetched_at").alias("valid_to"))
    same = F.col("version") == F.col("_version")
    for k in key:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return versions.join(following, same, "left").select(*key, "version", F.col("fetched_at").alias("valid_from"), "valid_to", "name", "is_deleted", "response_id")
