"""Task-manager sync responses merged as a stream, resumable after a restart.

Each micro-batch of landed responses is merged into one table per entity:
the batch's records are reduced to the last applied record per (entity, id)
and upserted over the current snapshot, which is then published as a new
snapshot (see :mod:`hearth.sources.writers`). Because the merge keeps the
record with the latest (fetch time, response id, position), applying the
responses one batch at a time or all at once gives the same table, and a
replayed batch changes nothing. The next sync token per entity is kept in
its own published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.merge import latest_per_key
from hearth.plans.ingest import task_records, task_sync_tokens
from hearth.sources.writers import current_snapshot, publish_table

ORDER = ["fetched_at", "response_id", "position"]


def merge_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    new = task_records(batch).select("entity", "id", F.to_json("rec").alias("record"), "sync_token",
                                     *ORDER)
    current = current_snapshot(spark, out, "task_records")
    if current is not None:
        new = spark.read.parquet(current).unionByName(new)
    merged = latest_per_key(new, ["entity", "id"], [F.col(c) for c in ORDER])
    publish_table(merged, out, "task_records")
    tokens = task_sync_tokens(batch)
    seen = current_snapshot(spark, out, "sync_tokens")
    if seen is not None:
        tokens = spark.read.parquet(seen).unionByName(tokens.withColumn("_at", F.lit(batch_id)))
    else:
        tokens = tokens.withColumn("_at", F.lit(batch_id))
    latest = tokens.groupBy("entity").agg(F.max_by("next_sync_token", "_at").alias("next_sync_token"),
                                          F.max("_at").alias("_at"))
    publish_table(latest, out, "sync_tokens")


def start_task_sync_stream(spark: SparkSession, source_dir: str, schema, out: str, checkpoint: str,
                           file_glob: str | None = None):
    """Starts the merge stream over landed response files; returns the query."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return (reader.parquet(source_dir).writeStream
            .foreachBatch(lambda df, bid: merge_batch(df, bid, out))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
