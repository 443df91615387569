"""Tracker history appended as a stream, one load after another, with an inclusive cursor.

The cursor lives in the target table itself: before each micro-batch the
highest cursor of each load already appended is read back from it, so no second
store can fall out of step, and a load split over batches stays whole. A micro-batch may carry several loads; they are applied in
``_loaded_at`` order with the rule of :mod:`hearth.plans.tracking`. Each
batch writes to its own ``batch_id=<n>`` folder with overwrite, and the
cursor is read from earlier batches only, so a batch replayed after a crash
rewrites exactly the same rows: a restart neither loses nor repeats data.
Dropped late rows go to a side table for reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.tracking import KEY, classify_rows, cursor, first_per_key
from hearth.sources.writers import path_exists


def _earlier(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, target):
        return None
    df = spark.read.parquet(target)
    return df.where(F.col("batch_id") < batch_id).drop("batch_id")


def append_batch(batch: DataFrame, batch_id: int, target: str, late_target: str) -> None:
    """Applies one micro-batch of tracker states to ``target`` (see module docs)."""
    spark = batch.sparkSession
    columns = batch.columns
    earlier = _earlier(spark, target, batch_id)
    rows = classify_rows(batch, earlier)
    kept = first_per_key(rows.where(~F.col("_late")), columns + ["_cursor"])
    if earlier is not None:
        lowest = kept.agg(F.min("_cursor")).first()[0]
        boundary = (earlier.where(cursor(earlier) >= F.lit(lowest).cast("timestamp"))
                    .select(*[F.col(k).alias(f"_b_{k}") for k in ("entity_id", "last_changed")],
                            cursor(earlier).alias("_b__cursor")))
        cond = None
        for k in KEY:
            c = kept[k].eqNullSafe(boundary[f"_b_{k}"])
            cond = c if cond is None else cond & c
        kept = kept.join(boundary, cond, "left_anti")
    kept.select(*columns).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    late = rows.where(F.col("_late")).select(*columns, F.col("_prior_max").alias("cursor_max"))
    late.write.mode("overwrite").parquet(f"{late_target}/batch_id={batch_id}")


def start_append_stream(spark: SparkSession, source_dir: str, schema, target: str, late_target: str,
                        checkpoint: str, file_glob: str | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Starts the append stream over Parquet files landing in ``source_dir``; returns the query."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: append_batch(df, bid, target, late_target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("batch_id")
