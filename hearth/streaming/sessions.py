"""Activity sessions of trackers as a Structured Streaming job.

Uses Spark's own event-time machinery: a 2-hour watermark on
``last_changed`` and session windows with a 30-minute gap, in append mode,
so a session is emitted once the watermark passes its end and late fixes
are dropped (Spark reports them as ``numRowsDroppedByWatermark``). State is
checkpointed, so a restarted query resumes without double counting. The
watermark advances between micro-batches, so landing one load per file with
``maxFilesPerTrigger=1`` gives one micro-batch per load.

A fix joins a session when it is at most the gap after the previous one;
the window gap is one microsecond longer than the gap so that a fix exactly
30 minutes later still joins, and the emitted end is the last fix plus the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def session_counts(stream: DataFrame, gap_minutes: int = 30, delay_hours: int = 2) -> DataFrame:
    rows = stream.where(F.col("last_changed").isNotNull())
    rows = rows.withWatermark("last_changed", f"{delay_hours} hours")
    window = F.session_window("last_changed", f"{gap_minutes} minutes 1 microsecond")
    out = rows.groupBy("entity_id", window.alias("w")).agg(
        F.count(F.lit(1)).alias("fixes"), F.approx_count_distinct("state").alias("distinct_states"))
    return out.select("entity_id", F.col("w.start").alias("session_start"),
                      (F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                      "fixes", F.col("distinct_states").cast("bigint"))


def start_session_stream(spark: SparkSession, source_dir: str, schema, target: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = 1):
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = session_counts(reader.parquet(source_dir))
    return (out.writeStream.outputMode("append").format("parquet")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
