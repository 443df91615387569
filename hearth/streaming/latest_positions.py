"""One stored row per tracker with its current state and last known position, kept by a stream.

A row of the table is the greatest of everything the tracker reported, in an order
that begins with the time of change. The greatest of two parts is the greatest of
all, so late and repeated rows change nothing, and neither does a micro-batch that
runs again after a crash: each batch is merged into the current snapshot, and the
result is published as a new one (see :mod:`hearth.sources.writers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearth.plans.location import LAT, LON
from hearth.sources.writers import current_snapshot, publish_table, read_published

TABLE = "latest_positions"


def latest_of(states: DataFrame) -> DataFrame:
    """Per tracker, the newest row's times and state (``newest``) and those of the newest row with both coordinates (``placed``)."""
    times = ["last_changed", "last_updated", "_loaded_at"]
    placed = F.when(F.col(LAT).isNotNull() & F.col(LON).isNotNull(), F.struct(*times, F.col(LAT).alias("latitude"), F.col(LON).alias("longitude")))
    rows = states.where("last_changed is not null")
    return rows.groupBy("entity_id").agg(F.max(F.struct(*times, "state")).alias("newest"), F.max(placed).alias("placed"))


def merge_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    rows = latest_of(batch)
    stored = current_snapshot(batch.sparkSession, out, TABLE)
    if stored is not None:
        rows = batch.sparkSession.read.parquet(stored).unionByName(rows).groupBy("entity_id").agg(F.max("newest").alias("newest"), F.max("placed").alias("placed"))
    publish_table(rows, out, TABLE)


def start_latest_positions_stream(spark: SparkSession, source_dir: str, schema: StructType, out: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merges Parquet files of tracker states that land in ``source_dir`` into the table under ``out``; returns the query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_dir).writeStream.foreachBatch(lambda batch, number: merge_batch(batch, number, out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """The stored table, one row per tracker: state and time of its newest row, coordinates and time of its last known position."""
    rows = read_published(spark, out, TABLE)
    return rows.select("entity_id", "newest.state", "newest.last_changed", "placed.latitude", "placed.longitude", F.col("placed.last_changed").alias("position_at"))
