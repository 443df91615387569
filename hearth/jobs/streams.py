"""Stream jobs over the landed tracker history under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearth.plans.location import with_current_address
from hearth.session import state_dir, use_utc
from hearth.sources.tables import read_table, table_path
from hearth.streaming.latest_positions import read_latest, start_latest_positions_stream
from hearth.streaming.tracker_append import read_appended, start_append_stream


def _stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, StructType]:
    """Path and schema of a landed table for a stream; as a pattern, the path stands for one file as well as for a folder of files."""
    path = table_path(root, name)
    return path[:-1] + f"[{path[-1]}]", spark.read.parquet(path).schema


def latest_tracker_positions(spark: SparkSession, root: str) -> DataFrame:
    """Streams new ``device_states`` into the table of each tracker's latest state and position; returns it with addresses."""
    use_utc(spark)
    path, schema = _stream_source(spark, root, "device_states")
    run = state_dir(spark, "latest-positions")
    start_latest_positions_stream(spark, path, schema, run, f"{run}/checkpoint").awaitTermination()
    return with_current_address(read_latest(spark, run), read_table(spark, root, "address_lookups"))


def device_states_incremental_append(spark: SparkSession, root: str) -> DataFrame:
    """Streams ``device_states`` through the inclusive-cursor append into the job's target; returns it."""
    use_utc(spark)
    path, schema = _stream_source(spark, root, "device_states")
    run = state_dir(spark, "tracker-append")
    query = start_append_stream(spark, path, schema, f"{run}/states", f"{run}/late", f"{run}/checkpoint")
    query.awaitTermination()
    return read_appended(spark, f"{run}/states")
