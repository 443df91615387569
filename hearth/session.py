"""Session-level settings every job relies on.

Jobs never build their own SparkSession; they take the caller's and only pin
what changes results (the UTC session zone) or where they store state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "hearth.warehouse.dir"
STATE_CONF = "hearth.state.dir"


def use_utc(spark: SparkSession) -> None:
    """Dates and wall-clock keys are derived in UTC, as the loads store them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Folder where published tables live.

    ``hearth.warehouse.dir`` wins; otherwise the session's own
    ``spark.sql.warehouse.dir`` (shared storage on a cluster).
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/hearth"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets one under the warehouse root. On a
    cluster that could be a disk of one machine, so it is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = warehouse_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(root: str, label: str) -> str:
    """A folder name no earlier run has used, for one run's state or output."""
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, job: str) -> str:
    """Folder where an incremental job keeps its tables and its progress.

    With ``hearth.state.dir`` set, each run of a job goes on where the last one
    stopped. Without it, every run starts anew in a folder beside the checkpoints.
    """
    root = spark.conf.get(STATE_CONF, None)
    return f"{root.rstrip('/')}/{job}" if root else fresh_dir(checkpoint_root(spark), job)
