"""Session settings and the shared work folder.

Jobs that write (bronze loads, silver runs, streaming checkpoints) need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the running session and only set
here when the session has none (local runs and tests).
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job in this package relies on.  ANSI mode makes bad casts
# fail loudly unless ``try_cast`` is used on purpose; UTC keeps timestamps
# zoneless; AQE re-plans joins from measured stage sizes (broadcast when a side
# proves small, splits skewed partitions, coalesces tiny ones).
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "emporium",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("EMPORIUM_DRIVER_MEMORY", "8g"))
    )
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Uses the session's ``spark.checkpoint.dir``.  A local session without one
    gets a fresh local folder; on a cluster that is an error, for executors
    could not see each other's files there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="emporium-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    path = os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def utc_now() -> _dt.datetime:
    """Current UTC time as a zoneless datetime, truncated to microseconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
