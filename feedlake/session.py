"""Session-level helpers: shared work folders, checkpoints and sized broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a small side may have to be broadcast to every task.
# Keys are one or two 64-bit values plus a few short strings, so this bounds a
# broadcast to a few hundred megabytes at most.
DEFAULT_BROADCAST_ROWS = 2_000_000


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs, shared by every executor.

    Uses the session's ``spark.checkpoint.dir``.  A local session without one
    gets a fresh temporary folder; on a cluster the setting is required, because
    a machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="feedlake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run's outputs, never used by any earlier run."""
    return f"{work_root(spark)}/feedlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Counting is one cheap job over the small side.  Beyond the bound the frame is
    returned unchanged and the planner picks a shuffle join; adaptive execution
    still splits skewed partitions of that join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros, day = F.unix_micros(col), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
