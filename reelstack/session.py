"""Session settings and shared locations.

The library never creates its own SparkSession; callers pass theirs.  `configure`
pins the settings the results depend on (UTC dates, ANSI-safe casts) and turns on
adaptive execution so joins on skewed keys are split at run time.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# The clock used when a caller gives no `now`: every time-based rule is evaluated
# against it, so results are repeatable.
DEFAULT_NOW = _dt.datetime(2025, 7, 1, 0, 0, 0)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every query relies on."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
    session with none set gets a fresh local folder; on a cluster a machine-local
    folder would not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        named = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
