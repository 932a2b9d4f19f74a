"""Session settings and shared folders used by the jobs.

The jobs never pick a machine-local folder on a cluster: lineage cuts,
checkpoints and stored models go under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_AS_OF = "2020-01-01 00:00:00"

# Execution settings the jobs rely on: adaptive execution re-plans joins from
# measured sizes and splits skewed join partitions (one business can hold a
# large share of all ratings).  Static broadcasts are left to explicit,
# size-checked hints, so a compressed-file estimate never decides them.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the execution settings the jobs are tuned for."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of the session, for stored models and job outputs.

    This is ``spark.checkpoint.dir`` as configured (Spark keeps its own
    lineage checkpoints in a per-application folder inside it), else the
    folder already set on the context.  When neither is set and the session
    runs in local mode, a fresh scratch folder is created and registered; on
    a cluster that is an error.  Lineage checkpoints are always enabled on
    return.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        scratch = tempfile.mkdtemp(prefix="ratecast-ckpt-")
        sc.setCheckpointDir(scratch)
        return scratch
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint folder for one run's output."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def file_system(folder: str):
    """pyarrow's file system of a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def as_of_seconds(as_of: str | datetime) -> float:
    """Seconds since the epoch of an as-of time given in UTC."""
    if isinstance(as_of, datetime):
        moment = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    else:
        moment = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    return moment.timestamp()
