"""Session settings and the shared work folder.

Jobs that write (extract files, landing and stage tables, stream progress) keep their
files under the folder the cluster names in ``spark.checkpoint.dir`` (or, when that is
unset, the session's ``spark.sql.warehouse.dir``). That folder must be shared by all
executors, so a job that loses an executor can re-read what an earlier stage wrote.
The setting is read from the session; it is never replaced here.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORK_SUBDIR = "quayside"

# Settings a job of this library relies on: ANSI casts (so bad text surfaces through
# try_cast, never as silent nulls), adaptive execution for runtime re-planning of
# joins and skewed partitions, and the session time zone fixed to UTC so that
# timestamp_ntz values never shift.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app_name: str = "quayside", shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs rely on and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; without it, the session's
    table warehouse folder (``spark.sql.warehouse.dir``). That one is a local folder unless
    it is set, so name a shared one before running on a cluster."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: quayside writes its tables and extract files "
            "under that shared folder, so set it to a location every executor can reach")
    return configured.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under the shared checkpoint folder where this library keeps its files."""
    return f"{checkpoint_dir(spark)}/{WORK_SUBDIR}"


def run_id(label: str) -> str:
    """A new unique, sortable name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work root, unique to this call."""
    return f"{work_root(spark)}/{run_id(label)}"
