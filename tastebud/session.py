"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces partitions at
# run time and splits skewed join partitions (the hot product holds a large share
# of all rows); the session time zone is irrelevant to results because all
# calendar arithmetic is done on epoch seconds.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Checkpoint files of unreachable DataFrames are removed by Spark itself.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batch jobs need no web server; progress is read from logs or the event log.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tastebud", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key, None) or None
    except Exception:  # a key unknown to the SQL conf
        return None


# Private folders of local sessions that have no shared folder configured.
_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and job tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one (a test or a laptop run) gets a fresh private folder.
    """
    root = _conf_value(spark, "spark.checkpoint.dir")
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tastebud-")
        root = _LOCAL_ROOTS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return os.path.join(work_root(spark), "runs", job, uuid.uuid4().hex)
