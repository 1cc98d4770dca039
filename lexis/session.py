"""Session set-up and the shared folder where jobs keep intermediate tables.

Jobs that must cut lineage or materialise a result write under the folder named
by the session's ``spark.checkpoint.dir`` setting, which a cluster points at
shared storage. Only when the setting is absent (a laptop or a unit test) is a
fresh local folder made and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and splits skewed
# join partitions, which protects every join on ``term`` from the hot term.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None,
    app_name: str = "lexis",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings these jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(ADAPTIVE_SETTINGS)
    settings.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); when
    neither is set, a new local folder is made and registered as the checkpoint
    folder, which is only right on a single machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="lexis-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/lexis-{label}-{uuid.uuid4().hex[:12]}"
