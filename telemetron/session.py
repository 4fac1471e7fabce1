"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar buckets (``date_trunc``), HTTP dates and local-zone shifts are
    all evaluated in the session zone; the whole library states its times
    in UTC, so jobs call this before they build a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without that setting gets a fresh
    temporary folder; on a cluster the setting must name shared storage,
    because a machine-local folder would be invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except NotImplementedError:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach") from None
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="telemetron-"))
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/telemetron/{name}-{uuid.uuid4().hex[:12]}"
