"""Where jobs keep what they write: tables, checkpoints and stream state.

On a cluster every executor must reach these folders, so the root is the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private folder, made here once.  The
settings are read through ``spark.conf``, so a remote (Spark Connect)
session works as well as a classic one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Names this process's folders when the session reports no application id.
_PROCESS_ID = uuid.uuid4().hex


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, as named by ``spark.checkpoint.dir``.

    A local session without the setting falls back to its context's
    checkpoint folder, or gets a fresh folder of its own; a cluster session
    must name one.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = tempfile.mkdtemp(prefix="tablekit-")
    context.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.conf.get(_CHECKPOINT_KEY, None):
        return
    root = shared_root(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{root}/rdd-checkpoints")


def session_folder(spark: SparkSession) -> str:
    """A folder private to this Spark application inside the shared root."""
    app = spark.conf.get("spark.app.id", None) or _PROCESS_ID
    return f"{shared_root(spark)}/tablekit/{app}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name for one run of a job (the job creates it)."""
    return f"{session_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
