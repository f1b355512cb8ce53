"""Session settings and the shared work folder of a run.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), never to
a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the audit relies on: adaptive execution for runtime join choice and
# skew splitting, and UTC for everything rendered as text.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "auditlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the audit needs a shared work folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context checkpoints into the shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared work folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "auditlake-runs", f"{name}-{uuid.uuid4().hex[:12]}")
