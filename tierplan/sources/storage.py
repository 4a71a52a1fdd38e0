"""Where jobs keep intermediate and output data.

Jobs that cut lineage or write outputs of their own use the shared folder the cluster names
in ``spark.checkpoint.dir``. The setting is read from the session; only when it is unset
(a local session, as in tests) is a private folder created and set.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tierplan-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using %s for this session", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """A sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tierplan/{purpose}/{new_run_id()}"


def output_folder(spark: SparkSession, folder: str, job: str, out: str | None = None) -> str:
    """Where a job publishes its tables: ``out``, or a fixed place for this job and input folder.

    The fixed place is under the session's warehouse, not under the checkpoint folder, so a rerun
    finds and replaces what an earlier application published, and a stream its progress.
    """
    if out:
        return out.rstrip("/")
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tierplan/{job}/{source}"
