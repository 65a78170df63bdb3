"""SparkSession setup and the shared directory for intermediate job data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

NAMESPACE_ROOT_SETTING = "spark.landlattice.namespaceRoot"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs do not require these settings."""
    builder = SparkSession.builder.appName("landlattice").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which all executors can reach.

    A single-machine session without the setting gets a temporary folder, which goes when the process ends.
    A cluster has to name one.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and f"{urlsplit(configured_dir).path.strip('./')}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir and sc.master.startswith("local"):
            temp_dir = tempfile.mkdtemp(prefix="landlattice-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        elif not current_dir:
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        return sc.getCheckpointDir()


def get_namespace_root(spark: SparkSession) -> str:
    """Return the root directory for new namespaces.

    Unlike the shared folder, it is the same for all applications with the same configuration.
    """
    return (
        spark.conf.get(NAMESPACE_ROOT_SETTING, None)
        or f"{get_shared_folder(spark).rpartition('/')[0]}/namespaces"
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
