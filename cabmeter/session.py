"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Trip times are instants; dates, months and hours are all derived in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str = "cabmeter", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect.

    AQE is on so that shuffle partitions coalesce and skewed join partitions
    are split at run time; the UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Shared folder for written tables, sinks and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a
    shared file system every executor can reach).  Only when the session has
    none, as in local runs and tests, a fresh local folder is made and set as
    the checkpoint folder.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="cabmeter-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (local mode only)", base)
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the workspace for one run of one job."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs with Python stages (batch scoring, paged API reads) need it.  When
    the package is already installed on the workers (a wheel, a
    ``--py-files`` archive) nothing is done; otherwise it is zipped once
    per application into the workspace and added with ``addPyFile``.
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive_base = f"{workspace(spark)}/pyfiles-{uuid.uuid4().hex[:8]}/cabmeter"
    if archive_base.startswith("file:"):
        archive_base = archive_base[len("file:"):]
    os.makedirs(os.path.dirname(archive_base), exist_ok=True)
    archive = shutil.make_archive(archive_base, "zip", root_dir=root, base_dir="cabmeter")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
