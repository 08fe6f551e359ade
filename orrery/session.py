"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or streaming state put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must name shared storage; only a local-mode session without it gets a fresh
private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
_SHIPPED: set[str] = set()


def build_session(app: str = "orrery", master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, Arrow, no UI)."""
    b = (SparkSession.builder.appName(app).master(master)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints this library writes.

    Reads ``spark.checkpoint.dir``. Without it, a local-mode session gets one
    private temporary folder per application; a cluster session must set it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        app_id = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app_id)
        if root is None:
            root = tempfile.mkdtemp(prefix="orrery-work-")
            _LOCAL_ROOTS[app_id] = root
            spark.sparkContext.setCheckpointDir(os.path.join(root, "_rdd_checkpoints"))
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one input root: reruns resume in place."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_root(spark)}/{job}/{tag}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, whatever directory the driver runs from.

    The package is zipped once per application on the driver and handed to
    ``addPyFile``, which copies it to every executor.
    """
    import shutil
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="orrery-pkg-")
    archive = shutil.make_archive(os.path.join(out, "orrery"), "zip", root_dir=os.path.dirname(pkg),
                                  base_dir=os.path.basename(pkg))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
