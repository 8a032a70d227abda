"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, Arrow, checkpoints removed once unused, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("STRATA_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only a local-mode
    session without one gets a fresh private temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="strata-work-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A path no earlier run used, under the shared work folder, for one job's outputs."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint in the shared work folder and return it.

    Used where a plan must not be recomputed (frozen range partitions, row ids, landed API pages)
    or where lineage would otherwise grow with each iteration. Survives executor loss.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor, once per application.

    The package is zipped on the driver and added with ``addPyFile`` (the mechanism behind
    ``--py-files``), so Arrow UDF stages work whether or not the package is installed on the
    cluster's nodes.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    bundle = os.path.join(tempfile.mkdtemp(prefix="strata-lib-"), "strata.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(bundle)
    _SHIPPED.add(sc.applicationId)
