"""Session settings and the shared work folder.

Jobs that write (keyed tables, reports, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared storage on a cluster, so lost executors and restarted drivers find the
data again.  A local session with no such setting gets a fresh temporary
folder, which is only ever done in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "farpoint",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the session if missing in local mode."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running farpoint jobs")
        path = tempfile.mkdtemp(prefix="farpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/farpoint/{job}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``farpoint`` importable by Python workers, for the steps that run NumPy inside tasks.

    On a cluster, ship the package with ``--py-files`` or install it on the
    executors.  In local mode the package is zipped and added to the session
    once, so workers started from any folder can import it.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.getConf().get("spark.farpoint.shipped", "") == "1":
        return
    if getattr(sc, "_farpoint_shipped", False):
        return
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="farpoint-pkg-"), "farpoint.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    sc._farpoint_shipped = True


def table(spark: SparkSession, root: str, name: str):
    """Read the named Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
