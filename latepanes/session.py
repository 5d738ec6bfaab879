"""Session settings the jobs rely on, and where jobs keep intermediate data.

All time logic in this package works on UTC instants, and window bounds are
printed as UTC text, so every job pins the session time zone to UTC.

Intermediate tables, stream checkpoints and sinks created by a job live under
the shared folder the cluster names in ``spark.checkpoint.dir``.  A local
session without that setting gets a fresh temporary folder (one machine, so a
local folder is shared by every task); a cluster session without it is an
error, because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (window bounds are UTC text)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder);
    set only when unset, and only for a local session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; a cluster job needs a shared folder "
                "for checkpoints and intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="latepanes-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the scratch root; Spark's writers create it."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [status.getPath().getName() for status in found if status.isDirectory()]


_SHIPPED_KEY = "latepanes.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whose functions are
    pickled by module reference.

    The package is zipped once per session and handed to ``addPyFile``, which
    serves it from the submitting process to every executor.  A deployment that
    installs the package on every executor can skip this by setting
    ``latepanes.package.shipped=true``.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import latepanes

    package_dir = os.path.dirname(os.path.abspath(latepanes.__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="latepanes-package-"), "latepanes"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir="latepanes",
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
