"""Session settings and the shared working folder.

All times are UTC wall-clock values, so the session time zone is pinned to
UTC before any job runs.  Jobs that write tables, checkpoints or models use
the folder the cluster names in ``spark.checkpoint.dir``; only a local-mode
session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, enable adaptive execution, and accept JSON that repeats a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a new private folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="obsflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    base = shared_dir(spark)
    path = f"{base}/obsflow/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _fs_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def files_state(spark: SparkSession, files: list[str]) -> tuple:
    """Name, size and time of change of each file, to notice that a table has changed."""
    found = []
    for name in sorted(files):
        fs, p = _fs_path(spark, name)
        status = fs.getFileStatus(p)
        found.append((name, status.getLen(), status.getModificationTime()))
    return tuple(found)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Needed only by the few jobs that run Python inside tasks.  With a
    file-system shared folder the package is zipped there and added with
    ``addPyFile``; on cluster storage it is expected to be installed or
    passed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    folder = run_dir(spark, "pyfiles").replace("file:", "", 1)
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(folder, "obsflow"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
