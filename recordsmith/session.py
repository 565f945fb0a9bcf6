"""Session-level helpers: where tables live and where jobs may write.

Jobs that write intermediate or output tables (sinks, ledgers, topic folders,
lineage cuts) write under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be configured; only a local session without it
gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it is
    unset on a local session, a private folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="recordsmith-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared folder for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the stored copy.

    Used where a plan is read more than once and must give the same rows each
    time (sampled range boundaries) or where an iterative loop would otherwise
    grow its plan without bound.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Steps that run Python on executors (page parsing, JSON repair) pickle
    functions of this package by reference, so the workers must be able to import
    it. When the package is loaded from a source folder, it is zipped once per
    Spark application and added with ``addPyFile``, which Spark distributes to
    every executor itself (as ``--py-files`` would).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package_dir):
        archive = os.path.join(tempfile.mkdtemp(prefix="recordsmith-pkg-"), "recordsmith.zip")
        root = os.path.dirname(package_dir)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package_dir):
                if "__pycache__" in folder:
                    continue
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, root))
        sc.addPyFile(archive)
    _SHIPPED.add(app)
