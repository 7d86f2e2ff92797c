"""Where jobs keep the files they make: models, staging tables, stream state.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir``.  A local-mode session without that setting gets a
fresh private folder, so tests and single-machine runs work unchanged; on a
cluster the setting is required, because a machine-local folder is not visible
to every executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job files, set up on first use.

    Without the setting, the checkpoint folder that Spark's context already has
    (or, in local mode, a new private one) serves for the whole session.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running threadsift jobs on a cluster")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="threadsift-"))
    return (root or sc.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the work root, for one job's own output."""
    return "/".join([work_root(spark), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root (one per run)."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def kept(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back: later steps see exactly these rows."""
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def content_mark(spark: SparkSession, *paths: str) -> str:
    """A short mark of the files under ``paths``: it changes when one is added, replaced or removed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(conf).listFiles(place, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


#: Files and folders that this process has written and may therefore remove.
_written: set[str] = set()


def note_written(path: str) -> None:
    """Remember ``path`` as written by this process."""
    _written.add(path)


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this process wrote it; anything older is left to its owner."""
    if path not in _written:
        return False
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _written.discard(path)
    return True


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Python UDFs are pickled by reference to their module, so every executor
    must be able to import the package.  Where it is not installed there, the
    package is zipped and shipped with ``addPyFile``; where it is, the shipped
    copy is the same code.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_threadsift_code_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="threadsift-code-"), "threadsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._threadsift_code_shipped = True
