"""Where jobs keep their outputs, models and stream checkpoints.

Jobs that must write (landing folders, models, checkpoints) take explicit
paths. The table-level entry points, which only get a session and the input
folder, put their outputs under the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``. Only a session on a single machine may leave
that unset; it gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own scratch folder is shared by all
        # of its executor threads.
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by all executors"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/postmood/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) filesystem."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def version(spark: SparkSession, path: str) -> tuple:
    """The files at ``path`` with their sizes and times: equal as long as
    nothing there was written anew."""
    fs, p = _fs(spark, path)
    return tuple((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS``
    marker is present). A folder left by a stopped write has no marker."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker into ``folder`` (for outputs, such as
    saved models, whose writer leaves none)."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(p, True).close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet. It is renamed to its
    place when complete, so readers never see half of it."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    _, unfinished = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"could not write {path}")
