"""Where jobs write: fresh folders under the cluster's shared checkpoint directory.

Jobs delete only folders they created themselves in the same process, and
`delete_own` refuses any other path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CREATED: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, which every executor can reach.

    When it is unset and Spark runs in local mode, where the driver's disk is
    the only disk, a new temporary folder is taken as the checkpoint folder.
    On a cluster an unset folder is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/trendlake/{purpose}-{uuid.uuid4().hex}"
    _CREATED.add(path)
    return path


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to a new folder under the shared root and read it back.

    A step that several others read is computed once, and its readers need not
    compute it again when an executor is lost.
    """
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _plain(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def created_here(path: str) -> bool:
    """Whether `path` lies in a folder that this process created with `fresh_folder`."""
    target = _plain(path.rstrip("/"))
    return any(target == _plain(own) or target.startswith(_plain(own) + "/") for own in _CREATED)


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder inside one that this process created; refuse anything else."""
    if not created_here(path):
        raise PermissionError(f"refusing to delete {path}: not created by this run")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hpath, True))
