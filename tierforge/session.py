"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that cut lineage, stage layers or keep streaming progress write under
the folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent and Spark runs in local mode (tests, a laptop) does the
library create a private folder for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "tierforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session tuned for this workload; on a cluster pass the cluster's master."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging and streaming state.

    Read from ``spark.checkpoint.dir``; when unset in local mode a private
    temporary folder is created and registered for this session.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = _LOCAL_ROOTS.get(id(sc))
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="tierforge-")
        _LOCAL_ROOTS[id(sc)] = path
        sc.setCheckpointDir(path)
    return path.rstrip("/")


# Private work folders created for local sessions that name no checkpoint folder.
_LOCAL_ROOTS: dict[int, str] = {}


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def kept(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to the work folder and read back."""
    path = run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str | None:
    """The local file system path of a ``file:`` or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
