"""Where jobs put intermediate and output data.

Every job that writes (tables, exports, checkpoints) does so below the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent (a laptop or a test session) is a private temporary folder chosen and
registered as the checkpoint directory, so checkpoint() keeps working.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up when it is missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quarry-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` reliably so that later stages do not recompute it.

    Uses a reliable checkpoint in the shared folder: a lost executor cannot take
    the materialized rows with it, unlike cached or locally checkpointed data.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df):
    """Cache ``df`` (memory, spilling to disk) and compute it now.

    For intermediate results that are read more than once but whose lineage is
    short: a lost executor only means recomputing them from reliable inputs.
    """
    from pyspark import StorageLevel

    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def versions(spark: SparkSession, table_dir: str, unfinished: bool = False) -> list[int]:
    """Numbers N of the finished snapshot folders ``v=N`` under ``table_dir``, ascending.

    A folder counts once its write has left the ``_SUCCESS`` marker, so a write
    that was interrupted is never read.  With ``unfinished`` such folders are
    listed too: their numbers are taken.
    """
    if not path_exists(spark, table_dir):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()
                  and (unfinished or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{n}/_SUCCESS"))))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (any file system Hadoop knows)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
