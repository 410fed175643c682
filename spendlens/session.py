"""Where jobs put the tables, reports and checkpoints they write.

Every write goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
folder of its own, so nothing lands on a machine-local disk on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` comes first, then a folder the program itself gave
    to ``setCheckpointDir``. A local session with neither gets a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="spendlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/spendlens/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return that table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared root and return the written table.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs nothing but a second read.
    """
    return written(df, fresh_dir(df.sparkSession, name))
