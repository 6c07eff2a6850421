"""Where jobs keep what they write between steps.

Jobs that materialise a table or keep streaming state write below the shared
folder the cluster names in ``spark.checkpoint.dir``, so every executor sees
it and a lost executor's work can be redone from it. Each run takes a fresh
sub-folder, so reruns never read or clobber another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder.

    On a local master with no setting, a folder is created and registered so
    that tests and single-machine runs work; on a cluster the setting is
    required, because a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="orderstar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unused folder below the shared folder for one run of
    a job. Whatever writes there first creates it, on any file system."""
    return f"{shared_dir(spark)}/orderstar/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once as Parquet below the shared folder and read back.

    Later steps scan only the columns they need instead of deriving the rows
    again, and no lost executor can take them away."""
    spark = rows.sparkSession
    path = fresh_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows.checkpoint()`` in a session that may not have named a folder yet."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fresh_name(prefix: str) -> str:
    """A catalog-safe name unique to one run, for schemas of a run's tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
