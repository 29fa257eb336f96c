"""Where jobs keep their tables and intermediate folders.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Each run takes fresh, uniquely named sub-folders and
databases, so runs never collide and nothing needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and written tables (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder path under the shared folder (created by the first write)."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, name: str) -> str:
    """Create a uniquely named database located under the shared folder and return its name."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_folder(spark)}/{db}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db
