"""Session-level helpers: shared work folders and unique names.

On a cluster the shared folder for lineage cuts and streaming state is the one
the cluster names in ``spark.checkpoint.dir``. It is read from the session; a
folder under the warehouse is configured only when the session has none (as in
local test sessions).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def unique_suffix() -> str:
    """Short random suffix for names that must not collide between runs."""
    return uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configuring one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir() is not None:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/dockflow/{purpose}-{unique_suffix()}"


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh database in the session's warehouse and return its name.

    Jobs that write catalog tables take a database argument; when none is given
    they write into a database of their own so reruns never collide.
    """
    name = f"dockflow_{purpose}_{unique_suffix()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name
