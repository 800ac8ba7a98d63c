"""Where jobs put the tables and reports they write.

Outputs live under the shared folder that the cluster names in ``spark.checkpoint.dir``, or, when none
is configured, under the catalog's warehouse folder (``spark.sql.warehouse.dir``), which is also shared
by the cluster; this module never invents a machine-local folder. A stable sub-folder per input location
keeps jobs over different inputs apart, and reruns over the same input replace their own earlier output.
"""

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def output_dir(spark: SparkSession, source: str, job: str) -> str:
    """Folder for the output of ``job`` run over the input tables at ``source``."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/agrolens/{key}/{job}"
