"""Where the library keeps durable intermediate data.

Lineage is cut with ``DataFrame.checkpoint()`` into the shared folder named
by the session's ``spark.checkpoint.dir``.  The library reads that setting;
only when it is unset does it use ``_checkpoints`` under the session's
warehouse folder, which a cluster keeps on shared storage.  It never uses a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; registers it with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wordtally-{name}-{uuid.uuid4().hex[:12]}"
