"""Where jobs keep the tables they write.

Jobs that write (loads, quarantines, saved results, stream state) put their
output under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own, so
tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
            "for the tables it writes"
        )
    root = tempfile.mkdtemp(prefix="clickscope-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one written table."""
    return f"{shared_root(spark)}/clickscope/{name}-{uuid.uuid4().hex}"
