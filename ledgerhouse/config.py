"""Where jobs write, and how they cut lineage.

Output goes under ``spark.ledgerhouse.output.dir`` when the session sets it, else
under the session's ``spark.sql.warehouse.dir``.  Both are shared storage on
a cluster.  Checkpoints go to the directory the cluster names in
``spark.checkpoint.dir``; only when that is unset do we pick a folder under
the output root.
"""

import datetime
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ledgerhouse.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerhouse"
    return root.rstrip("/")


def new_run_id() -> str:
    """Sortable and unique: UTC time, then a random suffix."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
