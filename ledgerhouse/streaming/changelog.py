"""A changelog sink for stateful streaming aggregations."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.sources import commit_log


def batch_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch under a commit.

    A batch already committed (a replay after a stop) is skipped.  Commit
    ids start with the zero-padded batch id, so later batches sort later.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = commit_log.commits(spark, path).where(F.col("note") == str(batch_id)).limit(1).count()
        if done:
            return
        commit_id = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        commit_log.append_rows(batch, path, commit_id)
        commit_log.commit(spark, path, commit_id, note=str(batch_id))

    return write


def current(spark: SparkSession, path: str, key_cols) -> DataFrame:
    """The latest committed row of every key."""
    rows = commit_log.read_committed(spark, path)
    w = Window.partitionBy(*key_cols).orderBy(F.col("commit_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "commit_id")
