"""Intermediate tables that outlive the executors that computed them."""

import uuid

from pyspark.sql import DataFrame

from ledgerhouse.config import checkpoint_dir


def stored(df: DataFrame, *partition_by: str, compression: str = None) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder and read back.

    Later plans start from the files: nothing is computed twice, and a lost
    executor costs only its running tasks.  The files go when the application ends.
    They are compressed as the session says, unless ``compression`` names a codec.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(path, compression=compression)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
