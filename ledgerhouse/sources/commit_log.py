"""Append-only tables with a commit log.

A writer appends its rows tagged with a fresh ``commit_id`` and, only when
they are fully written, appends that id to the table's ``_commits`` log.
Readers keep rows whose commit is logged.  A job stopped half-way leaves
rows that no reader sees, so running it again neither loses nor doubles
anything, and nothing is ever deleted.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)


def append_rows(df: DataFrame, table_path: str, commit_id: str, partition_by=None, folder: str = "data") -> None:
    """Append rows tagged with ``commit_id``; invisible until ``commit``."""
    writer = df.withColumn("commit_id", F.lit(commit_id)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path}/{folder}")


def commit(spark: SparkSession, table_path: str, commit_id: str, note: str = "") -> None:
    log_notes(spark, table_path, {commit_id: note})


def log_notes(spark: SparkSession, table_path: str, notes: dict) -> None:
    """Log a note for each commit id, all in one file, so that they take effect together."""
    import datetime

    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    rows = [(commit_id, now, note) for commit_id, note in sorted(notes.items())]
    spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{table_path}/_commits")


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """A JSON log, empty if there is none.

    Any other failure is raised: a log that cannot be read must not pass for an empty one.
    """
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, table_path: str) -> DataFrame:
    """Logged commits of a table; empty when the table does not exist yet."""
    return read_log(spark, f"{table_path}/_commits", _COMMIT_SCHEMA)


def read_committed(spark: SparkSession, table_path: str, schema=None, log_path: str = None) -> DataFrame:
    """Rows of committed appends only.

    ``log_path`` names the commit log when several tables share one (so a
    set of tables becomes visible together); by default a table has its own.
    The log gains a row per load; Spark broadcasts it while it is small.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    data = reader.parquet(f"{table_path}/data")
    done = commits(spark, log_path or table_path).select("commit_id").distinct()
    return data.join(done, "commit_id", "left_semi")


def exists(spark: SparkSession, table_path: str) -> bool:
    return commits(spark, table_path).limit(1).count() > 0
