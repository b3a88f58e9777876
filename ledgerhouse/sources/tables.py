"""The landed tables, one Parquet dataset each under a data directory."""

from pyspark.sql import DataFrame, SparkSession

PAYMENT_ROWS = "payment_rows"
FEED_FILES = "feed_files"
DENYLIST_DOCS = "denylist_docs"
BLOCKED_NAMES = "blocked_names"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read a landed table, projected to ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def payment_rows(spark, data_dir, columns=None) -> DataFrame:
    return read_table(spark, data_dir, PAYMENT_ROWS, columns)


def feed_files(spark, data_dir, columns=None) -> DataFrame:
    return read_table(spark, data_dir, FEED_FILES, columns)


def denylist_docs(spark, data_dir, columns=None) -> DataFrame:
    return read_table(spark, data_dir, DENYLIST_DOCS, columns)


def blocked_names(spark, data_dir, columns=None) -> DataFrame:
    return read_table(spark, data_dir, BLOCKED_NAMES, columns)
