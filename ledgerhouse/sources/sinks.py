"""Writing tables and exports.

Tables are written as immutable snapshots: every run writes a new folder
named by its run id and then records it in an append-only ``_runs`` log
beside the snapshots.  Readers take the latest recorded snapshot, so a
rebuild replaces earlier output for every reader without deleting anything,
and a run that stops half-way is simply never recorded.

The snapshot of a partitioned table may be made of partition folders of
several runs, so that a run that changes a few months writes only those.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.sources.commit_log import read_log

_RUNS = "_runs"
_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def snapshot_path(root: str, table: str, run_id: str) -> str:
    return f"{root}/{table}/run={run_id}"


def write_snapshot(df: DataFrame, root: str, table: str, run_id: str, partition_by=None, fmt="parquet", compression=None) -> str:
    """Write ``df`` as a new snapshot of ``table``, compressed as the session says or by the named codec; returns its path."""
    path = snapshot_path(root, table, run_id)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    return path


def commit_snapshots(spark: SparkSession, root: str, run_id: str, paths: dict) -> None:
    """Record the snapshots of one run, a path or a list of partition folders each; from now on they are the current tables."""
    rows = [(run_id, table, p) for table, path in sorted(paths.items()) for p in ([path] if isinstance(path, str) else path)]
    spark.createDataFrame(rows, _RUN_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{_RUNS}")


def latest_snapshot(spark: SparkSession, root: str, table: str):
    """Path of the latest committed snapshot of ``table``, or None."""
    row = read_log(spark, f"{root}/{_RUNS}", _RUN_SCHEMA).where(F.col("table") == table).agg(F.max_by("path", "run_id").alias("p")).first()
    return row["p"] if row else None


def latest_folders(spark: SparkSession, root: str, table: str) -> list:
    """All folders of the latest committed snapshot of ``table``; empty if there is none."""
    runs = read_log(spark, f"{root}/{_RUNS}", _RUN_SCHEMA).where(F.col("table") == table).groupBy("run_id").agg(F.collect_list("path").alias("paths"))
    row = runs.orderBy(F.desc("run_id")).limit(1).first()
    return sorted(row["paths"]) if row else []


def read_folders(spark: SparkSession, folders, schema: str, partition: str) -> DataFrame:
    """The rows of a snapshot's folders, whole runs or folders of single ``partition`` values."""
    runs = {}
    for folder in [folders] if isinstance(folders, str) else folders:
        runs.setdefault(folder.split(f"/{partition}=")[0], []).append(folder)
    frames = [spark.read.schema(schema).option("basePath", run).parquet(*some) for run, some in sorted(runs.items())]
    return reduce(DataFrame.unionByName, frames)


def partition_folders(spark: SparkSession, folders, schema: str, partition: str) -> dict:
    """{partition value: folder} of a snapshot, a folder for each value."""
    found = {}
    for folder in folders:
        values = read_folders(spark, folder, schema, partition).select(partition).distinct().collect()
        for value in (row[0] for row in values):
            name = f"/{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            found[value] = folder if folder.endswith(name) else folder + name
    return found


def export_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row, one-column DataFrame of JSON text as a text file."""
    df.coalesce(1).write.mode("errorifexists").text(path)


# CSV options that keep text exact: doubled quotes, spaces kept, NULL as an
# empty field and empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


# A quoted empty field ("") is empty text and an unquoted one is NULL.  Spark
# maps both to NULL when they equal ``nullValue``, so quoted empties are read
# as this private-use character first and turned back into empty text.
EMPTY_TEXT = "\ue000"


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the empty-text marker back into empty text in every string column."""
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv(spark: SparkSession, paths, schema=None, encoding: str = "UTF-8", file_name_col: str = None) -> DataFrame:
    """Read CSV written with a header, keeping spaces, quotes, line breaks, empty text and NULL apart.

    ``file_name_col`` adds the name of the file each line came from, unless
    a column of that name already comes from the folder layout.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("encoding", encoding).option("emptyValue", EMPTY_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.csv(paths)
    if file_name_col and file_name_col not in raw.columns:
        raw = raw.withColumn(file_name_col, F.col("_metadata.file_name"))
    return restore_empty_text(raw)


def export_csv(df: DataFrame, path: str, order_by) -> None:
    """Write ``df`` sorted by ``order_by`` as CSV with a header.

    The sort range-partitions the rows, so part files in name order hold the
    report in order; each part carries the header line.
    """
    df.orderBy(*order_by).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
