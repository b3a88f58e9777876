"""Bringing tables stored by earlier versions of the ledger up to the current columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id
from ledgerhouse.sources import sinks

#: The clean columns in the order in which they joined the ledger, with their declared types.
CLEAN_COLUMNS = {
    "clean_date": "date",
    "clean_amount": "decimal(18,2)",
    "clean_supplier": "string",
    "clean_dept": "string",
    "clean_expense_type": "string",
    "clean_expense_area": "string",
}


def ensure_columns(df: DataFrame, columns: dict) -> DataFrame:
    """``df`` with the columns it lacks, typed and NULL in every row; columns that it has stay as they are.

    Names are compared as Spark resolves them, without regard to case.
    """
    present = {c.lower() for c in df.columns}
    return df.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in columns.items() if name.lower() not in present])


def upgrade_tables(spark: SparkSession, root: str, names: list, columns: dict = None) -> dict:
    """Write a new snapshot of each stored table that lacks some of ``columns``; all become current together.

    Tables that have every column are not written.  Returns the current folders by table name.
    """
    columns, run_id, written, current = columns or CLEAN_COLUMNS, new_run_id(), {}, {}
    for name in names:
        folders = sinks.latest_folders(spark, root, name)
        if not folders:
            raise FileNotFoundError(f"no committed table {name} under {root}")
        table = spark.read.parquet(*folders)
        upgraded = ensure_columns(table, columns)
        if upgraded.columns != table.columns:
            written[name] = sinks.write_snapshot(upgraded, root, name, run_id)
        current[name] = [written[name]] if name in written else folders
    if written:
        sinks.commit_snapshots(spark, root, run_id, written)
    return current


def upgraded_ledger(spark: SparkSession, root: str, names: list, columns: list) -> DataFrame:
    """The rows of all named tables together, after they were brought up to the current columns."""
    tables = [spark.read.parquet(*folders).select(*columns) for folders in upgrade_tables(spark, root, names).values()]
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole
