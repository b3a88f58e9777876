"""Staging: monthly files to aligned text lines, blank lines, typing and re-sent files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.functions.parsing import parse_amount, parse_payment_date
from ledgerhouse.operators import cleaning
from ledgerhouse.schemas import PAYMENT_ROW_COLUMNS, STAGING_COLUMNS
from ledgerhouse.sources import commit_log, sinks, tables
from ledgerhouse.sources.csv_files import read_monthly_files


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines minus those whose department, entity, expense type, supplier and amount are all NULL."""
    return cleaning.drop_blank_rows(tables.payment_rows(spark, data_dir, PAYMENT_ROW_COLUMNS))


def parse_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw payment date text with its parsed date."""
    texts = tables.payment_rows(spark, data_dir, ["date_of_payment"]).where(F.col("date_of_payment").isNotNull()).distinct()
    return texts.select("date_of_payment", parse_payment_date("date_of_payment").alias("clean_date"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw amount text with its parsed amount in pounds."""
    texts = tables.payment_rows(spark, data_dir, ["amount"]).where(F.col("amount").isNotNull()).distinct()
    return texts.select("amount", parse_amount("amount").alias("clean_amount"))


def stage_files(spark: SparkSession, groups, root: str = None) -> DataFrame:
    """Read monthly CSV files group by group, align them to the staging columns
    and write the staging table; returns the written lines.

    ``groups``: ``(paths, encoding)`` per header layout, see
    ``sources.csv_files.read_monthly_files``.
    """
    staged = read_monthly_files(spark, groups).select(*STAGING_COLUMNS, "source_file")
    root = root or output_root(spark)
    run_id = new_run_id()
    path = sinks.write_snapshot(staged, root, "staging", run_id, compression="zstd")
    sinks.commit_snapshots(spark, root, run_id, {"staging": path})
    return spark.read.parquet(path)


# ---------------------------------------------------------------- re-sent files

FILE_COLUMNS = ["file_name", "entity", "period_start", "version", "received_at"]


def current_files(files: DataFrame) -> DataFrame:
    """Files that no other file of the same entity and period outranks by version."""
    w = Window.partitionBy("entity", "period_start")
    return files.withColumn("_top", F.max("version").over(w)).where(F.col("version") == F.col("_top")).drop("_top")


def current_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of current files only; the file list is one row per file."""
    keep = current_files(files).select(F.col("file_name").alias("source_file"))
    return rows.join(keep, "source_file", "left_semi").select(*rows.columns)


def merge_files(spark: SparkSession, target: str, rows: DataFrame, files: DataFrame) -> None:
    """Merge landed files into the current-ledger table at ``target``.

    Files already merged are skipped, so merging a file twice changes
    nothing.  Lines are appended under a commit; which version of an
    (entity, period) is current is decided when reading (``read_current``),
    so the outcome does not depend on merge order.
    """
    merged = commit_log.read_committed(spark, f"{target}/files") if commit_log.exists(spark, f"{target}/files") else None
    new_files = files.select(*FILE_COLUMNS)
    if merged is not None:
        new_files = new_files.join(merged.select("file_name"), "file_name", "left_anti")
    new_files = new_files.cache()
    if new_files.limit(1).count() == 0:
        new_files.unpersist()
        return
    commit_id = new_run_id()
    lines = rows.join(new_files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    commit_log.append_rows(lines.withColumn("_period", F.date_format(F.col("landed_at"), "yyyy-MM")), f"{target}/lines", commit_id)
    commit_log.append_rows(new_files, f"{target}/files", commit_id)
    commit_log.commit(spark, f"{target}/lines", commit_id)
    commit_log.commit(spark, f"{target}/files", commit_id)
    new_files.unpersist()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """Lines of the current version of every merged (entity, period)."""
    lines = commit_log.read_committed(spark, f"{target}/lines")
    files = commit_log.read_committed(spark, f"{target}/files")
    line_commit = lines.select(*PAYMENT_ROW_COLUMNS, "commit_id")
    # A line belongs to the commit that merged its file.  The file list is one
    # row per file; the planner broadcasts it while it is small.
    keep = current_files(files).select(F.col("file_name").alias("source_file"), "commit_id")
    return line_commit.join(keep, ["source_file", "commit_id"], "left_semi").select(*PAYMENT_ROW_COLUMNS)


def supersede_resent_files(spark: SparkSession, data_dir: str, target: str = None) -> DataFrame:
    """Keep only the latest version of each publisher's monthly file.

    All files are merged into a current-ledger table in one pass; the result is the current lines.
    """
    target = target or f"{output_root(spark)}/current_ledger/run={new_run_id()}"
    merge_files(spark, target, tables.payment_rows(spark, data_dir, PAYMENT_ROW_COLUMNS), tables.feed_files(spark, data_dir, FILE_COLUMNS))
    return read_current(spark, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DROP_BLANK_ROWS_SQL = """
SELECT * FROM payment_rows
WHERE NOT (department IS NULL AND entity IS NULL AND expense_type IS NULL AND supplier IS NULL AND amount IS NULL)"""

PARSE_PAYMENT_DATES_SQL = """
SELECT DISTINCT date_of_payment,
    CASE WHEN regexp_full_match(translate(trim(date_of_payment, ' '), '/.', '--'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN CAST(try_strptime(translate(trim(date_of_payment, ' '), '/.', '--'), '%d-%m-%Y') AS DATE) END AS clean_date
FROM payment_rows WHERE date_of_payment IS NOT NULL"""

PARSE_AMOUNTS_SQL = """
SELECT DISTINCT amount,
    CASE WHEN regexp_full_match(replace(replace(replace(amount, '£', ''), ',', ''), '"', ''), ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+) *')
         THEN TRY_CAST(trim(replace(replace(replace(amount, '£', ''), ',', ''), '"', ''), ' ') AS DECIMAL(18,2)) END AS clean_amount
FROM payment_rows WHERE amount IS NOT NULL"""

SUPERSEDE_RESENT_FILES_SQL = """
SELECT p.* FROM payment_rows p
JOIN feed_files f ON p.source_file = f.file_name
WHERE f.version = (SELECT max(version) FROM feed_files g WHERE g.entity = f.entity AND g.period_start = f.period_start)"""
