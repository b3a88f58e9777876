"""Merging the warehouse of partner bodies into ours.

Partners build a warehouse of their own, so a member that both know can have
two keys, and one key can stand for two members.  Text keys tell members apart in
either warehouse: merged lines are keyed by them under our keys, and no key of
the partner's is taken over.  Only the months in which the partner has lines are
written anew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id
from ledgerhouse.plans.ledger import lines_frame
from ledgerhouse.plans.upkeep import new_build, of_months
from ledgerhouse.plans.warehouse import BUILD_WAREHOUSE_SQL, build_root, joined_star, latest_star, read_lines, write_warehouse
from ledgerhouse.sources import sinks
from ledgerhouse.sources.scratch import stored

MERGED_SCHEMA = "source_file string, origin string"


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, origin) of the files that came with other warehouses."""
    folders = sinks.latest_folders(spark, root, "merged_files")
    return spark.read.schema(MERGED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], MERGED_SCHEMA)


def merge_warehouse(spark: SparkSession, root: str, other: str, origin: str) -> None:
    """Merge the warehouse under ``other`` into the one under ``root``, recording its files as coming from ``origin``.

    Files that ours already holds are left out, so merging twice changes nothing and a partner's later files can follow.
    Lines that a denylist removed come along as removed lines.  Our members keep their keys, the partner's other
    members get new ones, and a label is the smallest spelling over both.
    """
    ours = read_lines(spark, sinks.latest_folders(spark, root, "ledger_lines"))
    theirs = read_lines(spark, sinks.latest_folders(spark, other, "ledger_lines"))
    files = theirs.groupBy("source_file").agg(F.collect_set(F.coalesce("month_key", F.lit(0))).alias("months"))
    files = stored(files.join(ours.select("source_file").distinct(), "source_file", "left_anti"))
    months = [r[0] or None for r in files.select(F.explode("months")).distinct().collect()]
    if not months:
        return
    new = theirs.join(files.select("source_file"), "source_file", "left_semi")
    run_id = new_run_id()
    record = merged_files(spark, root).union(files.select("source_file", F.lit(origin)))
    extra = {"merged_files": sinks.write_snapshot(record, root, "merged_files", run_id)}
    write_warehouse(spark, of_months(ours, months).unionByName(new).drop("month_key"), root, run_id, extra, months)


def merge_partner_warehouse(spark: SparkSession, data_dir: str, root: str = None, partner_root: str = None) -> DataFrame:
    """Merge the partner bodies' warehouse into ours; returns all payments with their labels and ``origin``.

    ``root`` and ``partner_root`` name existing warehouses; by default both are built first.
    """
    root = root or new_build(spark, data_dir, "merged")
    if partner_root is None:
        run_id = new_run_id()
        partner_root = f"{build_root(spark, data_dir)}/partner/run={run_id}"
        write_warehouse(spark, lines_frame(spark, data_dir, table="partner_rows"), partner_root, run_id)
    merge_warehouse(spark, root, partner_root, "partner")
    payments = joined_star(latest_star(spark, root))
    return payments.join(merged_files(spark, root), "source_file", "left").select(F.coalesce("origin", F.lit("own")).alias("origin"), *payments.columns)


# Reference SQL (DuckDB): a build over the lines of both tables together.
MERGE_PARTNER_WAREHOUSE_SQL = (
    "WITH every_row AS (SELECT * FROM payment_rows UNION ALL BY NAME SELECT * FROM partner_rows),"
    + BUILD_WAREHOUSE_SQL.strip().removeprefix("WITH")
    .replace("FROM payment_rows", "FROM every_row")
    .replace("SELECT c.source_file", "SELECT CASE WHEN c.source_file IN (SELECT source_file FROM partner_rows) THEN 'partner' ELSE 'own' END AS origin, c.source_file")
)
