"""Keeping a stored warehouse up to date with its denylists, without building it again.

The warehouse keeps removed payment lines beside the ledger, by month.  A
document that is issued or withdrawn moves lines between the two.  Only the months that hold
such lines are written anew, with their part of the fact and of the partial
sums; the dimensions follow from those sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id
from ledgerhouse.functions.keys import squashed_key, text_key, trimmed_key
from ledgerhouse.operators import denylist
from ledgerhouse.plans.warehouse import build_root, build_warehouse, read_lines, write_warehouse
from ledgerhouse.sources import sinks, tables
from ledgerhouse.sources.scratch import stored

APPLIED_SCHEMA = "doc_id bigint, issued_at timestamp, removed_rows bigint, removed_spend decimal(38,2)"
WITHDRAWN_SCHEMA = "doc_id bigint, issued_at timestamp"
_QUARANTINE_SCHEMA = "doc_id bigint, list_name string, reason string"


def _record(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """A record that is written whole each time; empty before its first run."""
    folders = sinks.latest_folders(spark, root, table)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _keys_of(valid: DataFrame) -> DataFrame:
    """(``_k``, ``first``): the trimmed keys that valid documents list, each with the document that lists it first."""
    names = valid.select("issued_at", "doc_id", F.explode("entries").alias("e")).select(trimmed_key(F.col("e")[0]).alias("_k"), F.struct("issued_at", "doc_id").alias("at"))
    return names.where("_k IS NOT NULL").groupBy("_k").agg(F.min("at").alias("first"))


def _classified(docs: DataFrame) -> DataFrame:
    return stored(denylist.classify_docs(docs).join(docs.select("doc_id", "issued_at"), "doc_id"))


def of_months(lines: DataFrame, months: list) -> DataFrame:
    """The lines paid in ``months``; None stands for lines without a date."""
    known = F.col("month_key").isin([m for m in months if m is not None])
    return lines.where(known | F.col("month_key").isNull() if None in months else known)


def _restated(spark: SparkSession, root: str, lines: DataFrame, months: list, status, extra: dict, run_id: str) -> None:
    """Write the months anew with another ``status`` of their lines; commit only the records if there are none."""
    if months:
        write_warehouse(spark, of_months(lines, months).withColumn("status", status).drop("month_key", "_k", "first"), root, run_id, extra, months)
    else:
        sinks.commit_snapshots(spark, root, run_id, extra)


def apply_denylists(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Let newly issued documents (doc_id, list_name, issued_at, xml_text) take effect on the warehouse under ``root``.

    They take effect by ``issued_at``, then ``doc_id``: a line counts for the first document that removes it.  Documents that were
    applied before are skipped; unusable ones are quarantined.  Returns the record of all documents applied so far.
    """
    record, run_id = _record(spark, root, "applied_denylists", APPLIED_SCHEMA), new_run_id()
    read = _classified(docs.join(record.select("doc_id"), "doc_id", "left_anti"))
    valid, invalid = read.where("reason IS NULL"), read.where("reason IS NOT NULL").select("doc_id", "list_name", "reason")
    if valid.isEmpty() and invalid.isEmpty():
        return record
    listed = _keys_of(valid)
    lines = read_lines(spark, sinks.latest_folders(spark, root, "ledger_lines"))
    hit = lines.where("status <> 'xml'").join(listed, trimmed_key(lines["supplier"]) == listed["_k"])
    hits = stored(hit.groupBy("first", "status", "month_key").agg(F.count("*").alias("n"), F.sum("clean_amount").alias("spend")))
    months = [r[0] for r in hits.select("month_key").distinct().collect()]

    removed = hits.where("status = 'kept'").groupBy("first.doc_id").agg(F.sum("n").alias("n"), F.sum("spend").cast("decimal(38,2)").alias("removed_spend"))
    now = valid.join(removed, "doc_id", "left").select("doc_id", "issued_at", F.coalesce("n", F.lit(0)).cast("bigint").alias("removed_rows"), "removed_spend")
    quarantine = _record(spark, root, "denylist_quarantine", _QUARANTINE_SCHEMA).union(invalid).dropDuplicates(["doc_id"])
    extra = {
        "applied_denylists": sinks.write_snapshot(record.union(now), root, "applied_denylists", run_id),
        "denylist_quarantine": sinks.write_snapshot(quarantine, root, "denylist_quarantine", run_id),
    }
    matched = lines.join(listed, trimmed_key(lines["supplier"]) == listed["_k"], "left")
    status = F.when(F.col("first").isNotNull(), "xml").otherwise(F.col("status"))
    _restated(spark, root, matched, months, status, extra, run_id)
    return _record(spark, root, "applied_denylists", APPLIED_SCHEMA)


def withdraw_denylists(spark: SparkSession, root: str, docs: DataFrame, blocked: DataFrame, doc_ids: list = None) -> DataFrame:
    """Put back the payments that only the withdrawn documents removed from the warehouse under ``root``.

    ``docs`` are all documents issued so far and ``blocked`` the inline list.  By default the earliest valid document is withdrawn.
    Unknown, unusable and already withdrawn documents put nothing back.  Returns lines and spend put back per supplier.
    """
    record, run_id = _record(spark, root, "withdrawn_denylists", WITHDRAWN_SCHEMA), new_run_id()
    valid = _classified(docs).where("reason IS NULL")
    if doc_ids is None:
        doc_ids = [r["doc_id"] for r in valid.orderBy("issued_at", "doc_id").limit(1).collect()]
    in_force = valid.join(record.select("doc_id"), "doc_id", "left_anti")
    gone = in_force.where(F.col("doc_id").isin(doc_ids))
    free = _keys_of(gone).join(_keys_of(in_force.where(~F.col("doc_id").isin(doc_ids))), "_k", "left_anti")
    inline = denylist.squashed_keys(blocked).select(F.col("_k").alias("_s"))

    lines = read_lines(spark, sinks.latest_folders(spark, root, "ledger_lines"))
    matched = lines.join(free, (trimmed_key(lines["supplier"]) == free["_k"]) & (F.col("status") == "xml"), "left")
    matched = matched.join(inline, (squashed_key("supplier") == F.col("_s")) & F.col("first").isNotNull(), "left")
    status = F.when(F.col("first").isNull(), F.col("status")).when(F.col("_s").isNotNull(), "inline").otherwise("kept")
    moved = matched.where("first IS NOT NULL").groupBy(text_key("supplier").alias("text_key"), "month_key", status.alias("status"))
    moved = stored(moved.agg(F.count("*").alias("n"), F.sum("clean_amount").alias("spend")))
    months = [r[0] for r in moved.select("month_key").distinct().collect()]
    extra = {"withdrawn_denylists": sinks.write_snapshot(record.union(gone.select("doc_id", "issued_at")), root, "withdrawn_denylists", run_id)}
    _restated(spark, root, matched.withColumn("status", status).drop("_s"), months, F.col("status"), extra, run_id)
    back = moved.where("status = 'kept'").groupBy("text_key")
    return back.agg(F.sum("n").alias("restored_rows"), F.sum("spend").cast("decimal(38,2)").alias("restored_spend"))


def new_build(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A warehouse of its own to change, so that the one that reports read stays as it was built."""
    root = f"{build_root(spark, data_dir)}/{purpose}/run={new_run_id()}"
    build_warehouse(spark, data_dir, root)
    return root


def apply_denylist_updates(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Apply the reissued denylist documents to a warehouse; returns what each removed.

    ``root`` names an existing warehouse; by default a new one is built first.
    """
    root = root or new_build(spark, data_dir, "denylists_applied")
    return apply_denylists(spark, root, tables.read_table(spark, data_dir, "denylist_reissues"))


def withdraw_denylist_document(spark: SparkSession, data_dir: str, root: str = None, doc_ids: list = None) -> DataFrame:
    """Withdraw denylist documents from a warehouse, by default the earliest; returns the payments put back per supplier.

    ``root`` names an existing warehouse; by default a new one is built first.
    """
    root = root or new_build(spark, data_dir, "denylists_withdrawn")
    return withdraw_denylists(spark, root, tables.denylist_docs(spark, data_dir), tables.blocked_names(spark, data_dir), doc_ids)
